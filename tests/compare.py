"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ["listing_pages", "asset_sales", "poi_sets", "district_zones", "open_statistics",
                 "search_origins", "scoring_requests"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, as_json=False):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if as_json:
        return json.dumps(json.loads(v), sort_keys=True)
    return v


def _split(row, json_cols):
    """(exact part, float part) of a row: floats compare with a tolerance."""
    exact, floats = [], []
    for i, v in enumerate(row):
        n = _norm(v, i in json_cols)
        if isinstance(n, float):
            exact.append("<float>")
            floats.append(n)
        else:
            exact.append(n)
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple, rel: float = 1e-7) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(spark_df, con, sql: str, json_cols=()):
    """Same columns (by name, in order) and the same bag of rows; floats
    equal within a relative tolerance of 1e-7."""
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    got, want = {}, {}
    for rows, into in ((spark_df.collect(), got), (rel.fetchall(), want)):
        for r in rows:
            k, f = _split(tuple(r), json_cols)
            into.setdefault(k, []).append(f)
    missing = Counter({k: len(v) for k, v in want.items()}) - Counter({k: len(v) for k, v in got.items()})
    extra = Counter({k: len(v) for k, v in got.items()}) - Counter({k: len(v) for k, v in want.items()})
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
    for k, fw in want.items():
        fg = sorted(got[k])
        fw = sorted(fw)
        assert all(_close(a, b) for a, b in zip(fg, fw)), (k, fg[:3], fw[:3])
