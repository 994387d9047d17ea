"""Result SQL (DuckDB dialect) for the 2018 sales profiles, one SELECT per
column, generated from the declared sales columns."""

from tasador.schemas import SALES_COLUMNS

_PROFILED = [(n, t) for n, t in SALES_COLUMNS if n != "geometry"]
_FLOAT = {"double", "float"}
_NUMERIC = _FLOAT | {"bigint", "int"}


def _q(name: str) -> str:
    return f'"{name}"'


def _text(name: str, kind: str, expr: str | None = None) -> str:
    e = expr or _q(name)
    if kind in _FLOAT:
        return f"CASE WHEN isnan({e}) THEN 'NaN' ELSE CAST({e} AS VARCHAR) END"
    return f"CAST({e} AS VARCHAR)"


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _union(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {_q(n)} IS NULL) AS nulls FROM asset_sales"
    for n, _ in SALES_COLUMNS)

MISSING_COUNTS_SQL = _union(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {_q(n)} IS NULL"
    + (f" OR isnan({_q(n)})" if t in _FLOAT else "") + ") AS missing FROM asset_sales"
    for n, t in _PROFILED)

COLUMNS_WITH_MISSING_SQL = f"SELECT * FROM ({MISSING_COUNTS_SQL}) WHERE missing > 0"

DISTINCT_COUNTS_SQL = _union(
    f"SELECT '{n}' AS column_name, count(DISTINCT {_q(n)}) AS distinct_values FROM asset_sales"
    for n, _ in _PROFILED)

CARDINALITY_REPORT_SQL = _union(
    f"SELECT '{n}' AS column_name, count(DISTINCT {_q(n)}) + "
    f"CAST(count(*) > count({_q(n)}) AS BIGINT) AS cardinality FROM asset_sales"
    for n, _ in _PROFILED)

VALUE_DOMAINS_SQL = _union(
    f"""SELECT '{n}' AS column_name, v AS value
FROM (SELECT DISTINCT {_text(n, t)} AS v FROM asset_sales)
WHERE (SELECT count(DISTINCT {_q(n)}) + CAST(count(*) > count({_q(n)}) AS BIGINT) FROM asset_sales) < 1000"""
    for n, t in _PROFILED)


def _describe(n: str, t: str) -> str:
    c = _q(n)
    if t in _NUMERIC:
        mean, sd = f"avg({c}::DOUBLE)", f"stddev_samp({c}::DOUBLE)"
    else:
        mean, sd = "CAST(NULL AS DOUBLE)", "CAST(NULL AS DOUBLE)"
    return (f"SELECT '{n}' AS column_name, count({c}) AS count, {mean} AS mean, {sd} AS stddev, "
            f"{_text(n, t, f'min({c})')} AS min, {_text(n, t, f'max({c})')} AS max FROM asset_sales")


DESCRIBE_SALES_SQL = _union(_describe(n, t) for n, t in _PROFILED)
