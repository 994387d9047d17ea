"""Map tiles against SQL, stored statistics tables against plain Python, and search alerts
across restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest

from tasador.plans.statistics import run_store_statistics_tables
from tasador.plans.tiles import PRICE_MAP_TILES_SQL, run_price_map_tiles
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tiles_match_sql(spark, scale, tmp_path):
    path = os.path.join(data_root(), scale)
    assert_same_rows(run_price_map_tiles(spark, path, str(tmp_path)), duck(path), PRICE_MAP_TILES_SQL)


def test_statistics_tables_match_plain_python(spark, sf001, tmp_path):
    lines = defaultdict(list)
    for r in sorted(spark.read.parquet(f"{sf001}/open_statistics.parquet").collect(), key=lambda r: r.line_number):
        lines[r.dataset].append(r.line.split(";"))
    number = re.compile(r"-?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?")
    want = {}
    for dataset, (head, *data) in lines.items():
        for i in range(len(head)):
            cells = [(row[i] if i < len(row) else "").strip(" \t") for row in data]
            cells = [c for c in cells if c not in ("", "..")]
            numeric = bool(cells) and all(number.fullmatch(c) for c in cells)
            total = sum(float(c.replace(".", "").replace(",", ".")) for c in cells) if numeric else None
            want[dataset, i + 1] = ("double" if numeric else "string", len(data), len(cells), total)
    got = {(r.dataset, r.position): tuple(r)[3:] for r in run_store_statistics_tables(spark, sf001, str(tmp_path)).collect()}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert all(got[k][3] == pytest.approx(v[3]) for k, v in want.items())
