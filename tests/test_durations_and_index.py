"""Survival of listings against SQL, and the price index against a direct least-squares fit."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from tasador.operators.listings import listing_history
from tasador.plans.durations import LISTING_SURVIVAL_CURVE_SQL, run_listing_survival_curve, survival_curve
from tasador.plans.price_index import run_monthly_price_index
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survival_matches_sql(spark, scale):
    path = os.path.join(data_root(), scale)
    assert_same_rows(run_listing_survival_curve(spark, path), duck(path), LISTING_SURVIVAL_CURVE_SQL)


def test_listings_on_offer_never_count_as_departed(spark):
    rows = [("sale", "A", 1, True), ("sale", "A", 1, False), ("sale", "A", 3, False), ("sale", "A", 4, True), (None, None, 2, False)]
    got = survival_curve(spark.createDataFrame(rows, "operation string, municipality string, days int, departed boolean"))
    assert sorted(map(tuple, got.collect())) == [("sale", "A", 1, 4, 1, 0.75), ("sale", "A", 4, 1, 1, 0.0)]


def test_index_equals_a_fit_of_all_levels(spark, sf001):
    columns = ["operation", "municipality", "price"]
    history = listing_history(spark.read.parquet(f"{sf001}/listing_pages.parquet"), columns).toPandas()
    history = history[history["property_code"].notna() & (history["price"] > 0)]
    cells = defaultdict(list)
    for r in history.itertuples():
        cells[r.operation, r.municipality, r.property_code, r.readable_date.strftime("%Y%m")].append(np.log(r.price))
    groups = defaultdict(dict)
    for (operation, place, code, month), prices in cells.items():
        groups[operation, place][code, month] = np.mean(prices)
    got = defaultdict(dict)
    for r in run_monthly_price_index(spark, sf001).collect():
        got[r.operation, r.municipality][r.month] = (r.listings, r.price_index)
    assert set(got) == set(groups)
    for key, seen in groups.items():
        codes, months = (sorted({k[i] for k in seen}) for i in (0, 1))
        assert {m: n for m, (n, _) in got[key].items()} == {m: sum(k[1] == m for k in seen) for m in months}
        linked = {months[0]}
        while more := {m for c, m in seen if m not in linked and any((c, o) in seen for o in linked)}:
            linked |= more
        x = np.zeros((len(seen), len(codes) + len(months)))
        for i, (code, month) in enumerate(seen):
            x[i, codes.index(code)] = x[i, len(codes) + months.index(month)] = 1
        levels = np.linalg.lstsq(x, np.array(list(seen.values())), rcond=None)[0][len(codes):]
        for month, level in zip(months, levels, strict=True):
            index = got[key][month][1]
            assert (index is None) == (month not in linked)
            if index is not None:
                assert index == pytest.approx(100 * np.exp(level - levels[0]), rel=1e-6)
