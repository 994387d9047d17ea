"""Tables refreshed month by month equal a rebuild, and the log says what changed."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tasador.plans import gold_sql, listings_sql
from tasador.plans import periods as P
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


def _page(name: str, month: int, price: int, code: str = "1") -> tuple:
    # A made-up page with one listing.
    return (f"{name}.json", dt.datetime(2024, month, 5),
            f'[{{"propertyCode": "{code}", "price": {price}, "operation": "sale", "province": "Madrid"}}]')


def test_log_tells_added_and_replaced_rows(spark, sf0001, tmp_path):
    sales = spark.read.parquet(f"{sf0001}/asset_sales.parquet").limit(0)
    pages = spark.createDataFrame(
        [_page("b_20240701100000", 7, 100), _page("b_20240702100000", 7, 100),
         _page("a_20240701100000", 8, 90),   # comes before b: its row counts
         _page("c_20240702100000", 8, 70),   # comes after b: nothing changes
         _page("a_20241001100000", 10, 100), _page("a_20240703100000", 10, 80, "2")],
        "file_name string, file_modified timestamp, elementList string")
    root = tmp_path / "kept"
    P.refresh_changed_periods(pages.where("file_modified < '2024-10-01'"), sales, str(root))
    for _ in range(2):  # the second time nothing is new
        log = sorted(tuple(r) for r in P.refresh_changed_periods(pages, sales, str(root)).collect())
        assert log == [(dt.date(2024, 7, 1), "202409", 2, 0, 2), (dt.date(2024, 8, 1), "202409", 0, 1, 2),
                       (dt.date(2024, 10, 1), "202409", 1, 0, 3), (dt.date(2024, 10, 1), "202412", 1, 0, 1)]
    assert not (root / "rows/merge=4").exists()
    assert sorted(r["price"] for r in P.kept_history(spark, str(root)).collect()) == [80, 90, 100, 100]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kept_tables_equal_a_rebuild(spark, folder, tmp_path):
    path, root = os.path.join(data_root(), folder), str(tmp_path / "kept")
    pages, sales = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("listing_pages", "asset_sales"))
    log = P.refresh_changed_periods(pages, sales, root)
    con = duck(path)
    assert_same_rows(P.kept_history(spark, root), con, listings_sql.LISTING_HISTORY_SQL)
    assert_same_rows(P.kept_gold(spark, root), con, gold_sql.GOLD_PRICE_FEATURES_SQL)
    assert_same_rows(log.groupBy("period").sum("rows_added").toDF("period", "n"), con,
                     f"SELECT period, count(*) AS n FROM ({listings_sql.LISTING_HISTORY_SQL}) GROUP BY period")
