"""The stored version history equals one rebuild, however its pages are divided into runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tasador.plans import listings_sql
from tasador.plans import versions as V
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


def _page(day: int, hour: int, price, status: str = "good", arrived: int | None = None) -> tuple:
    # A made-up page with one listing.
    value = "null" if price is None else price
    return (f"properties_1_2_1000_homes_sale_202407{day:02d}{hour:02d}0000.json", dt.datetime(2024, 7, arrived or day, 23),
            f'[{{"propertyCode": "1", "price": {value}, "status": "{status}"}}, {{"price": 1}}]')


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_pages_split_and_join_versions(spark, tmp_path):
    # 100 100 [90 late] 100, then a null price, which is a version of its own.
    pages = spark.createDataFrame(
        [_page(1, 10, 100), _page(2, 10, 100), _page(3, 10, 90, arrived=20), _page(4, 10, 100), _page(5, 10, None),
         _page(6, 10, None)], "file_name string, file_modified timestamp, elementList string")
    root = str(tmp_path / "kept")
    first = _rows(V.merge_new_pages(pages.where("file_modified < '2024-07-10'"), root))
    assert [(r[1], r[2], r[6]) for r in first] == [(1, 100.0, 3), (2, None, 2)]
    second = _rows(V.merge_new_pages(pages, root))
    assert [(r[1], r[2], r[6]) for r in second] == [(1, 100.0, 2), (2, 90.0, 1), (3, 100.0, 1), (4, None, 2)]
    assert [r[5] for r in second] == [r[4] for r in second[1:]] + [None]
    assert second == _rows(V.merge_new_pages(pages, str(tmp_path / "rebuilt")))
    V.merge_new_pages(pages, root)
    assert not (tmp_path / "kept/rows/merge=3").exists()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_equal_sql_over_all_pages(spark, folder, tmp_path):
    path = os.path.join(data_root(), folder)
    pages = spark.read.parquet(f"{path}/listing_pages.parquet")
    V.merge_new_pages(pages.where(F.col("file_modified") < "2024-11-01"), str(tmp_path / "kept"))
    assert_same_rows(V.merge_new_pages(pages, str(tmp_path / "kept")), duck(path), listings_sql.LISTING_VERSIONS_SQL)
