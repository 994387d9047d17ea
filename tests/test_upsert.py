"""The stored listing state equals one rebuild in whatever order pages arrive, and a
merge writes no more than it must."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tasador.operators.listings import typed_sightings
from tasador.plans import upsert as U


def _pages(spark):
    # Made-up pages: listing 1 is seen in three captures, one of them in a file
    # that arrives late; listing 2 appears once, and once with no price.
    rows = [
        ("properties_1_2_1000_homes_sale_20240701100000.json", dt.datetime(2024, 7, 1, 11),
         '[{"propertyCode": "1", "price": 100.0, "status": "good"}]'),
        ("properties_1_2_1000_homes_sale_20240703100000.json", dt.datetime(2024, 7, 3, 11),
         '[{"propertyCode": "1", "price": 90.0}, {"propertyCode": "2", "price": 50.0}]'),
        ("properties_1_2_1000_homes_sale_20240702100000.json", dt.datetime(2024, 7, 9, 11),
         '[{"propertyCode": "1", "price": 95.0, "status": "renew"}]'),
        ("properties_1_2_1000_homes_sale_20240704100000.json", dt.datetime(2024, 7, 4, 8),
         '[{"propertyCode": "2"}]'),
    ]
    return spark.createDataFrame(rows, "file_name string, file_modified timestamp, elementList string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _rebuilt(pages):
    return _rows(U.snapshot_of(U.batch_state(typed_sightings(pages, ["price", "status"]))))


def test_daily_merges_equal_a_rebuild(spark, tmp_path):
    pages, root = _pages(spark), str(tmp_path / "state")
    for day in ("2024-07-02", "2024-07-04", "2024-07-05", "2024-07-10"):
        landed = pages.where(F.col("file_modified") < day)
        got = _rows(U.merge_new_pages(landed, root))
        assert got == _rebuilt(landed)
    by_code = {r[0]: r for r in got}
    assert by_code["1"][3] == 3 and by_code["1"][4] == 90.0 and by_code["1"][5] is None
    assert by_code["2"][4] is None  # the latest capture of listing 2 has no price


def test_merge_writes_only_the_buckets_of_its_listings(spark, tmp_path):
    pages, root = _pages(spark), tmp_path / "state"
    U.merge_new_pages(pages.where(F.col("file_modified") < "2024-07-04"), str(root))
    U.merge_new_pages(pages.where(F.col("file_modified") < "2024-07-05"), str(root))  # one page, with listing 2
    assert len(list((root / "rows/merge=1").glob("bucket=*"))) == 2
    assert len(list((root / "rows/merge=2").glob("bucket=*"))) == 1
    U.merge_new_pages(pages.where(F.col("file_modified") < "2024-07-05"), str(root))
    assert not (root / "rows/merge=3").exists()


def test_unfinished_merge_is_invisible_and_repeated(spark, tmp_path):
    pages, root = _pages(spark), str(tmp_path / "state")
    U.merge_new_pages(pages.where(F.col("file_modified") < "2024-07-04"), root)
    # Left by a merge that stopped before it recorded its pages.
    spark.createDataFrame([(b,) for b in range(U.BUCKETS)], "bucket int").write.parquet(f"{root}/buckets/merge=2")
    assert _rows(U.merge_new_pages(pages, root)) == _rebuilt(pages)


def test_listings_without_a_code_stay_one_row(spark, tmp_path):
    # Made-up pages whose listings lack a code.
    rows = [(f"properties_1_2_1000_homes_sale_2024070{d}100000.json", dt.datetime(2024, 7, d, 11), '[{"price": 1.0}]')
            for d in (1, 2)]
    pages = spark.createDataFrame(rows, "file_name string, file_modified timestamp, elementList string")
    U.merge_new_pages(pages.limit(1), str(tmp_path / "state"))
    got = U.merge_new_pages(pages, str(tmp_path / "state")).collect()
    assert [(r["property_code"], r["times_seen"]) for r in got] == [(None, 2)]
