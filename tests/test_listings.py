"""Listing sightings, history, snapshot, attributes and page checks on
small made-up pages with odd rows."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F
from tasador.operators import listings as L

# Made-up page files: a price change, two files of the same second, a listing
# repeated within a page, indented and compact text, JSON null, a value that
# looks like JSON, a cut-off list, a name without a timestamp, and an empty list.
PAGES = [
    ("properties_1_2_1000_homes_sale_20240801100000.json",
     '[{"propertyCode": "7", "price": 300000.0, "floor": null, "size": 75, "status": "good",'
     ' "parkingSpace": {"isParkingSpaceIncludedInPrice": true}, "detailedType": {"typology": "flat"},'
     ' "priceInfo": {"price": {"amount": 300000.0}}, "address": "{not json}"},'
     ' {"propertyCode": "7", "price": 1.0}]'),
    ("properties_1_3_1000_homes_sale_20240801100000.json",
     '[\n  {\n    "propertyCode": "7",\n    "price": 299000.0,\n    "floor": "3"\n  }\n]'),
    ("properties_1_2_1000_homes_sale_20240901100000.json",
     '[{"propertyCode": "7", "price": "280000", "rooms": "2.0", "exterior": false}]'),
    ("properties_1_2_1000_homes_sale_20240902100000.json", '[{"propertyCode": "8", "price": 1'),
    ("properties_1_2_1000_homes_sale_20240903100000 (1).json", '[{"propertyCode": "9", "floor": "1"}]'),
    ("properties_1_2_1000_homes_sale_20240904100000.json", '[]'),
    ("properties_1_2_1000_homes_sale_20240905100000.json", None),
    ("properties_1_2_1000_homes_sale_20240906100000.json", '[{"price": 5.0}]'),
    ("properties_1_2_1000_homes_sale_20240907100000.json", '["a", {"propertyCode": "10"}]'),
]


def _pages(spark):
    return spark.createDataFrame(PAGES, "file_name string, elementList string") \
        .withColumn("file_modified", F.lit(dt.datetime(2024, 10, 1)))


def test_history_picks_the_smallest_file_then_position(spark):
    h = {(r["property_code"], r["extracted_date"]): r for r in L.listing_history(_pages(spark)).collect()}
    first = h[("7", "20240801100000")]
    # Two files of the same second: the smaller name wins, then its position 0.
    assert first["price"] == 300000.0 and first["floor"] is None and first["detailedtype"] == "flat"
    assert first["isparkingspaceincludedinprice"] is True and first["exterior"] is False
    assert first["period"] == "202409"
    later = h[("7", "20240901100000")]
    assert later["price"] == 280000.0 and later["rooms"] == 2 and later["period"] == "202409"
    # The copy without a timestamp, the cut-off list and the mixed array are not usable.
    assert not any(code in ("8", "9", "10") for code, _ in h)


def test_snapshot_takes_latest_known_values(spark):
    s = {r["property_code"]: r for r in L.listing_snapshot(_pages(spark)).collect()}
    # Listing 7: floor known only from the 08-01 capture, price from the latest one.
    assert s["7"]["floor"] == "3" and s["7"]["price"] == 280000.0 and s["7"]["status"] == "good"
    assert s["7"]["size"] == 75.0 and s["7"]["address"] == "{not json}"
    assert "9" not in s  # its only page has no timestamped name


def test_explode_keeps_repeats_and_untimestamped_pages(spark):
    rows = L.explode_page_listings(_pages(spark)).collect()
    keys = {(r["file_name"], r["position"]) for r in rows}
    assert ("properties_1_2_1000_homes_sale_20240801100000.json", 1) in keys
    copy = [r for r in rows if r["file_name"].endswith("(1).json")][0]
    assert copy["extracted_date"] == "" and copy["readable_date"] is None
    assert not any(r["file_name"].endswith("20240902100000.json") for r in rows)


def test_history_reads_only_the_named_columns(spark):
    small, whole = L.listing_history(_pages(spark), ["price"]), L.listing_history(_pages(spark))
    assert small.columns == ["property_code", "price", "extracted_date", "readable_date", "period"]
    assert sorted(map(str, small.collect())) == sorted(map(str, whole.select(*small.columns).collect()))
