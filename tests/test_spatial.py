"""Spatial operators against brute force."""

from __future__ import annotations

import math
import os
import random
from pyspark.sql import functions as F
from tasador.plans import geo
from tests.conftest import data_root


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))


def _inside(x, y, ring):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def test_zone_assignment_equals_brute_force(spark):
    path = os.path.join(data_root(), "sf0.01")
    sales = spark.read.parquet(f"{path}/asset_sales.parquet")
    zones = spark.read.parquet(f"{path}/district_zones.parquet")
    got = {(r["ASSETID"], r["PERIOD"]): r["zone_id"] for r in geo.assign_sales_to_zones(sales, zones).collect()}
    zl = [(r["city"], r["zone_id"], r["geometry"]) for r in zones.collect() if r["geometry"] is not None]
    rows = sales.dropDuplicates().collect()
    for r in rows:
        if r["LATITUDE"] is None or math.isnan(r["LATITUDE"]) or r["LONGITUDE"] is None or math.isnan(r["LONGITUDE"]):
            assert (r["ASSETID"], r["PERIOD"]) not in got
            continue
        hits = sorted(z for city, z, ring in zl if city == r["region"] and _inside(r["LONGITUDE"], r["LATITUDE"], ring))
        assert got[(r["ASSETID"], r["PERIOD"])] == (hits[0] if hits else None)


def test_search_grid_steps(spark):
    origins = spark.createDataFrame([(1, 40.36, -3.73)], "origin_id bigint, latitude double, longitude double")
    g = geo.collect_search_grid(origins).orderBy("grid_row", "grid_col").collect()
    assert len(g) == 45
    step = {(r["grid_row"], r["grid_col"]): (r["latitude"], r["longitude"]) for r in g}
    for (row, col), (a, b) in step.items():
        if col < 4:
            a2, b2 = step[(row, col + 1)]
            assert math.isclose(_haversine(a, b, a2, b2), math.sqrt(2) * 1000, rel_tol=2e-3)
        if row < 8:
            a2, b2 = step[(row + 1, col)]
            assert math.isclose(_haversine(a, b, a2, b2), math.sqrt(2) * 1000, rel_tol=1e-9)
