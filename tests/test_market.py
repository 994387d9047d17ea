"""Market reports against plain-Python versions on the sf0.01 tables."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from tasador.ml import models
from tasador.operators.listings import listing_snapshot
from tasador.plans import listings, market, training
from tasador.schemas import FEATURES
from tests.conftest import data_root
from tests.test_spatial import _inside


def _snapshot(spark):
    path = os.path.join(data_root(), "sf0.01")
    return listing_snapshot(spark.read.parquet(f"{path}/listing_pages.parquet")), path


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_rental_yield_medians_are_within_rank_error(spark):
    snap, _ = _snapshot(spark)
    rows = [r for r in snap.collect() if r["price"] is not None and r["size"] and r["size"] > 0]
    got = {(r["municipality"], r["district"]): r for r in market.rental_yield_by_district(snap).collect()}
    groups = {}
    for r in rows:
        if r["operation"] in ("sale", "rent"):
            groups.setdefault((r["municipality"], r["district"]), {}).setdefault(r["operation"], []).append(
                r["price"] / r["size"])
    assert set(got) == set(groups)
    for k, ops in groups.items():
        g = got[k]
        for op, col in (("sale", "sale_per_sqm"), ("rent", "rent_per_sqm")):
            if op in ops:
                assert _rank_ok(ops[op], g[col], 0.5)
            else:
                assert g[col] is None
        if g["sale_per_sqm"] and g["rent_per_sqm"]:
            assert math.isclose(g["gross_yield_pct"], 1200 * g["rent_per_sqm"] / g["sale_per_sqm"])


def test_district_quantiles_are_within_rank_error(spark):
    snap, _ = _snapshot(spark)
    groups = {}
    for r in snap.collect():
        if r["operation"] == "sale" and r["price"] is not None and r["size"] and r["size"] > 0:
            groups.setdefault((r["municipality"], r["district"]), []).append(r["price"] / r["size"])
    got = listings.approx_district_price_quantiles(snap).collect()
    assert {(r["municipality"], r["district"]): r["listings"] for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        values = groups[r["municipality"], r["district"]]
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p90"], 0.9)


def test_listings_per_zone_equals_brute_force(spark):
    snap, path = _snapshot(spark)
    zones = [(r["city"], r["zone_id"], r["geometry"]) for r in
             spark.read.parquet(f"{path}/district_zones.parquet").collect() if r["geometry"] is not None]
    want = {}
    for r in snap.collect():
        if r["latitude"] is None or r["longitude"] is None:
            continue
        hits = sorted(z for c, z, ring in zones if c == r["municipality"] and _inside(r["longitude"], r["latitude"], ring))
        key = (r["municipality"], hits[0] if hits else None, r["operation"])
        want[key] = want.get(key, 0) + 1
    got = {(r["city"], r["zone_id"], r["operation"]): r["listings"]
           for r in market.listings_per_zone(snap, spark.read.parquet(f"{path}/district_zones.parquet")).collect()}
    assert got == want


def test_price_change_by_zone_equals_brute_force(spark):
    snap, path = _snapshot(spark)
    zones, sales = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("district_zones", "asset_sales"))
    points = {(r["ASSETID"], r["PERIOD"]): (0, r["region"], r["LONGITUDE"], r["LATITUDE"], r["PRICE"], r["CONSTRUCTEDAREA"])
              for r in sales.collect()}
    points |= {r["property_code"]: (1, r["province"], r["longitude"], r["latitude"], r["price"], r["size"])
               for r in snap.collect() if r["operation"] == "sale"}
    usable = [p for p in points.values() if not any(v is None or v != v for v in p) and p[5] > 0]
    got = market.asking_price_vs_2018_by_zone(snap, sales, zones).collect()
    assert len(got) == zones.count() and sum(r["listings_now"] for r in got) > 0
    rings = {(r["city"], r["zone_id"]): r["geometry"] for r in zones.collect()}
    for r in got:
        ring = rings[r["city"], r["zone_id"]]
        sides = [[p[4] / p[5] for p in usable if p[0] == side and p[1] == r["city"] and ring and _inside(p[2], p[3], ring)]
                 for side in (0, 1)]
        assert [r["sales_2018"], r["listings_now"]] == [len(s) for s in sides]
        old, new = (sum(s) / len(s) if s else None for s in sides)
        for name, want in (("price_per_sqm_2018", old), ("price_per_sqm_now", new),
                           ("change_pct", 100 * (new - old) / old if old and new else None)):
            assert r[name] is None if want is None else math.isclose(r[name], want, rel_tol=1e-9)


def test_feature_importances_sum_to_one(spark):
    rows = market.run_price_model_feature_importance(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert [r["feature"] for r in rows][:2] == ["bathrooms", "isparking"]
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, rel_tol=1e-9)


def test_feature_importances_need_the_held_out_rows_once(spark, monkeypatch):
    rng = random.Random(8)
    values = [[rng.random() for _ in FEATURES] for _ in range(60)]
    rows = spark.createDataFrame([(*v, 3 * v[0] + v[5] + rng.random() / 9) for v in values], ", ".join(f"{c} double" for c in [*FEATURES, "price"]))
    model = models.fit(rows, models.linear())
    read = spark.sparkContext.accumulator(0)

    def counted(price):
        read.add(1)
        return price
    monkeypatch.setattr(training, "saved_price_model", lambda *_: model)
    monkeypatch.setattr(training, "held_out_rows", lambda *_: rows.withColumn("price", F.udf(counted, "double")("price")))
    got = {r["feature"]: r["importance"] for r in market.run_price_model_feature_importance(spark, "unused").collect()}
    assert read.value == len(values)
    weights, base, data = model.stages[-1].coefficients, model.stages[-1].intercept, [[*r] for r in rows.collect()]
    means = [sum(r[i] for r in data) / len(data) for i in range(len(FEATURES))]

    def error(left_out=None):
        return math.sqrt(sum((base + sum(w * (means[i] if i == left_out else r[i]) for i, w in enumerate(weights)) - r[-1]) ** 2
                             for r in data) / len(data))
    extra = [max(0.0, error(i) - error()) for i in range(len(FEATURES))]
    for name, e in zip(FEATURES, extra, strict=True):
        assert math.isclose(got[name], e / sum(extra), rel_tol=1e-6, abs_tol=1e-9)
