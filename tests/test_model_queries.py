"""The jobs around the price model, on a model of a few rounds."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.ml import models as M
from tasador.plans import geo, training
from tasador.schemas import FEATURES, LABEL
from tasador.sources.tables import read_source, table_path
from tests.conftest import data_root


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """(source folder, warehouse, metrics, run rows) of a model trained for these tests."""
    before = spark.conf.get("spark.tasador.warehouse")
    root, source = str(tmp_path_factory.mktemp("models")), os.path.join(data_root(), "sf0.001")
    spark.conf.set("spark.tasador.warehouse", root)
    metrics, runs = training.train_price_model(spark, source, rounds=3)
    yield source, root, metrics, runs
    spark.conf.set("spark.tasador.warehouse", before)


def test_training_stores_model_metrics_and_run(spark, trained):
    source, root, metrics, runs = trained
    rows = spark.read.parquet(table_path(root, "gold", "model_rows"))
    model = M.load(training.model_path(spark, training.PRICE_MODEL))
    test = model.transform(rows.where("split = 'test'")).select("prediction", LABEL).toPandas()
    error = (test["prediction"] - test[LABEL]).to_numpy()
    assert metrics["test_rows"] == len(test) and metrics["train_rows"] == rows.where("split = 'train'").count()
    assert np.isclose(metrics["rmse"], np.sqrt((error ** 2).mean())) and np.isclose(metrics["mae"], np.abs(error).mean())
    logged = {r["name"]: r["value"] for r in runs.collect()}
    assert len(logged) == 7 and float(logged["rmse_xgb"]) == metrics["rmse"] and logged["maxIter"] == "3"
    # The same run again adds its own rows.
    training.train_price_model(spark, source, rounds=3)
    kept = spark.read.parquet(table_path(root, "runs", "model_runs")).groupBy("run_id").count().collect()
    assert [r["count"] for r in kept] == [7, 7]


def test_error_by_period_adds_up(spark, trained):
    source, _, metrics, _ = trained
    rows = training.run_model_error_by_period(spark, source).collect()
    total = sum(r["rows"] for r in rows)
    assert total == metrics["test_rows"]
    assert np.isclose(np.sqrt(sum(r["rows"] * r["rmse"] ** 2 for r in rows) / total), metrics["rmse"])


def test_requests_are_scored_like_rows(spark, trained):
    source, root, _, _ = trained
    valid = {}
    for r in read_source(spark, source, "scoring_requests").collect():
        try:
            found = json.loads(r["body"])["instances"]
        except (ValueError, KeyError, TypeError):
            continue
        for i, x in enumerate(found if isinstance(found, list) else []):
            if isinstance(x, list) and len(x) == len(FEATURES) and all(type(v) in (int, float) for v in x):
                valid[r["request_id"], i] = tuple(map(float, x))
    scored = training.run_score_price_requests(spark, source).collect()
    assert {(r["request_id"], r["instance_index"]): tuple(r[f] for f in FEATURES) for r in scored} == valid
    model = M.load(training.model_path(spark, training.PRICE_MODEL))
    rows = spark.createDataFrame([(*k, *v) for k, v in valid.items()],
                                 "request_id long, i int, " + ", ".join(f"{f} double" for f in FEATURES))
    want = {(r["request_id"], r["i"]): r["prediction"] for r in model.transform(rows).collect()}
    assert {(r["request_id"], r["instance_index"]): r["prediction"] for r in scored} == want
    assert spark.read.parquet(table_path(root, "quarantine", "scoring_requests")).count() > 0


def test_listing_gap_is_relative_to_the_prediction(spark, trained):
    rows = training.run_score_current_listings(spark, trained[0]).collect()
    assert rows and len({r["property_code"] for r in rows}) == len(rows)
    for r in rows:
        assert r["price"] is None or np.isclose(r["gap_pct"], 100 * (r["price"] - r["predicted"]) / r["predicted"])


def test_best_model_is_chosen_on_the_current_rows(spark, trained, monkeypatch):
    few = {"tree": M.decision_tree(depth=2), "deeper": M.decision_tree(depth=4), "copy": M.decision_tree(depth=4)}
    monkeypatch.setattr(M, "candidates", lambda: few)
    for source in (trained[0], os.path.join(data_root(), "odd")):
        compared = {r["model"]: r["rmse"] for r in training.compare_price_models(spark, source).collect()}
        assert set(compared) == set(few) and compared["deeper"] == compared["copy"]
        best = training.run_select_best_price_model(spark, source).collect()
        assert [tuple(r) for r in best] == [min(((m, e) for m, e in compared.items()), key=lambda x: (x[1], x[0]))]


def test_linear_coefficients_equal_least_squares(spark, trained):
    got = {r["term"]: r["coefficient"] for r in training.run_fit_linear_price(spark, trained[0]).collect()}
    rows = spark.read.parquet(table_path(trained[1], "gold", "model_rows")).where("split = 'train'").toPandas()
    x, y = rows[FEATURES].to_numpy(), rows[LABEL].to_numpy()
    scale = x.std(0)
    want = np.linalg.lstsq((x - x.mean(0)) / scale, y - y.mean(), rcond=None)[0] / scale
    assert np.allclose([got[f] for f in FEATURES], want, rtol=1e-4)
    assert np.isclose(got["intercept"], y.mean() - x.mean(0) @ want, rtol=1e-4)


def test_zone_prices_average_the_sales_of_each_zone(spark, sf001):
    zones = geo.run_assign_sales_to_zones(spark, sf001)
    prices = read_source(spark, sf001, "asset_sales").dropDuplicates(["ASSETID", "PERIOD"]).drop("region")
    rows = zones.join(prices, ["ASSETID", "PERIOD"]).select("region", "zone_id", "PERIOD", "PRICE", "CONSTRUCTEDAREA").toPandas()
    rows["ratio"] = (rows["PRICE"] / rows["CONSTRUCTEDAREA"]).where(rows["CONSTRUCTEDAREA"] > 0)
    want = {k: (len(g), g["ratio"].mean()) for k, g in rows.groupby(["region", "zone_id", "PERIOD"], dropna=False)}
    got = geo.run_sales_price_by_zone(spark, sf001).where(F.col("zone_id").isNotNull()).collect()
    assert got and all(r["sales"] == want[r["region"], r["zone_id"], r["PERIOD"]][0] and np.isclose(
        r["avg_price_per_sqm"] or np.nan, want[r["region"], r["zone_id"], r["PERIOD"]][1], equal_nan=True) for r in got)
