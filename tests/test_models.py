"""Price models: the split, least squares, quality against the mean, and a
saved model predicting the same after reloading."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tasador.ml import features as MF
from tasador.ml import models as M
from tasador.plans import training
from tasador.plans.gold import gold_table
from tasador.schemas import FEATURES, LABEL
from tests.conftest import data_root


def _split(spark):
    gold = gold_table(spark, os.path.join(data_root(), "sf0.01"))
    train, test = MF.split_rows(gold)
    return train.cache(), test.cache()


def test_split_is_stable_and_disjoint(spark):
    train, test = _split(spark)
    a = {r[0] for r in train.select("listing_id").distinct().collect()}
    b = {r[0] for r in test.select("listing_id").distinct().collect()}
    assert a and b and not (a & b)
    again = spark.createDataFrame([(i,) for i in sorted(a)[:50]], "listing_id string")
    assert all(r["split"] == "train" for r in MF.assign_split(again).collect())


def test_linear_fit_equals_least_squares(spark):
    train, _ = _split(spark)
    model = M.fit(train, M.linear())
    pdf = train.select(*FEATURES, LABEL).toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy() for f in FEATURES])
    beta, *_ = np.linalg.lstsq(x, pdf[LABEL].to_numpy(), rcond=None)
    lr = model.stages[-1]
    got = np.concatenate([[lr.intercept], lr.coefficients.toArray()])
    pred_np = x @ beta
    pred_spark = x @ got
    # Compare fitted values: the normal equations are ill-conditioned in year.
    assert np.allclose(pred_spark, pred_np, rtol=1e-6, atol=1e-3)


def test_models_beat_the_mean_and_reload_identically(spark, tmp_path):
    train, test = _split(spark)
    baseline = M.mean_baseline_rmse(train, test)
    for name, est in [("tree", M.decision_tree()), ("boost", M.boosted_trees(rounds=10))]:
        model = M.fit(train, est)
        metrics = M.regression_metrics(model.transform(test)).first()
        assert metrics["rmse"] < baseline, name
        path = M.save(model, str(tmp_path / name))
        again = M.load(path)
        a = model.transform(test).select("listing_id", "period", "prediction")
        b = again.transform(test).select("listing_id", "period", F.col("prediction").alias("p2"))
        assert a.join(b, ["listing_id", "period"]).where("abs(prediction - p2) > 1e-9").count() == 0


def test_metrics_match_the_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    train, test = _split(spark)
    scored = M.fit(train, M.linear()).transform(test)
    m = M.regression_metrics(scored).first()
    for metric in ("rmse", "mae", "r2"):
        ev = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName=metric)
        assert abs(ev.evaluate(scored) - m[metric]) <= 1e-6 * max(1.0, abs(m[metric]))


def test_feature_drift_equals_all_pairs_of_shares(spark):
    rng = np.random.default_rng(3)
    old = np.round(rng.normal(0, 1, (300, 2)), 1)
    new = np.round(rng.normal(0.4, 2, (200, 2)), 1)
    frames = [spark.createDataFrame([tuple(map(float, r)) for r in side], "p double, q double") for side in (old, new)]
    for slices in (2, 7, 256):
        got = {r["feature"]: r for r in training.feature_drift(*frames, ["p", "q"], slices).collect()}
        for i, name in enumerate(("p", "q")):
            a, b = old[:, i], new[:, i]
            gap = max(abs(np.mean(a <= x) - np.mean(b <= x)) for x in np.concatenate([a, b]))
            assert np.isclose(got[name]["max_gap"], gap) and np.isclose(got[name]["request_mean"], b.mean())
    row = training.feature_drift(frames[0], frames[1].limit(0), ["p"]).first()
    assert (row["request_rows"], row["request_mean"], row["max_gap"]) == (0, None, None)
