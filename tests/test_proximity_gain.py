"""The gain from distances, where the price depends on one."""

from __future__ import annotations

import numpy as np

from tasador.ml import models as M
from tasador.plans.proximity_gain import BASE, DISTANCES, proximity_price_gain


def _sales(spark, n: int):
    # Made-up sales: the price falls with the distance to the metro; Castellana is unknown throughout.
    rng = np.random.default_rng(1)
    rows = [(f"A{i // 2}", 201803 + 3 * (i % 2), float(300_000 - 100 * m), 1, 0, 40.4, -3.7, int(r), 80, None, 5.0, float(m))
            for i, (m, r) in enumerate(zip(rng.uniform(0, 2000, n), rng.integers(1, 5, n), strict=True))]
    names = ["ASSETID", "PERIOD", "PRICE", *BASE[:-2], *DISTANCES]
    kinds = ["string", "long", "double", "long", "long", "double", "double", "long", "long", "double", "double", "double"]
    return spark.createDataFrame(rows, ", ".join(f"{a} {b}" for a, b in zip(names, kinds, strict=True)))


def test_known_distance_lowers_the_error(spark, tmp_path):
    root = str(tmp_path)
    base, near = proximity_price_gain(_sales(spark, 600), root, rounds=5).collect()
    assert (base["feature_set"], near["feature_set"]) == ("base", "proximity")
    assert base["train_rows"] == near["train_rows"] and base["train_rows"] + base["test_rows"] == 600
    assert near["rmse"] < base["rmse"] / 2 and near["r2"] > 0.8
    used = M.load(f"{root}/models/price_gain_proximity").stages[0].getInputCols()
    assert used == BASE + DISTANCES[1:]


def test_no_sales(spark, tmp_path):
    got = [tuple(r) for r in proximity_price_gain(_sales(spark, 600).limit(0), str(tmp_path)).collect()]
    assert got == [("base", 0, 0, None, None, None), ("proximity", 0, 0, None, None, None)]
