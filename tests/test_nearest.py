"""The nearest points against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from tasador.operators.nearest import close_pairs, nearest_points


def _all_pairs(rows: list[tuple], k: int) -> dict:
    ids = np.array([r[0] for r in rows])
    group = np.array([r[1] for r in rows])
    lat, lon = np.radians([r[2] for r in rows]), np.radians([r[3] for r in rows])
    found = {}
    for i in range(len(rows)):
        a = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        metres = 2 * 6371000 * np.arcsin(np.sqrt(np.minimum(a, 1)))
        order = [j for j in np.lexsort((ids, metres)) if j != i and group[j] == group[i]][:k]
        found[int(ids[i])] = [(int(ids[j]), round(float(metres[j]), 3)) for j in order]
    return found


def test_equals_all_pairs_in_towns_at_one_spot_and_across_the_date_line(spark):
    rng = np.random.default_rng(3)
    places = [*(rng.normal([40.4, -3.7], 0.02, (250, 2))), *(rng.normal([40.4, -3.7], 2, (40, 2))),
              *([[40.41, -3.71]] * 30), *rng.uniform([-90, -180], [90, 180], (40, 2)), [10, 179.999], [10, -179.999], [90, 5]]
    rows = [(i, i % 2, float(a), float(b)) for i, (a, b) in enumerate(places)] + [(900, 7, 1.0, 1.0), (901, 8, 1.0, 1.0), (902, 8, 3.0, 1.0)]
    points = spark.createDataFrame([*rows, (950, None, 1.0, 1.0), (951, 1, None, 1.0)], "code long, rooms int, lat double, lon double")
    got: dict = {r[0]: [] for r in rows}
    for r in sorted(nearest_points(points, 5, "code", "rooms", "lat", "lon").collect()):
        got[r["id"]].append((r["near_id"], round(r["distance_m"], 3)))
    assert got == _all_pairs(rows, 5)


def test_no_points(spark):
    assert nearest_points(spark.createDataFrame([], "code long, rooms int, lat double, lon double"), 5, "code", "rooms", "lat",
                          "lon").count() == 0


def test_crowded_points_meet_only_those_around_them(spark):
    spots = np.random.default_rng(4).uniform(0, 40, (1000, 2))
    points = spark.createDataFrame([(i, 1, float(x), float(y), 0.0) for i, (x, y) in enumerate(spots)], "id long, group int, x double, y double, z double")
    pairs = close_pairs(points, points.withColumnRenamed("id", "near_id"), 6).select("id", "near_id").collect()
    assert len(pairs) < 0.15 * len(spots) ** 2
    met = set(map(tuple, pairs))
    for i, spot in enumerate(spots):
        assert {(i, int(j)) for j in np.argsort(((spots - spot) ** 2).sum(axis=1))[:6]} <= met
