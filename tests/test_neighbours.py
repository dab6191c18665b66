"""Exact nearest-neighbour search against a brute-force ranking."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from bookcurve.models.neighbours import exact_knn, fit_grid

SCHEMA = "doj date, srcid long, destid long, x double, y double, label double"


def _brute(points, queries, k):
    out = {}
    for q in queries:
        ranked = sorted(points, key=lambda p: ((q[3] - p[3]) ** 2 + (q[4] - p[4]) ** 2, p[0], p[1], p[2]))[:k]
        out[q[:3]] = (sum(p[5] for p in ranked) / len(ranked), len(ranked))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_knn_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = dt.date(2024, 1, 1)
    points = []
    for i in range(300):
        # clustered and repeated coordinates make ties and dense cells
        x = rnd.choice([0.0, 0.0, 0.5, rnd.gauss(0, 1), rnd.gauss(3, 0.1)])
        y = rnd.choice([0.0, rnd.gauss(0, 1), rnd.gauss(-2, 0.05)])
        points.append((base + dt.timedelta(days=i % 90), 1 + i % 7, 100 + i % 3, x, y, float(rnd.randint(0, 50))))
    queries = [(base + dt.timedelta(days=200 + i), 1, 100, rnd.gauss(0, 2), rnd.gauss(0, 2), 0.0)
               for i in range(40)]
    queries.append((base + dt.timedelta(days=300), 2, 101, 50.0, -40.0, 0.0))
    pdf = spark.createDataFrame(points, SCHEMA)
    qdf = spark.createDataFrame(queries, SCHEMA).drop("label")
    got = {(r.doj, r.srcid, r.destid): (r.prediction, r.neighbours)
           for r in exact_knn(pdf, qdf, ["x", "y"], "label", 32).collect()}
    want = _brute(points, queries, 32)
    assert set(got) == set(want)
    for key, (pred, n) in want.items():
        assert got[key][1] == n
        assert got[key][0] == pytest.approx(pred)


def test_fewer_points_than_k(spark):
    d = dt.date(2024, 1, 1)
    pdf = spark.createDataFrame([(d, 1, 2, 0.0, 0.0, 4.0), (d, 1, 3, 1.0, 1.0, 8.0)], SCHEMA)
    qdf = spark.createDataFrame([(d, 9, 9, 0.2, 0.1, 0.0)], SCHEMA).drop("label")
    row = exact_knn(pdf, qdf, ["x", "y"], "label", 32).first()
    assert (row.prediction, row.neighbours) == (6.0, 2)


def test_cells_stay_small_where_axes_are_correlated(spark):
    rng = np.random.default_rng(5)
    x = rng.gamma(1.0, 3.0, 20_000)
    y = x + rng.normal(0, 0.01, len(x))
    points = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    sizes = np.unique(fit_grid(points, ("x", "y"), 25).cells(x, y), return_counts=True)[1]
    assert len(sizes) > 600 and sizes.max() < 3 * len(x) / 625
