"""Ensemble weights: simplex bounds, optimality and the journeys that count."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from bookcurve.models.ensemble_weights import simplex_weights
from bookcurve.operators import evaluation as ev


def test_weights_beat_a_dense_search():
    rng = np.random.default_rng(1)
    for _ in range(20):
        errors = rng.normal(size=(50, 3)) @ rng.normal(size=(3, 3)) + rng.normal(size=3)
        products = errors.T @ errors / 50
        w = simplex_weights(products)
        trials = rng.dirichlet(np.ones(3), 20_000)
        assert w.min() >= 0 and w.sum() == pytest.approx(1.0)
        assert w @ products @ w <= np.einsum("ij,jk,ik->i", trials, products, trials).min() * (1 + 1e-5)


def test_opposite_errors_cancel_and_equal_members_are_fine():
    assert simplex_weights(np.array([[1.0, -1.0], [-1.0, 1.0]])) == pytest.approx([0.5, 0.5])
    assert simplex_weights(np.ones((4, 4))).sum() == pytest.approx(1.0)
    assert simplex_weights(np.zeros((2, 2))).sum() == pytest.approx(1.0)


def test_only_journeys_with_every_member_count(spark):
    day = dt.date(2024, 9, 1)
    rows = [(day, 1, 2, "a", "1K", 12.0), (day, 1, 2, "a", "1K", 12.0), (day, 1, 2, "b", "1K", 7.0),
            (day, 3, 4, "a", "1K", 12.0), (day, 3, 4, "b", "1K", float("nan")),
            (day, 5, 6, "a", "1K", 1.0), (day, 5, 6, "b", "1K", 1.0)]
    preds = spark.createDataFrame(rows, "doj date, srcid long, destid long, model string, tier string, prediction double")
    lab = spark.createDataFrame([(1, 2, day, 10.0), (3, 4, day, 10.0), (5, 6, day, float("inf"))],
                                "srcid long, destid long, doj date, final_seatcount double")
    journeys, products = ev.error_products(ev.member_errors(preds, lab, [("a", "1K"), ("b", "1K")]), 2)
    assert journeys == 1 and products == [[4.0, -6.0], [-6.0, 9.0]]
