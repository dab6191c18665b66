"""Blending, rounding, ensembles and the model gate on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bookcurve.functions.columns import round_clip, sanitize_nonfinite
from bookcurve.operators import evaluation as ev

FC = "route_key string, run_name string, final_seatcount long"


def test_sanitize_and_round_clip(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (float("-inf"),), (2e6,)], "x double")
    got = [r.y for r in df.select(sanitize_nonfinite(F.col("x")).alias("y")).collect()]
    assert got == [0.0, 0.0, 1e6, -1e6, 2e6]
    vals = spark.createDataFrame([(2.5,), (3.5,), (-0.4,), (None,)], "x double")
    assert [r.y for r in vals.select(round_clip(F.col("x")).alias("y")).collect()] == [2, 4, 0, None]


def test_mean_ensemble_needs_every_member(spark):
    d = dt.date(2024, 9, 1)
    rows = [(d, 1, 2, m, t, "holdout", 10.0) for m in ev.TREE_MODELS for t in ev.TIERS]
    rows += [(d, 3, 4, "leafwise", "1K", "holdout", 5.0)]
    preds = spark.createDataFrame(rows, "doj date, srcid long, destid long, model string, tier string, "
                                        "split string, prediction double")
    got = ev.mean_ensemble(preds).collect()
    assert [(r.srcid, r.prediction) for r in got] == [(1, 10.0)]


def test_weighted_ensemble_does_not_normalise(spark):
    d = dt.date(2024, 9, 1)
    rows = [(d, 1, 2, "context", t, "holdout", 4.0) for t in ev.TIERS]
    preds = spark.createDataFrame(rows, "doj date, srcid long, destid long, model string, tier string, "
                                        "split string, prediction double")
    got = ev.weighted_ensemble(preds, {"1K": 1.0, "2K": 1.0, "3K": 1.0, "6K": 1.0}).first()
    assert got.prediction == 16.0
