"""Boosted model jobs over the selected features, with few rounds."""

from __future__ import annotations

import glob
import json
from dataclasses import replace

from bookcurve.models.boosting import PROFILES
from bookcurve.plans import model_jobs
from bookcurve.sources import tables

SHORT = replace(PROFILES["depthwise"], name="short", rounds=64)


def test_grid_scores_every_tier(spark, small_dir):
    rows = {r.tier: r for r in model_jobs.backtest_grid(spark, small_dir, [SHORT]).collect()}
    assert set(rows) == {"1K", "2K", "3K", "6K"}
    assert all(0 < r.val_rmse < 1e6 and 0 < r.holdout_rmse < 1e6 and r.model == "short" for r in rows.values())
    assert rows["1K"].n_features < rows["6K"].n_features


def test_refit_forecasts_every_key_once(spark, small_dir):
    rows = model_jobs.refit_submission(spark, small_dir, [SHORT]).collect()
    assert sorted(r.route_key for r in rows) == sorted(r.route_key for r in tables.test(spark, small_dir).collect())
    assert all(r.final_seatcount >= 0 for r in rows)
