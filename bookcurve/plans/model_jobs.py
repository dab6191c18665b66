"""Model jobs: boosted-tree backtests, holdout fits and the refit submission.

All of them read the feature store (top 6,000 features by importance) and cut
it into tiers. Labels are the journeys' non-null final seat counts; the time
split puts journeys before M - 120 days in train, M - 120 to M - 60 in
validation and from M - 60 on in the holdout, M being the latest labelled date.

Each profile runs its full number of boosting rounds; a trial run can pass a
profile with fewer.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.functions.columns import round_clip
from bookcurve.models import boosting
from bookcurve.models.boosting import Profile
from bookcurve.operators import evaluation, splits
from bookcurve.plans.feature_store import feature_store, selected_names, tier_indices
from bookcurve.session import run_folder
from bookcurve.sources import sinks
from bookcurve.sources.tables import JOURNEY_KEY

log = logging.getLogger(__name__)

LABEL = "final_seatcount"


def _store(spark: SparkSession, data_dir: str) -> tuple[list[str], DataFrame]:
    names = selected_names(spark, data_dir)
    return names, feature_store(spark, data_dir, names)


def _binned(spark: SparkSession, store: DataFrame, profile: Profile, out_dir: str) -> tuple[DataFrame, list[np.ndarray]]:
    """The store's rows as bin numbers for one profile, written once, and the bin edges of the labelled ones."""
    edges = boosting.bin_edges(store.where(F.col(LABEL).isNotNull()), profile.bins)
    path = sinks.table_store.commit_version(boosting.with_bins(store, edges), f"{out_dir}/bins_{profile.name}")
    return spark.read.parquet(path), edges


def _rmse(pred: DataFrame) -> float:
    value = pred.agg(evaluation.rmse_expr()).first()[0]
    return float("nan") if value is None else float(value)


def _importances(spark: SparkSession, model: boosting.Model, names: list[str], indices: list[int]) -> DataFrame:
    gains = model.importances()
    return spark.createDataFrame([(names[i], float(gains[i])) for i in indices], "feature string, importance double")


def fit_holdout(spark: SparkSession, data_dir: str, profile: Profile) -> DataFrame:
    """Fit one profile on labelled journeys before the holdout; predict the holdout journeys.

    Uses the 6,000-name tree tier. Records the parameters and holdout RMSE and
    writes the model's feature importances below the work folder.
    """
    names, store = _store(spark, data_dir)
    indices = tier_indices(spark, data_dir, names, "trees")["6K"]
    out_dir = run_folder(spark, f"train_{profile.name}")
    rows, edges = _binned(spark, store, profile, out_dir)
    data = splits.with_split(rows.where(F.col(LABEL).isNotNull()))
    fitting, holdout = data.where(F.col("split") != "holdout"), data.where(F.col("split") == "holdout")
    model = boosting.fit(fitting, edges, profile, indices)
    path = sinks.table_store.commit_version(
        holdout.select(*JOURNEY_KEY, LABEL, model.prediction().alias("prediction")), f"{out_dir}/predictions")
    pred = spark.read.parquet(path)
    record = {"model": profile.name, "tier": "6K", "n_features": len(indices), "params": boosting.describe(profile),
              "holdout_rmse": _rmse(pred), "mean_label_rmse": _rmse(holdout.select(LABEL, F.lit(model.base).alias("prediction")))}
    sinks.write_experiments(spark, [record], out_dir, "experiment")
    sinks.write_importances(_importances(spark, model, names, indices), out_dir, "importance")
    log.info("holdout fit %s", record)
    return pred.select("doj", "srcid", "destid", "prediction")


def train_boosted_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf-wise profile fitted before the holdout, predicting each holdout journey."""
    return fit_holdout(spark, data_dir, boosting.PROFILES["leafwise"])


def train_boosted_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-wise profile fitted before the holdout, predicting each holdout journey."""
    return fit_holdout(spark, data_dir, boosting.PROFILES["depthwise"])


def train_boosted_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric-tree profile fitted before the holdout, predicting each holdout journey."""
    return fit_holdout(spark, data_dir, boosting.PROFILES["symmetric"])


def backtest_grid(spark: SparkSession, data_dir: str, profiles: Sequence[Profile] = tuple(boosting.PROFILES.values())) -> DataFrame:
    """Backtest each profile on each tree tier: fit train -> score validation, refit train + validation -> holdout.

    The data is binned once per profile; a tier is a choice of its columns. Every experiment is recorded with its
    parameters and scores, and the summary of all experiments is saved.
    """
    names, store = _store(spark, data_dir)
    tiers = tier_indices(spark, data_dir, names, "trees")
    out_dir = run_folder(spark, "boosted_backtest_grid")
    records = []
    for profile in profiles:
        rows, edges = _binned(spark, store, profile, out_dir)
        data = splits.with_split(rows.where(F.col(LABEL).isNotNull()))
        for tier, indices in tiers.items():
            scores = {}
            for window, known in (("validation", ["train"]), ("holdout", ["train", "validation"])):
                model = boosting.fit(data.where(F.col("split").isin(known)), edges, profile, indices)
                scored = data.where(F.col("split") == window).select(LABEL, model.prediction().alias("prediction"))
                scores[window] = _rmse(scored)
            records.append({"model": profile.name, "tier": tier, "n_features": len(indices),
                            "params": boosting.describe(profile),
                            "val_rmse": scores["validation"], "holdout_rmse": scores["holdout"]})
    sinks.write_experiments(spark, records, out_dir, "experiments")
    columns = ["model", "tier", "n_features", "val_rmse", "holdout_rmse"]
    summary = spark.createDataFrame([[r[c] for c in columns] for r in records],
                                    "model string, tier string, n_features long, val_rmse double, holdout_rmse double")
    summary_path = sinks.table_store.commit_version(summary, f"{out_dir}/summary")
    return spark.read.parquet(summary_path)


def boosted_backtest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and holdout RMSE of three boosted profiles on four feature tiers."""
    return backtest_grid(spark, data_dir)


def refit_submission(spark: SparkSession, data_dir: str, profiles: Sequence[Profile] = tuple(boosting.PROFILES.values()),
                     version: str = "trees_mean") -> DataFrame:
    """Refit every (profile, tier) on all labelled journeys and forecast each journey to forecast.

    The forecast is the mean of the models' predictions, rounded half to even
    and floored at zero. Writes the submission under a versioned name, each
    model's feature importances, and zeros for the averaged model.
    """
    names, store = _store(spark, data_dir)
    tiers = tier_indices(spark, data_dir, names, "trees")
    out_dir = run_folder(spark, "refit_submission")
    forecasts = []
    for profile in profiles:
        rows, edges = _binned(spark, store, profile, out_dir)
        target = rows.where(F.col("route_key").isNotNull())
        for tier, indices in tiers.items():
            model = boosting.fit(rows, edges, profile, indices)
            name = f"{profile.name}_{tier}"
            sinks.write_importances(_importances(spark, model, names, indices), out_dir, f"importance_{name}")
            path = sinks.table_store.commit_version(
                target.select("route_key", model.prediction().alias("prediction")), f"{out_dir}/forecast_{name}")
            forecasts.append(spark.read.parquet(path))
    submission = (reduce(DataFrame.unionByName, forecasts).groupBy("route_key")
                  .agg(round_clip(F.avg("prediction")).alias("final_seatcount")))
    zeros = spark.createDataFrame([(n, 0.0) for n in names], "feature string, importance double")
    sinks.write_importances(zeros, out_dir, "importance_mean_ensemble")
    path = sinks.write_submission(submission, out_dir, version)
    return sinks.read_submission(spark, path)


def refit_forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forecast of the twelve refitted tree models for every journey to forecast."""
    return refit_submission(spark, data_dir)
