"""Backtest scoring: labels, errors, ensembles and model choice.

Predictions are rows ``(journey, model, tier, split, prediction)``; labels are
the deduplicated labelled journeys. Ensembles group by journey, so they never
rely on rows lining up by position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookcurve.sources.tables import JOURNEY_KEY

TREE_MODELS = ["leafwise", "depthwise", "symmetric"]
CONTEXT_MODEL = "context"
TIERS = ["1K", "2K", "3K", "6K"]
RMSE_TARGET = 600.0
LABEL = "final_seatcount"


def labels(train: DataFrame) -> DataFrame:
    """Labelled journeys: non-null labels, exact repeats once."""
    return (train.where(F.col(LABEL).isNotNull())
            .select(*JOURNEY_KEY, F.col(LABEL).cast("double").alias(LABEL)).distinct())


def with_labels(preds: DataFrame, lab: DataFrame) -> DataFrame:
    """Predictions that have a label; unlabelled predictions drop out."""
    return preds.join(lab, on=JOURNEY_KEY, how="inner")


def rmse_expr(pred: str = "prediction", label: str = LABEL):
    return F.sqrt(F.avg(F.pow(F.col(pred) - F.col(label), 2)))


def rmse_by(labelled: DataFrame, keys: Sequence[str], count_name: str = "journeys",
            pred: str = "prediction") -> DataFrame:
    return labelled.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                       rmse_expr(pred).alias("rmse"))


def mean_ensemble(preds: DataFrame, models: Sequence[str] = TREE_MODELS,
                  tiers: Sequence[str] = TIERS, by: Sequence[str] = ("split",)) -> DataFrame:
    """Equal-weight mean per journey over every (model, tier); journeys missing one drop out."""
    needed = len(models) * len(tiers)
    return (preds.where(F.col("model").isin(list(models)) & F.col("tier").isin(list(tiers)))
            .groupBy(*JOURNEY_KEY, *by)
            .agg(F.avg("prediction").alias("prediction"),
                 F.count_distinct("model", "tier").alias("_members"))
            .where(F.col("_members") == needed)
            .drop("_members"))


def weighted_ensemble(preds: DataFrame, weights: Mapping[str, float] | None = None,
                      model: str = CONTEXT_MODEL, by: Sequence[str] = ()) -> DataFrame:
    """Sum of weight x prediction per journey over the weighted tiers; weights are not normalised.

    Journeys missing one of the weighted tiers drop out. The weights are a
    handful of constants, so they ride along as a literal map.
    """
    weights = dict(weights or {t: 1.0 / len(TIERS) for t in TIERS})
    wmap = F.create_map(*[x for t, w in weights.items() for x in (F.lit(t), F.lit(float(w)))])
    return (preds.where((F.col("model") == model) & F.col("tier").isin(list(weights)))
            .groupBy(*JOURNEY_KEY, *by)
            .agg(F.sum(F.element_at(wmap, F.col("tier")) * F.col("prediction")).alias("prediction"),
                 F.count_distinct("tier").alias("_members"))
            .where(F.col("_members") == len(weights))
            .drop("_members"))


def pick_lowest(scores: DataFrame, by: Sequence[str], metric: str, order: Sequence[str]) -> DataFrame:
    """Row with the lowest ``metric`` per ``by`` group; ties go to the smallest ``order`` values."""
    w = Window.partitionBy(*by).orderBy(F.col(metric).asc_nulls_last(), *[F.col(c).asc() for c in order])
    return scores.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def best_models(preds: DataFrame, lab: DataFrame) -> DataFrame:
    """Best tree (model, tier) by validation RMSE; best context tier, mean included, by holdout RMSE."""
    labelled = with_labels(preds, lab)
    scores = rmse_by(labelled, ["model", "tier", "split"])
    trees = (scores.where(F.col("model").isin(TREE_MODELS) & (F.col("split") == "validation"))
             .select(F.lit("trees").alias("family"), "model", "tier", "rmse"))
    context_tiers = (scores.where((F.col("model") == CONTEXT_MODEL) & (F.col("split") == "holdout"))
                     .select(F.lit("context").alias("family"), "model", "tier", "rmse"))
    holdout = preds.where(F.col("split") == "holdout")
    ctx_mean = with_labels(mean_ensemble(holdout, [CONTEXT_MODEL], TIERS, by=()), lab)
    ctx_mean_score = ctx_mean.agg(rmse_expr().alias("rmse"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0).select(F.lit("context").alias("family"), F.lit(CONTEXT_MODEL).alias("model"),
                                F.lit("mean").alias("tier"), "rmse")
    candidates = trees.unionByName(context_tiers).unionByName(ctx_mean_score)
    return pick_lowest(candidates, ["family"], "rmse", ["model", "tier"])


def rmse_gate(preds: DataFrame, lab: DataFrame, target: float = RMSE_TARGET) -> DataFrame:
    """Holdout RMSE per (model, tier) with a flag when it exceeds ``target``."""
    labelled = with_labels(preds.where(F.col("split") == "holdout"), lab)
    return (rmse_by(labelled, ["model", "tier"])
            .select("model", "tier", F.col("rmse").alias("holdout_rmse"),
                    (F.col("rmse") > F.lit(target)).alias("above_target")))


def member_errors(preds: DataFrame, lab: DataFrame, members: Sequence[tuple[str, str]]) -> DataFrame:
    """Per journey with a finite label and a finite prediction of every member: ``errors`` in member order."""
    def finite(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf"))

    index = preds.sparkSession.createDataFrame([(i, *m) for i, m in enumerate(members)],
                                               "member int, model string, tier string")
    error = F.struct("member", (F.col("prediction") - F.col(LABEL)).alias("error"))
    return (preds.where(finite("prediction")).join(F.broadcast(index), ["model", "tier"])
            .dropDuplicates([*JOURNEY_KEY, "member"])
            .join(lab.where(finite(LABEL)).dropDuplicates(JOURNEY_KEY), JOURNEY_KEY)
            .groupBy(*JOURNEY_KEY).agg(F.sort_array(F.collect_list(error))["error"].alias("errors"))
            .where(F.size("errors") == len(members)))


def error_products(errors: DataFrame, width: int) -> tuple[int, list[list[float]]]:
    """Number of journeys and the mean product of the errors of each pair of members."""
    e = F.col("errors")
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    row = errors.agg(F.count(F.lit(1)), *[F.avg(e[i] * e[j]) for i, j in pairs]).first()
    out = [[0.0] * width for _ in range(width)]
    if row[0]:
        for (i, j), mean in zip(pairs, row[1:]):
            out[i][j] = out[j][i] = mean
    return row[0], out
