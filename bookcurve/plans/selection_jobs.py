"""Jobs over the feature importance list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.operators import selection
from bookcurve.operators.catalog import GRAINS
from bookcurve.sources import tables


def top_k_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6,000 most important features with their rank."""
    return selection.top_k(tables.importance(spark, data_dir))


def usable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue features left for tree models after the denylist."""
    return selection.usable(tables.importance(spark, data_dir)).select("feature", "importance")


_DENY = ", ".join(f"'{n}'" for n in selection.TREE_DENYLIST)

USABLE_FEATURES_SQL = f"SELECT feature, importance FROM importance WHERE feature NOT IN ({_DENY})"


def feature_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested 1K/2K/3K/6K feature sets for tree and context models."""
    return selection.tiers(tables.importance(spark, data_dir)).select("mode", "tier", "feature")


_KEYS = ", ".join(f"'{n}'" for n in selection.KEY_COLUMNS)

FEATURE_TIERS_SQL = f"""
WITH r AS (SELECT feature, row_number() OVER (ORDER BY importance DESC, feature) AS rk FROM importance),
c AS (SELECT feature, row_number() OVER (ORDER BY importance DESC, feature) AS rk FROM importance
      WHERE feature NOT IN ({_KEYS})),
t AS (SELECT * FROM (VALUES ('1K', 1000), ('2K', 2000), ('3K', 3000), ('6K', 6000)) v(tier, size))
SELECT 'trees' AS mode, tier, feature FROM r JOIN t ON rk <= size WHERE feature NOT IN ({_DENY})
UNION ALL
SELECT 'context', tier, feature FROM c JOIN t ON rk <= size
"""


_GRAIN_NAMES = "|".join(sorted((name for name, _ in GRAINS), key=len, reverse=True))
#: Pattern, family and grain of feature names; the first that fits counts, and a null grain is its group 1.
NAME_FAMILIES = [
    ("^route_dbd_.*$", "lead_time_profile", "route_dbd"),
    ("^bookings_(within|after)_.*$", "lead_time_count", "trans"),
    ("^.*_lag[0-9]+$", "lag", "trans"),
    ("^.*_pct[0-9]+$", "change", "trans"),
    ("^.*_[0-9]+d_(mean|std|max|min)$", "rolling", "trans"),
    (f"^({_GRAIN_NAMES})_unique_routes$", "distinct_routes", None),
    (f"^({_GRAIN_NAMES})_.*_(mean|std|min|max|median|count|last|first|sum|q[0-9]+)$", "grain_statistic", None),
]


def feature_family_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, used names and total gain per feature family and grain, with its share of all gain."""
    family, grain = F.lit("calendar"), F.lit("spine")
    for pattern, name, of in reversed(NAME_FAMILIES):
        fits = F.col("feature").rlike(pattern)
        family = F.when(fits, name).otherwise(family)
        grain = F.when(fits, F.lit(of) if of else F.regexp_extract("feature", pattern, 1)).otherwise(grain)
    grouped = (tables.importance(spark, data_dir).groupBy(family.alias("family"), grain.alias("grain"))
               .agg(F.count("*").alias("features"), F.count_if(F.col("importance") > 0).alias("used"),
                    F.sum("importance").alias("total_gain")))
    total = tables.importance(spark, data_dir).agg(F.sum("importance").alias("all_gain"))
    return (grouped.crossJoin(F.broadcast(total))
            .select("family", "grain", "features", "used", "total_gain",
                    F.try_divide("total_gain", "all_gain").alias("share")))
