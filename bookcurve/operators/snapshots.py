"""Current snapshots, the forecast horizon and lead-time bins.

The feed repeats rows, delivers late rows and corrects snapshots by sending a
new version with a later ``loaded_at``. A *current* snapshot is the latest
version of each (srcid, destid, doj, doi). Every curve feature is computed on
current snapshots taken at least ``min_dbd`` days before departure, so that the
features only use what is known at forecast time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookcurve.functions.columns import route_text
from bookcurve.sources.tables import JOURNEY_KEY, SNAPSHOT_KEY

FORECAST_HORIZON_DAYS = 15

# Lead-time bins, half-open on days before departure: (label, lower bound inclusive).
LEAD_TIME_BINS = [
    ("dbd_15_18", 15),
    ("dbd_18_21", 18),
    ("dbd_21_26", 21),
    ("dbd_26_31", 26),
    ("dbd_31_45", 31),
    ("dbd_45_plus", 45),
]
LEAD_TIME_LABELS = [label for label, _ in LEAD_TIME_BINS]


def current_snapshots(tx: DataFrame) -> DataFrame:
    """Latest delivered version of each snapshot; exact repeats collapse.

    Rows that share a key and a ``loaded_at`` are copies, so keeping the first
    row by ``loaded_at`` descending is exact. Rows are dealt by journey, which also
    suits the curve windows that follow, so they are not shuffled again for those.
    """
    latest = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("loaded_at").desc())
    return (tx.repartition(*JOURNEY_KEY).withColumn("_version", F.row_number().over(latest))
            .where(F.col("_version") == 1)
            .drop("_version"))


def horizon(snapshots: DataFrame, min_dbd: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """Snapshots taken at least ``min_dbd`` days before departure."""
    return snapshots.where(F.col("dbd") >= F.lit(min_dbd))


def with_route(df: DataFrame) -> DataFrame:
    return df.withColumn("route", route_text("srcid", "destid"))


def lead_time_bin(dbd="dbd"):
    col = F.col(dbd) if isinstance(dbd, str) else dbd
    expr = None
    for (label, _), (_, upper) in zip(LEAD_TIME_BINS[:-1], LEAD_TIME_BINS[1:]):
        expr = (F.when(col < upper, F.lit(label)) if expr is None
                else expr.when(col < upper, F.lit(label)))
    return expr.otherwise(F.lit(LEAD_TIME_BINS[-1][0]))


def with_lead_time_bin(df: DataFrame) -> DataFrame:
    return df.withColumn("dbd_bin", lead_time_bin("dbd"))


def horizon_snapshots(tx: DataFrame, min_dbd: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """Current horizon snapshots with route text and lead-time bin."""
    return with_lead_time_bin(with_route(horizon(current_snapshots(tx), min_dbd)))
