"""The snapshot feed: validation, quarantine, anomaly flags and upserts.

The feed delivers rows late, repeats them and corrects snapshots by sending a
later version. Ingest keeps the latest valid version of each snapshot;
invalid rows are kept aside with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookcurve.functions.columns import route_text
from bookcurve.operators.snapshots import current_snapshots
from bookcurve.sources.tables import JOURNEY_KEY, SNAPSHOT_KEY, TRANSACTIONS_SCHEMA

FEED_COLUMNS = [f.name for f in TRANSACTIONS_SCHEMA.fields]
MICROS_PER_DAY = 86_400_000_000


def invalid_reason(df: DataFrame):
    """Why a feed row is invalid, or null when it is valid; null counters are valid."""
    return (F.when(F.col("dbd") != F.datediff(F.col("doj"), F.col("doi")), F.lit("dbd_mismatch"))
            .when(F.col("dbd") < 0, F.lit("negative_dbd"))
            .when(F.col("cumsum_seatcount") < 0, F.lit("negative_seatcount"))
            .when(F.col("cumsum_searchcount") < 0, F.lit("negative_searchcount")))


def validate(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason``)."""
    tagged = feed.withColumn("reason", invalid_reason(feed))
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def snapshot_table(valid: DataFrame) -> DataFrame:
    """Current version of each valid snapshot, with route text."""
    return current_snapshots(valid).select(
        "doj", "doi", "srcid", "destid", route_text("srcid", "destid").alias("route"),
        "srcid_region", "destid_region", "srcid_tier", "destid_tier",
        "cumsum_seatcount", "cumsum_searchcount", "dbd", "loaded_at")


def anomalies(feed: DataFrame) -> DataFrame:
    """Distinct feed rows flagged late, repeated, superseded or as a cumulative dip.

    late: loaded on or after midnight (UTC) of the day after the snapshot date.
    repeated: the exact row occurs more than once. superseded: a later version
    of the snapshot exists. dip: seats fell from the previous current snapshot
    of the journey (superseded rows are never dips).

    The feed is dealt by journey once, which suits every step.
    """
    rows = feed.repartition(*JOURNEY_KEY).groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    latest = F.max("loaded_at").over(Window.partitionBy(*SNAPSHOT_KEY))
    versions = rows.withColumn("superseded", F.col("loaded_at") < latest).where(F.col("superseded").isNotNull())
    prev = F.lag("cumsum_seatcount").over(Window.partitionBy(*JOURNEY_KEY, "superseded").orderBy("doi"))
    flagged = versions.withColumn("dip", ~F.col("superseded") & F.coalesce(F.col("cumsum_seatcount") < prev, F.lit(False)))
    late = F.unix_micros(F.col("loaded_at")) >= (F.unix_date(F.col("doi")) + 1) * F.lit(MICROS_PER_DAY)
    out = flagged.select(*SNAPSHOT_KEY, "loaded_at", late.alias("late"),
                         (F.col("_copies") > 1).alias("repeated"), "superseded", "dip")
    return out.where(F.col("late") | F.col("repeated") | F.col("superseded") | F.col("dip")).select(
        "srcid", "destid", "doj", "doi", "loaded_at", "late", "repeated", "superseded", "dip")


UPSERT_VALUES = ["cumsum_seatcount", "cumsum_searchcount"]


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per snapshot key: latest counters and loaded_at, and every distinct loaded_at seen."""
    latest = F.max_by(F.struct(*[F.col(c) for c in UPSERT_VALUES], F.col("loaded_at")), F.col("loaded_at"))
    return (rows.groupBy(*SNAPSHOT_KEY)
            .agg(latest.alias("_v"), F.array_sort(F.collect_set("loaded_at")).alias("seen"))
            .select(*SNAPSHOT_KEY, *[F.col(f"_v.{c}").alias(c) for c in UPSERT_VALUES],
                    F.col("_v.loaded_at").alias("loaded_at"), "seen"))


def merge_snapshots(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of feed rows into a snapshot table (``latest_versions`` layout).

    A batch version replaces the table row when it is later; new keys are
    inserted. ``seen`` keeps the distinct versions per key, so applying the
    same batch twice changes nothing. The set per key is bounded by the number
    of corrections of one snapshot.
    """
    b = latest_versions(batch)
    e = existing.alias("e")
    n = b.alias("b")
    j = e.join(n, on=SNAPSHOT_KEY, how="full_outer")
    take_new = F.col("e.loaded_at").isNull() | (F.col("b.loaded_at") > F.col("e.loaded_at"))
    take_new = F.coalesce(take_new, F.lit(False))
    cols = [F.when(take_new, F.col(f"b.{c}")).otherwise(F.col(f"e.{c}")).alias(c)
            for c in [*UPSERT_VALUES, "loaded_at"]]
    seen = F.array_sort(F.array_union(F.coalesce(F.col("e.seen"), F.array().cast("array<timestamp>")),
                                      F.coalesce(F.col("b.seen"), F.array().cast("array<timestamp>"))))
    return j.select(*SNAPSHOT_KEY, *cols, seen.alias("seen"))


def with_versions(table: DataFrame) -> DataFrame:
    return table.withColumn("versions", F.size("seen").cast("long"))
