"""Jobs over the raw snapshot feed: ingest, anomaly report, upserts and skew reports."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookcurve.operators import feed
from bookcurve.operators.snapshots import current_snapshots, horizon
from bookcurve.plans._sql import CURRENT_SNAPSHOTS_CTE
from bookcurve.session import run_folder
from bookcurve.sources import table_store, tables
from bookcurve.sources.tables import ROUTE_KEY, SNAPSHOT_KEY

log = logging.getLogger(__name__)

UPSERT_CUTOFF = "2024-06-01 00:00:00"


def ingest_feed(spark: SparkSession, feed_df: DataFrame, table_dir: str) -> DataFrame:
    """Validate the feed, quarantine invalid rows, write the current snapshot table.

    Both outputs are new versions in the table store, the snapshots
    partitioned by journey month so later jobs prune by date; a rerun after a stop writes a fresh
    version and never duplicates rows. Returns the written snapshot table.
    """
    valid, quarantined = feed.validate(feed_df)
    table_store.commit_version(quarantined, f"{table_dir}/quarantine")
    # partitioned by journey month, so date-range readers prune whole folders;
    # rebalance lets AQE split large months and merge small ones into few files
    snaps = (feed.snapshot_table(valid)
             .withColumn("doj_month", F.date_format("doj", "yyyy-MM"))
             .hint("rebalance", "doj_month"))
    path = table_store.commit_version(snaps, f"{table_dir}/snapshots", partition_by=["doj_month"])
    log.info("snapshot table written to %s", path)
    cols = ["doj", "doi", "srcid", "destid", "route", "srcid_region", "destid_region", "srcid_tier",
            "destid_tier", "cumsum_seatcount", "cumsum_searchcount", "dbd", "loaded_at"]
    return spark.read.parquet(path).select(*cols)


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed with its schema, validate, keep current versions, write the snapshot table."""
    return ingest_feed(spark, tables.transactions(spark, data_dir), run_folder(spark, "ingest"))


INGEST_SNAPSHOTS_SQL = """
WITH v AS (
  SELECT * FROM transactions WHERE dbd = datediff('day', doi, doj) AND dbd >= 0
    AND coalesce(cumsum_seatcount, 0) >= 0 AND coalesce(cumsum_searchcount, 0) >= 0
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY srcid, destid, doj, doi ORDER BY loaded_at DESC) AS rn FROM v)
  WHERE rn = 1
)
SELECT doj, doi, srcid, destid, concat(srcid::VARCHAR, '_', destid::VARCHAR) AS route, srcid_region,
  destid_region, srcid_tier, destid_tier, cumsum_seatcount, cumsum_searchcount, dbd, loaded_at
FROM cur
"""


def feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that arrived late, were corrected, repeated, or where seats fell."""
    return feed.anomalies(tables.transactions(spark, data_dir))


FEED_ANOMALIES_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM transactions GROUP BY ALL),
s AS (SELECT *, loaded_at < max(loaded_at) OVER (PARTITION BY srcid, destid, doj, doi) AS superseded FROM r),
c AS (
  SELECT *, coalesce(cumsum_seatcount < lag(cumsum_seatcount) OVER (PARTITION BY srcid, destid, doj ORDER BY doi), false) AS dip
  FROM s WHERE NOT superseded
  UNION ALL SELECT *, false FROM s WHERE superseded
)
SELECT srcid, destid, doj, doi, loaded_at,
  loaded_at >= (doi + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC' AS late, copies > 1 AS repeated, superseded, dip
FROM c
WHERE loaded_at >= (doi + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC' OR copies > 1 OR superseded OR dip
"""


def read_snapshots(spark: SparkSession, table_dir: str, months: Iterable[str] | None = None) -> DataFrame:
    """The upserted snapshot table, or only the partitions ``months`` of it (``doj_month=2024-06``)."""
    newest = table_store.newest_partitions(spark, table_dir)
    paths = [path for month, path in newest.items() if months is None or month in months]
    layout = feed.latest_versions(spark.createDataFrame([], tables.TRANSACTIONS_SCHEMA)).schema
    return spark.read.schema(layout).parquet(*paths) if paths else spark.createDataFrame([], layout)


def upsert_feed(batch: DataFrame, table_dir: str) -> None:
    """Merge feed rows into the snapshot table below ``table_dir``, which may not exist yet.

    The table is kept by journey month. Only the months that the batch touches are read, merged and written, as a
    new version; all others stay where they are. Applying a batch twice changes nothing, so a job that was
    stopped can simply run again. Two jobs must not write to one table at the same time.
    """
    month = F.coalesce(F.date_format("doj", "yyyy-MM"), F.lit("none"))
    touched = {f"doj_month={row.m}" for row in batch.select(month.alias("m")).distinct().collect()}
    if touched:
        merged = feed.merge_snapshots(read_snapshots(batch.sparkSession, table_dir, touched), batch)
        table_store.commit_version(merged.withColumn("doj_month", month).hint("rebalance", "doj_month"), table_dir,
                                   partition_by=["doj_month"])
        log.info("upserted %d journey months", len(touched))


def upsert_snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from rows loaded before the cutoff, then merge every later row into it."""
    tx = tables.transactions(spark, data_dir)
    table_dir = f"{run_folder(spark, 'upsert')}/snapshots"
    early = F.col("loaded_at") < F.to_timestamp(F.lit(UPSERT_CUTOFF))
    upsert_feed(tx.where(early), table_dir)
    upsert_feed(tx.where(~early), table_dir)
    return feed.with_versions(read_snapshots(spark, table_dir)).select(
        *SNAPSHOT_KEY, "cumsum_seatcount", "cumsum_searchcount", "loaded_at", "versions")


UPSERT_SNAPSHOT_CORRECTIONS_SQL = """
SELECT srcid, destid, doj, doi, v.s AS cumsum_seatcount, v.q AS cumsum_searchcount, loaded_at, versions
FROM (
  SELECT srcid, destid, doj, doi, arg_max({'s': cumsum_seatcount, 'q': cumsum_searchcount}, loaded_at) AS v,
    max(loaded_at) AS loaded_at, count(DISTINCT loaded_at) AS versions
  FROM transactions GROUP BY srcid, destid, doj, doi)
"""


def top_routes_by_snapshots(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The routes with the most current snapshots and their share of all snapshots (a top-k report)."""
    cur = current_snapshots(tables.transactions(spark, data_dir))
    counts = cur.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("snapshots"))
    total = cur.agg(F.count(F.lit(1)).alias("_total"))
    top = counts.orderBy(F.col("snapshots").desc(), "srcid", "destid").limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("snapshots").desc(), "srcid", "destid"))
    return (top.crossJoin(F.broadcast(total))
            .select(rank.cast("int").alias("rank"), "srcid", "destid", "snapshots",
                    (F.col("snapshots") / F.col("_total")).alias("share")))


TOP_ROUTES_BY_SNAPSHOTS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
c AS (SELECT srcid, destid, count(*) AS snapshots FROM cur GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY snapshots DESC, srcid, destid))::INT AS rank, srcid, destid, snapshots,
  snapshots / (SELECT count(*) FROM cur) AS share
FROM c ORDER BY snapshots DESC, srcid, destid LIMIT 20
"""


def approx_daily_active_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct routes and journeys per snapshot day (HyperLogLog++, about 1% error)."""
    cur = current_snapshots(tables.transactions(spark, data_dir))
    return cur.groupBy("doi").agg(
        F.approx_count_distinct(F.xxhash64("srcid", "destid"), 0.01).alias("routes"),
        F.approx_count_distinct(F.xxhash64("srcid", "destid", "doj"), 0.01).alias("journeys"))


def approx_route_seat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of booked seats per route over horizon snapshots."""
    h = horizon(current_snapshots(tables.transactions(spark, data_dir)))
    q = F.percentile_approx("cumsum_seatcount", [0.25, 0.5, 0.75, 0.9], 10000)
    return (h.where(F.col("cumsum_seatcount").isNotNull())
            .groupBy(*ROUTE_KEY)
            .agg(F.count("cumsum_seatcount").alias("n"), q.alias("_q"))
            .select(*ROUTE_KEY, "n", *[F.col("_q")[i].alias(name)
                                       for i, name in enumerate(["q25", "q50", "q75", "q90"])]))
