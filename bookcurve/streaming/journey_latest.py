"""Newest snapshot per journey, kept up to date from the snapshot feed as a stream.

State per journey is the set of snapshot dates seen and the newest
(snapshot date, delivery time) version, so late rows and corrections are
folded in whatever order they arrive and however the feed is cut into
batches. The result is upserted into a file table through ``upsert_sink``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.session import run_folder
from bookcurve.sources.tables import JOURNEY_KEY, TRANSACTIONS_SCHEMA
from bookcurve.streaming import upsert_sink


def latest_snapshot_aggregate(feed: DataFrame) -> DataFrame:
    """Per journey: newest snapshot date, its latest version's counters, and distinct snapshot dates."""
    newest = F.max_by(
        F.struct(F.col("dbd"), F.col("cumsum_seatcount").alias("seats"),
                 F.col("cumsum_searchcount").alias("searches")),
        F.struct(F.col("doi"), F.col("loaded_at")))
    return (feed.groupBy(*JOURNEY_KEY)
            .agg(F.max("doi").alias("last_doi"), newest.alias("_newest"),
                 F.size(F.collect_set("doi")).cast("long").alias("snapshots"))
            .select(*JOURNEY_KEY, "last_doi", F.col("_newest.dbd").alias("last_dbd"),
                    F.col("_newest.seats").alias("seats"), F.col("_newest.searches").alias("searches"),
                    "snapshots"))


def run(spark: SparkSession, feed_dir: str, out_dir: str, file_glob: str = "*.parquet",
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every feed file in ``feed_dir`` matching ``file_glob``; return the result table.

    ``out_dir`` holds the checkpoint and the table; calling again with the same
    folder resumes where the last run stopped.
    """
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(feed_dir)
    query = (latest_snapshot_aggregate(feed).writeStream
             .outputMode("update")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(upsert_sink.batch_writer(f"{out_dir}/table"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    table = upsert_sink.read_table(spark, f"{out_dir}/table", JOURNEY_KEY)
    if table is None:
        return spark.createDataFrame([], latest_snapshot_aggregate(
            spark.createDataFrame([], TRANSACTIONS_SCHEMA)).schema)
    return table


def stream_journey_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions feed and keep, per journey, the newest snapshot seen so far."""
    # a pattern, since a stream takes a plain path only for a folder, and the table may be one file
    return run(spark, f"{data_dir.rstrip('/')}/transactions.parque[t]", run_folder(spark, "journey_latest"))


STREAM_JOURNEY_LATEST_SNAPSHOT_SQL = """
WITH c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY srcid, destid, doj, doi ORDER BY loaded_at DESC) AS rn
    FROM transactions) WHERE rn = 1
)
SELECT srcid, destid, doj, max(doi) AS last_doi, arg_max(dbd, doi) AS last_dbd,
  arg_max({'s': cumsum_seatcount}, doi).s AS seats, arg_max({'q': cumsum_searchcount}, doi).q AS searches,
  count(*) AS snapshots
FROM c GROUP BY srcid, destid, doj
"""
