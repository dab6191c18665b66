"""Snapshots and booked seats per source city and snapshot day, as a stream.

Corrections replace earlier versions of a snapshot, so the daily totals must
be able to take back a value. The state of a (source city, snapshot day) is the
set of snapshot versions delivered for it, from which the totals are counted
anew whenever a row arrives, however late. One group is bounded by the journeys
observed from one city on one day and their corrections. All groups together grow
with the feed, so they are kept in RocksDB, on disk, instead of in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.session import run_folder
from bookcurve.sources.tables import TRANSACTIONS_SCHEMA
from bookcurve.streaming import upsert_sink

OUTPUT_SCHEMA = "srcid long, doi date, snapshots long, seats double, journeys long"
KEYS = ["srcid", "doi"]
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _latest(versions: Column) -> Column:
    """The last version of each journey, from versions sorted by journey and delivery time."""
    def is_last(version: Column, at: Column) -> Column:
        following = F.get(versions, at + 1)
        return ~(following["destid"].eqNullSafe(version["destid"]) & following["doj"].eqNullSafe(version["doj"])
                 & following.isNotNull())

    return F.filter(versions, is_last)


def daily_totals(feed: DataFrame) -> DataFrame:
    seats = F.nanvl("cumsum_seatcount", F.lit(None).cast("double")).alias("seats")
    return (feed.groupBy(*KEYS)
            .agg(F.sort_array(F.collect_set(F.struct("destid", "doj", "loaded_at", seats))).alias("versions"))
            .select(*KEYS, _latest(F.col("versions")).alias("latest"))
            .select(*KEYS, F.size("latest").cast("long").alias("snapshots"),
                    F.aggregate("latest", F.lit(0.0), lambda total, v: total + F.coalesce(v["seats"], F.lit(0.0))).alias("seats"),
                    F.size("latest").cast("long").alias("journeys")))


def run(spark: SparkSession, feed_dir: str, out_dir: str, file_glob: str = "*.parquet",
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every feed file in ``feed_dir`` matching ``file_glob``; calling again with ``out_dir`` resumes."""
    session = spark.newSession()  # the settings of the state store are this stream's own
    for key, value in STATE_STORE_CONF.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    reader = session.readStream.schema(TRANSACTIONS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (daily_totals(reader.parquet(feed_dir)).writeStream
             .outputMode("update")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(upsert_sink.batch_writer(f"{out_dir}/table"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    table = upsert_sink.read_table(spark, f"{out_dir}/table", KEYS)
    if table is None:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return table


def stream_daily_source_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions feed into per (source city, snapshot day) totals of current snapshots."""
    # a pattern, since a stream takes a plain path only for a folder, and the table may be one file
    return run(spark, f"{data_dir.rstrip('/')}/transactions.parque[t]", run_folder(spark, "daily_source"))


STREAM_DAILY_SOURCE_BOOKINGS_SQL = """
WITH c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY srcid, destid, doj, doi ORDER BY loaded_at DESC) AS rn
    FROM transactions) WHERE rn = 1
)
SELECT srcid, doi, count(*) AS snapshots, coalesce(sum(cumsum_seatcount), 0) AS seats,
  count(DISTINCT (destid, doj)) AS journeys
FROM c GROUP BY srcid, doi
"""
