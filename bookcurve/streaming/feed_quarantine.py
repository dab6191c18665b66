"""Validation of the raw snapshot feed as it arrives.

Every delivered row goes either to the snapshot table, with typed dates, or to
the quarantine table, unchanged and with the reason. Validation looks at one
row at a time, so the stream keeps no state; rows delivered twice, and batches
replayed after a failure, are reduced to one row per arrival when a table is
read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.session import run_folder
from bookcurve.sources.tables import RAW_FEED_SCHEMA
from bookcurve.streaming import upsert_sink

REQUIRED = ["doj", "doi", "srcid", "destid", "dbd"]


def written_date(text: str) -> Column:
    """The date that a column holds as exactly yyyy-MM-dd, from year 1 on; else null."""
    c = F.col(text)
    exact = (F.length(c) == 10) & c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~c.startswith("0000")
    return F.when(exact, c.try_cast("date"))


def arrival_reason() -> Column:
    """The first reason why a delivered row is invalid, or null; null and NaN counters are valid."""
    missing = F.greatest(*[F.col(c).isNull() for c in REQUIRED])
    doj, doi = written_date("doj"), written_date("doi")
    negative = [F.coalesce((F.col(c) < 0), F.lit(False)) for c in ("cumsum_seatcount", "cumsum_searchcount")]
    return (F.when(missing, F.lit("missing_key"))
            .when(doj.isNull() | doi.isNull(), F.lit("bad_date"))
            .when(F.col("dbd") != F.datediff(doj, doi), F.lit("dbd_mismatch"))
            .when(F.col("dbd") < 0, F.lit("negative_dbd"))
            .when(negative[0] | negative[1], F.lit("negative_counter")))


def run(spark: SparkSession, feed_dir: str, out_dir: str, file_glob: str = "*.parquet",
        max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Process the new feed files; return the quarantine table and the snapshot table.

    ``out_dir`` holds the checkpoint and both tables; calling again with the
    same folder resumes where the last run stopped.
    """
    reader = spark.readStream.schema(RAW_FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    quarantine, snapshots = (upsert_sink.batch_writer(f"{out_dir}/{t}") for t in ("quarantine", "snapshots"))

    def write(batch: DataFrame, batch_id: int) -> None:
        quarantine(_invalid(batch), batch_id)
        snapshots(_valid(batch), batch_id)

    query = (reader.parquet(feed_dir).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    empty = spark.createDataFrame([], RAW_FEED_SCHEMA)
    invalid, valid = (upsert_sink.read_table(spark, f"{out_dir}/{t}", ["arrival_id"])
                      for t in ("quarantine", "snapshots"))
    return (_invalid(empty) if invalid is None else invalid), (_valid(empty) if valid is None else valid)


def _invalid(feed: DataFrame) -> DataFrame:
    others = [c for c in RAW_FEED_SCHEMA.names if c != "arrival_id"]
    return (feed.withColumn("reason", arrival_reason()).where(F.col("reason").isNotNull())
            .select("arrival_id", "reason", *others))


def _valid(feed: DataFrame) -> DataFrame:
    return (feed.where(arrival_reason().isNull())
            .withColumns({"doj": written_date("doj"), "doi": written_date("doi")}))


def stream_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed into the snapshot table and return the rows put in quarantine."""
    # a pattern, since a stream takes a plain path only for a folder, and the table may be one file
    return run(spark, f"{data_dir.rstrip('/')}/raw_feed.parque[t]", run_folder(spark, "feed_quarantine"))[0]
