"""An exactly-once upsert sink for streaming aggregates, on plain files.

Each micro-batch writes the rows it changed, tagged with the batch id, as a
new version folder (see ``sources.table_store``). The table is the latest row
per key over all finished folders. Because each batch carries absolute values,
a batch replayed after a failure writes the same rows again and the result
does not change; a restart resumes from the streaming checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookcurve.sources import table_store


def batch_writer(table_dir: str):
    """A ``foreachBatch`` function that appends the batch's changed rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        table_store.commit_version(tagged, table_dir)

    return write


def read_table(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame | None:
    """Latest row per key over every finished batch folder."""
    paths = table_store.finished_versions(spark, table_dir)
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    latest = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return (rows.withColumn("_pick", F.row_number().over(latest))
            .where(F.col("_pick") == 1).drop("_pick", "_batch"))
