"""Reading corpus tables and cutting lineage through the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.session import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and read it back.

    Later steps then start from files that survive the loss of an executor.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent(counts: DataFrame, at_most: int) -> Column:
    """A flag for the rows with the largest ``n``, at most so many: all above one step of a scale of counts."""
    step = F.floor(8 * F.log2("n"))
    held, least = 0, float("inf")
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > at_most:
            break
        least = row.step
    return step >= F.lit(float(least))


def other_columns(docs: DataFrame, text_col: str) -> Column:
    """All columns but the text as one struct, to carry them past a function without name clashes."""
    return F.struct(F.lit(0).alias("no column"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col])


def with_text(docs: DataFrame, others: str, text_col: str, text: Column) -> list[Column]:
    """The columns of ``docs`` again, from the struct ``others`` and a new text."""
    return [text.alias(c) if c == text_col else F.col(others)[c].alias(c) for c in docs.columns]
