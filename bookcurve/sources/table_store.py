"""A small versioned table store on any Hadoop file system.

Each write goes to a fresh ``v-<millis>-<uuid>`` folder below the table folder.
Spark marks a finished write with ``_SUCCESS``; readers take the newest
finished version. A job stopped half-way leaves an unfinished folder that no
reader sees, so a rerun never produces duplicates and nothing is overwritten
or deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def finished_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Finished version folders of a table, oldest first."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(name)
    return [f"{table_dir.rstrip('/')}/{name}" for name in sorted(out)]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = finished_versions(spark, table_dir)
    return versions[-1] if versions else None


def newest_partitions(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """For a table whose versions each hold some partitions: the newest finished folder of each ``column=value``.

    The driver lists folders only, as many as there are versions times partition values.
    """
    newest = {}
    for version in finished_versions(spark, table_dir):
        fs, hpath = _fs(spark, version)
        newest |= {name: f"{version}/{name}" for status in fs.listStatus(hpath)
                   if "=" in (name := status.getPath().getName())}
    return newest


def commit_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                   fmt: str = "parquet", header: bool = True) -> str:
    """Write ``df`` as a new version of the table and return its folder."""
    path = f"{table_dir.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", str(header).lower()).csv(path)
    else:
        writer.format(fmt).save(path)
    return path
