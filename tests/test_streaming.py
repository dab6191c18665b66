"""Streaming jobs: results do not depend on batch boundaries, and a restart resumes."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from bookcurve.operators.snapshots import current_snapshots
from bookcurve.sources import tables
from bookcurve.sources.tables import TRANSACTIONS_SCHEMA
from bookcurve.streaming import daily_source, journey_latest
from tests.conftest import assert_same_rows, Rows


def _as_rows(df):
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _write_feed_parts(spark, tx, folder, cuts):
    """Split the feed by delivery time into files, oldest first."""
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = tx
        if lo is not None:
            part = part.where(F.col("loaded_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("loaded_at") < F.lit(hi))
        part.coalesce(1).write.parquet(f"{folder}/part{i}")


def _expected_latest(tx):
    cur = current_snapshots(tx)
    newest = F.max_by(F.struct("dbd", "cumsum_seatcount", "cumsum_searchcount"), F.col("doi"))
    return (cur.groupBy("srcid", "destid", "doj")
            .agg(F.max("doi").alias("last_doi"), newest.alias("n"), F.count(F.lit(1)).alias("snapshots"))
            .select("srcid", "destid", "doj", "last_doi", F.col("n.dbd").alias("last_dbd"),
                    F.col("n.cumsum_seatcount").alias("seats"), F.col("n.cumsum_searchcount").alias("searches"),
                    "snapshots"))


def _expected_daily(tx):
    cur = current_snapshots(tx)
    return cur.groupBy("srcid", "doi").agg(
        F.count(F.lit(1)).alias("snapshots"), F.coalesce(F.sum("cumsum_seatcount"), F.lit(0.0)).alias("seats"),
        F.count_distinct("destid", "doj").alias("journeys"))


def test_stream_batches_and_restart(spark, small_dir):
    tx = tables.transactions(spark, small_dir)
    feed_dir = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    cuts = [dt.datetime(2023, 6, 1), dt.datetime(2024, 1, 1)]
    _write_feed_parts(spark, tx.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 6, 1))),
                      f"{feed_dir}/a", cuts)
    out_latest = tempfile.mkdtemp(prefix="run-latest-", dir="/tmp")
    out_daily = tempfile.mkdtemp(prefix="run-daily-", dir="/tmp")
    glob = "*.parquet"
    first = journey_latest.run(spark, f"{feed_dir}/a/*", out_latest, glob, max_files_per_trigger=1)
    early = tx.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 6, 1)))
    assert_same_rows(first, _as_rows(_expected_latest(early)))
    daily_first = daily_source.run(spark, f"{feed_dir}/a/*", out_daily, glob, max_files_per_trigger=1)
    assert_same_rows(daily_first, _as_rows(_expected_daily(early)))
    # later deliveries, corrections included, arrive after a stop
    tx.where(F.col("loaded_at") >= F.lit(dt.datetime(2024, 6, 1))).coalesce(1).write.parquet(f"{feed_dir}/a/part9")
    resumed = journey_latest.run(spark, f"{feed_dir}/a/*", out_latest, glob, max_files_per_trigger=1)
    assert_same_rows(resumed, _as_rows(_expected_latest(tx)))
    daily_resumed = daily_source.run(spark, f"{feed_dir}/a/*", out_daily, glob, max_files_per_trigger=1)
    assert_same_rows(daily_resumed, _as_rows(_expected_daily(tx)))


def test_daily_totals_keep_the_latest_versions_without_python_workers(spark):
    day, later = dt.date(2024, 5, 1), dt.date(2024, 7, 1)
    sent = dt.datetime(2024, 5, 1, 9)
    correction = sent + dt.timedelta(days=3)
    rows = [(1, 2, 5.0, sent), (1, 2, 5.0, sent), (1, 2, 3.0, correction), (1, 3, None, sent), (1, 4, 7.0, sent), (2, 4, None, sent)]
    feed = spark.createDataFrame([(later, day, src, dest, None, None, None, None, seats, None, 61, at) for src, dest, seats, at in rows],
                                 TRANSACTIONS_SCHEMA)
    totals = daily_source.daily_totals(feed)
    assert sorted(tuple(r) for r in totals.collect()) == [(1, day, 3, 10.0, 3), (2, day, 1, 0.0, 1)]
    assert "Pandas" not in totals._jdf.queryExecution().executedPlan().toString()
