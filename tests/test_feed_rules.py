"""Feed validation, upserts and anomaly flags on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from bookcurve.operators import feed
from bookcurve.plans import feed_jobs
from bookcurve.sources import table_store
from bookcurve.sources.tables import TRANSACTIONS_SCHEMA

DOJ = dt.date(2024, 7, 1)


def _row(dbd, seats, loaded, doi=None, searches=1.0):
    doi = doi or DOJ - dt.timedelta(days=dbd)
    return (DOJ, doi, 1, 2, "North", "South", "Tier 1", "Tier 2", seats, searches, dbd, loaded)


def test_invalid_rows_are_quarantined_with_reason(spark):
    t0 = dt.datetime(2024, 5, 1, 8)
    rows = [_row(20, 3.0, t0), _row(20, 4.0, t0 + dt.timedelta(hours=5)),
            _row(19, 1.0, t0, doi=DOJ - dt.timedelta(days=18)),   # made-up: dbd disagrees with the dates
            _row(18, -2.0, t0), _row(17, None, t0)]
    df = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    out_dir = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    table = feed_jobs.ingest_feed(spark, df, out_dir)
    got = {r.dbd: r.cumsum_seatcount for r in table.collect()}
    assert got == {20: 4.0, 17: None}
    valid, bad = feed.validate(df)
    assert sorted(r.reason for r in bad.collect()) == ["dbd_mismatch", "negative_seatcount"]
    again = feed_jobs.ingest_feed(spark, df, out_dir)
    assert again.count() == table.count() == 2


def test_merge_is_idempotent_and_keeps_latest(spark):
    t0 = dt.datetime(2024, 5, 1, 8)
    early = spark.createDataFrame([_row(20, 3.0, t0), _row(20, 2.0, t0 - dt.timedelta(days=1)),
                                   _row(19, 1.0, t0)], TRANSACTIONS_SCHEMA)
    batch = spark.createDataFrame([_row(20, 5.0, t0 + dt.timedelta(days=40)), _row(20, 5.0, t0 + dt.timedelta(days=40)),
                                   _row(18, 7.0, t0 + dt.timedelta(days=41)),
                                   _row(19, 9.0, t0 - dt.timedelta(days=3))], TRANSACTIONS_SCHEMA)
    existing = feed.latest_versions(early)
    once = feed.merge_snapshots(existing, batch)
    twice = feed.merge_snapshots(once, batch)
    a = sorted(feed.with_versions(once).drop("seen").collect())
    b = sorted(feed.with_versions(twice).drop("seen").collect())
    assert a == b
    got = {r.doi: (r.cumsum_seatcount, r.versions) for r in feed.with_versions(once).collect()}
    assert got[DOJ - dt.timedelta(days=20)] == (5.0, 3)
    assert got[DOJ - dt.timedelta(days=19)] == (1.0, 2)
    assert got[DOJ - dt.timedelta(days=18)] == (7.0, 1)


def test_upsert_rewrites_only_the_months_of_the_batch(spark):
    t0 = dt.datetime(2024, 5, 1, 8)
    other = (dt.date(2024, 8, 1), *_row(20, 8.0, t0, doi=dt.date(2024, 7, 12))[1:])
    table_dir = tempfile.mkdtemp(prefix="run-upsert-", dir="/tmp")
    assert feed_jobs.read_snapshots(spark, table_dir).count() == 0
    feed_jobs.upsert_feed(spark.createDataFrame([_row(20, 3.0, t0), _row(19, 1.0, t0), other], TRANSACTIONS_SCHEMA), table_dir)
    first = table_store.newest_partitions(spark, table_dir)
    batch = spark.createDataFrame([_row(20, 5.0, t0 + dt.timedelta(days=40))], TRANSACTIONS_SCHEMA)
    for _ in range(2):
        feed_jobs.upsert_feed(batch, table_dir)
        now = table_store.newest_partitions(spark, table_dir)
        assert now["doj_month=2024-08"] == first["doj_month=2024-08"] and now["doj_month=2024-07"] != first["doj_month=2024-07"]
        rows = feed.with_versions(feed_jobs.read_snapshots(spark, table_dir)).collect()
        assert sorted((r.cumsum_seatcount, r.versions) for r in rows) == [(1.0, 1), (5.0, 2), (8.0, 1)]
    feed_jobs.upsert_feed(batch.limit(0), table_dir)
    assert table_store.newest_partitions(spark, table_dir) == now


def test_anomaly_flags(spark):
    doi = DOJ - dt.timedelta(days=20)
    rows = [_row(20, 3.0, dt.datetime.combine(doi, dt.time(23, 0))),
            _row(20, 3.0, dt.datetime.combine(doi, dt.time(23, 0))),
            _row(20, 6.0, dt.datetime.combine(doi + dt.timedelta(days=2), dt.time(1, 0))),
            _row(19, 4.0, dt.datetime.combine(doi + dt.timedelta(days=1), dt.time(0, 0)))]
    flags = {(r.doi, r.loaded_at): (r.late, r.repeated, r.superseded, r.dip)
             for r in feed.anomalies(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)).collect()}
    assert flags[(doi, dt.datetime.combine(doi, dt.time(23, 0)))] == (False, True, True, False)
    assert flags[(doi, dt.datetime.combine(doi + dt.timedelta(days=2), dt.time(1, 0)))] == (True, False, False, False)
    assert flags[(doi + dt.timedelta(days=1), dt.datetime.combine(doi + dt.timedelta(days=1), dt.time(0, 0)))] == \
        (False, False, False, True)


def test_anomalies_shuffle_the_feed_once(spark):
    t0 = dt.datetime(2024, 5, 1, 8)
    rows = [_row(20, 3.0, t0), _row(20, 9.0, t0 + dt.timedelta(days=60)), _row(19, 4.0, t0), _row(19, 4.0, t0)]
    flags = feed.anomalies(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA))
    assert flags._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = sorted((r.doi, r.loaded_at, r.repeated, r.superseded, r.dip) for r in flags.collect())
    first, second = DOJ - dt.timedelta(days=20), DOJ - dt.timedelta(days=19)
    assert got == [(first, t0, False, True, False), (first, t0 + dt.timedelta(days=60), False, False, False),
                   (second, t0, True, False, True)]
