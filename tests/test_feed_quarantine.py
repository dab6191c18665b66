"""Feed validation as a stream: reasons, copies and a stop between deliveries."""

from __future__ import annotations

import datetime as dt
import tempfile

from bookcurve.sources.tables import RAW_FEED_SCHEMA
from bookcurve.streaming import feed_quarantine

NAN = float("nan")


def _row(arrival, doj="2024-10-20", doi="2024-10-10", srcid=1, destid=2, seats=3.0, searches=4.0, dbd=10):
    return (arrival, doj, doi, srcid, destid, "north", None, "Tier 1", "Tier 2", seats, searches, dbd,
            dt.datetime(2024, 10, 11))


def test_each_arrival_lands_in_one_table(spark):
    # rows made up for this test, each with the reason it must get
    first = {
        1: (_row(1), None), 2: (_row(2, seats=NAN, searches=None), None),
        3: (_row(3, srcid=None, doj="bad"), "missing_key"), 4: (_row(4, dbd=None), "missing_key"),
        5: (_row(5, doj="2024-02-30"), "bad_date"), 6: (_row(6, doi="10/10/2024"), "bad_date"),
        7: (_row(7, doj="2024-10-20\n"), "bad_date"), 8: (_row(8, doj="0000-10-20"), "bad_date"),
        9: (_row(9, doj="2024-1-020"), "bad_date"),
    }
    second = {
        10: (_row(10, dbd=9, seats=-1.0), "dbd_mismatch"),
        11: (_row(11, doi="2024-10-21", dbd=-1, seats=-1.0), "negative_dbd"),
        12: (_row(12, seats=None, searches=-1.0), "negative_counter"), 13: (_row(13, seats=0.0), None),
    }
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-quarantine-", dir="/tmp")
    expected = {}
    for i, part in enumerate((first, second)):
        rows = [r for r, _ in part.values()] + [first[3][0], first[1][0]]  # two rows are delivered again
        spark.createDataFrame(rows, RAW_FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
        expected.update({k: reason for k, (_, reason) in part.items()})
        invalid, valid = feed_quarantine.run(spark, f"{folder}/*", out)
        got = [(r.arrival_id, r.reason) for r in invalid.collect()]
        assert sorted(got) == sorted((k, v) for k, v in expected.items() if v)
        assert sorted(r.arrival_id for r in valid.collect()) == sorted(k for k, v in expected.items() if not v)
    assert {r.doj for r in valid.collect()} == {dt.date(2024, 10, 20)}
