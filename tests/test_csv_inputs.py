"""CSV exports come back value for value, and malformed ones fail."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from bookcurve.sources.csv_inputs import load_csv_inputs

SNAPSHOTS = ("doj,doi,srcid,destid,srcid_region,destid_region,srcid_tier,destid_tier,cumsum_seatcount,"
             "cumsum_searchcount,dbd,loaded_at\n")


def _folder(tmp_path, snapshots: str, train: str = "", test: str = "") -> str:
    (tmp_path / "transactions.csv").write_bytes((SNAPSHOTS + snapshots).encode())
    (tmp_path / "train.csv").write_bytes(("doj,srcid,destid,final_seatcount\n" + train).encode())
    (tmp_path / "test.csv").write_bytes(("route_key,doj,srcid,destid\n" + test).encode())
    return str(tmp_path)


def test_values_return_exactly(spark, tmp_path):
    line = ('2024-02-29,,1,2,"a, ""b"" \\\n c\r\n", edge ,"",,0.1,NaN,15,2024-02-14T10:00:00.123456Z\n')
    path = _folder(tmp_path, line + line, "2024-03-01,3,4,-Infinity\n", '"é,1",2024-11-02,5,6\n')
    rows = load_csv_inputs(spark, path).collect()
    assert sorted(r.file for r in rows) == ["test", "train", "transactions", "transactions"]
    got = {r.file: r for r in rows}
    snap = got["transactions"]
    assert (snap.doj, snap.doi, snap.route, snap.dbd) == (dt.date(2024, 2, 29), None, "1_2", 15)
    assert (snap.srcid_region, snap.destid_region) == ('a, "b" \\\n c\r\n', " edge ")
    assert (snap.srcid_tier, snap.destid_tier) == ("", None)
    assert snap.cumsum_seatcount == 0.1 and math.isnan(snap.cumsum_searchcount)
    assert snap.loaded_at.microsecond == 123456 and snap.final_seatcount is None
    assert got["train"].final_seatcount == -math.inf and got["test"].route_key == "é,1"


@pytest.mark.parametrize("day", ["2023-02-29", "2024-1-5", "05/01/2024"])
def test_malformed_date_fails(spark, tmp_path, day):
    path = _folder(tmp_path, "", f"{day},3,4,1.0\n")
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        load_csv_inputs(spark, path).collect()
