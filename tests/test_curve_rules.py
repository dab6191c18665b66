"""Booking-curve rules on small hand-built curves."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from bookcurve.operators import curves, journeys
from bookcurve.operators.snapshots import current_snapshots, horizon, with_lead_time_bin
from bookcurve.sources.tables import TRANSACTIONS_SCHEMA

DOJ = dt.date(2024, 3, 1)
LOADED = dt.datetime(2024, 1, 1, 12, 0, 0)


def _snap(dbd, seats, searches, srcid=1, destid=2, doj=DOJ, loaded=LOADED):
    return (doj, doj - dt.timedelta(days=dbd), srcid, destid, "North", "South", "Tier 1", "Tier 2",
            None if seats is None else float(seats), None if searches is None else float(searches),
            dbd, loaded)


def worked_example(spark):
    rows = [_snap(19, 0, 0), _snap(18, 0, 4), _snap(17, 2, 10), _snap(16, 2, 10), _snap(15, 5, 19),
            _snap(14, 9, 30)]
    return spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)


def _by_dbd(df, col):
    return {r.dbd: r[col] for r in df.select("dbd", col).collect()}


def test_worked_example_curve_metrics(spark):
    h = horizon(current_snapshots(worked_example(spark)))
    m = curves.with_cumulative_means(curves.with_growth_rates(curves.with_differences(h)))
    m = with_lead_time_bin(m)
    assert sorted(_by_dbd(m, "dbd")) == [15, 16, 17, 18, 19]
    assert _by_dbd(m, "seatcount_diff") == {19: None, 18: 0.0, 17: 2.0, 16: 0.0, 15: 3.0}
    assert _by_dbd(m, "seatcount_acceleration") == {19: None, 18: None, 17: 2.0, 16: -2.0, 15: 3.0}
    growth = _by_dbd(m, "seatcount_growth_rate")
    assert growth[19] is None and math.isnan(growth[18]) and growth[17] == math.inf
    assert growth[16] == 0.0 and growth[15] == 1.5
    cm = _by_dbd(m, "seatcount_diff_cummean")
    assert cm[19] is None and cm[18] == 0.0 and cm[17] == pytest.approx(2 / 3)
    assert cm[16] == pytest.approx(0.5) and cm[15] == pytest.approx(1.0)
    assert _by_dbd(m, "dbd_bin") == {19: "dbd_18_21", 18: "dbd_18_21", 17: "dbd_15_18",
                                      16: "dbd_15_18", 15: "dbd_15_18"}


def test_worked_example_ranks_and_rolling(spark):
    h = horizon(current_snapshots(worked_example(spark)))
    ranked = curves.with_curve_ranks(h)
    assert _by_dbd(ranked, "seatcount_rank_in_route_doj") == {19: 1.5, 18: 1.5, 17: 3.5, 16: 3.5, 15: 5.0}
    rolled = curves.with_route_rolling(h)
    mean3 = _by_dbd(rolled, "seatcount_rolling_mean_3")
    assert mean3[19] is None and mean3[18] is None
    assert mean3[17] == pytest.approx(2 / 3) and mean3[16] == pytest.approx(4 / 3) and mean3[15] == 3.0


def test_small_rank_tables_need_no_shuffle_of_the_rows(spark):
    rows = [_snap(dbd, seats, dbd, srcid=src) for src in (1, 2) for dbd, seats in ((16, 4), (17, 4), (18, None))]
    ranked = curves.with_curve_ranks(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA))
    assert "Exchange hashpartitioning" not in ranked._jdf.queryExecution().executedPlan().toString()
    got = {(r.srcid, r.dbd): (r.seatcount_rank_by_dbd, r.searchcount_rank_by_dbd, r.seatcount_rank_by_route)
           for r in ranked.collect()}
    assert got == {(src, dbd): (None, 1.5, None) if dbd == 18 else (1.5, 1.5, 1.5) for src in (1, 2) for dbd in (16, 17, 18)}


def test_worked_example_journey_statistics(spark):
    h = horizon(current_snapshots(worked_example(spark)))
    mom = {r.metric: r for r in journeys.journey_moments(h).collect()}["cumsum_seatcount"]
    assert (mom["count"], mom["sum"], mom["mean"]) == (5, 9.0, 1.8)
    q = {r.metric: r for r in journeys.journey_quantiles(h).collect()}["cumsum_seatcount"]
    assert (q.median, q.q20, q.q80, q.q95) == (2.0, 0.0, 2.0, 5.0)
    fl = journeys.journey_first_last(h).first()
    assert (fl.first_seats, fl.last_seats) == (0.0, 5.0)
    lc = journeys.lead_time_counts(h).first()
    assert (lc.bookings_within_18d, lc.bookings_after_18d) == (4, 2)


def test_snapshots_under_horizon_never_change_curve_values(spark):
    base = worked_example(spark)
    # made-up late snapshots, all under the horizon
    extra = spark.createDataFrame([_snap(3, 100, 100), _snap(0, 500, 900)], TRANSACTIONS_SCHEMA)
    a = curves.with_differences(horizon(current_snapshots(base)))
    b = curves.with_differences(horizon(current_snapshots(base.unionByName(extra))))
    assert sorted(a.collect()) == sorted(b.collect())


def test_corrections_and_repeats_keep_latest_version(spark):
    rows = [_snap(20, 1, 1), _snap(20, 1, 1),
            _snap(20, 7, 8, loaded=LOADED + dt.timedelta(days=2)),
            _snap(19, None, 3)]
    cur = current_snapshots(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA))
    got = {r.dbd: (r.cumsum_seatcount, r.cumsum_searchcount) for r in cur.collect()}
    assert got == {20: (7.0, 8.0), 19: (None, 3.0)}


def test_input_order_does_not_matter(spark):
    df = worked_example(spark)
    a = curves.with_differences(horizon(current_snapshots(df))).collect()
    b = curves.with_differences(horizon(current_snapshots(df.repartition(5).orderBy(F.rand(7))))).collect()
    assert sorted(a) == sorted(b)


def test_route_frames_read_the_feed_once(spark):
    rolled = curves.with_route_rolling(horizon(current_snapshots(worked_example(spark)))).select(
        "doi", "seatcount_rolling_mean_3", "searchcount_rolling_mean_3")
    rolled.collect()
    final = rolled._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Scan ExistingRDD") == 1
