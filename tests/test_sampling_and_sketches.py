"""Laws of the sampled, top-k and approximate jobs, against exact computations."""

from __future__ import annotations

from pyspark.sql import functions as F
from bookcurve.operators.snapshots import current_snapshots, horizon
from bookcurve.plans import feed_jobs, selection_jobs
from bookcurve.sources import tables


def test_top_k_ranks_by_importance(spark, small_dir):
    top = selection_jobs.top_k_features(spark, small_dir)
    rows = top.orderBy("rank").collect()
    assert len(rows) == 6000 and [r["rank"] for r in rows] == list(range(1, 6001))
    assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))
    cutoff = rows[-1].importance
    excluded = tables.importance(spark, small_dir).join(top, "feature", "left_anti")
    assert excluded.where(F.col("importance") > cutoff).count() == 0


def test_approximate_counts_are_within_five_percent(spark, small_dir):
    approx = {r.doi: (r.routes, r.journeys) for r in feed_jobs.approx_daily_active_routes(spark, small_dir).collect()}
    cur = current_snapshots(tables.transactions(spark, small_dir))
    exact = {r.doi: (r.routes, r.journeys) for r in cur.groupBy("doi").agg(
        F.count_distinct("srcid", "destid").alias("routes"),
        F.count_distinct("srcid", "destid", "doj").alias("journeys")).collect()}
    assert set(approx) == set(exact)
    for doi, (r, j) in exact.items():
        assert abs(approx[doi][0] - r) <= 0.05 * r and abs(approx[doi][1] - j) <= 0.05 * j


def test_approximate_quantiles_are_input_values_near_their_rank(spark, small_dir):
    got = feed_jobs.approx_route_seat_quantiles(spark, small_dir).collect()
    h = horizon(current_snapshots(tables.transactions(spark, small_dir))).where(
        F.col("cumsum_seatcount").isNotNull())
    values = {}
    for r in h.select("srcid", "destid", "cumsum_seatcount").collect():
        values.setdefault((r.srcid, r.destid), []).append(r.cumsum_seatcount)
    assert {(r.srcid, r.destid) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r.srcid, r.destid)])
        assert r.n == len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            assert q in vals
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals)
            target = p * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1
