"""Booking-curve metrics on horizon snapshots.

A *curve* is one journey's horizon snapshots ordered by snapshot date. Most
metrics look back along the curve (differences, lags, growth, running means);
some compare a snapshot with its peers (ranks within the curve, within the
lead time and within the route; statistics of the route on the snapshot day);
some roll across the route's journeys in (doj, doi) order. Frames count rows,
never days.

All metrics are window or join expressions; nothing leaves the JVM. Curve
windows are partitioned by journey, so they never put a whole route into one
task. Route-wide ranks go through a (group, value) count table instead of a
window over the route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookcurve.functions.columns import ieee_div
from bookcurve.functions.order_stats import average_ranks, with_window_average_rank
from bookcurve.session import run_folder
from bookcurve.sources import table_store
from bookcurve.sources.tables import JOURNEY_KEY, ROUTE_KEY

SEATS = "cumsum_seatcount"
SEARCHES = "cumsum_searchcount"

# The 45 snapshot metrics that the multi-grain statistics summarise, in catalogue order.
SNAPSHOT_METRICS = [
    "cumsum_seatcount", "cumsum_searchcount", "searchcount_diff", "seatcount_diff",
    "seatcount_acceleration", "searchcount_acceleration", "booking_conversion_rate",
    "seatcount_growth_rate", "searchcount_growth_rate", "booking_intensity_per_day",
    "search_intensity_per_day", "seatcount_mean_by_route_doi", "seatcount_std_by_route_doi",
    "seatcount_median_by_route_doi", "searchcount_mean_by_route_doi", "searchcount_std_by_route_doi",
    "seatcount_lag1", "seatcount_lag2", "seatcount_lag3", "searchcount_lag1", "searchcount_lag2",
    "seatcount_ratio_prev", "searchcount_ratio_prev", "search_seat_diff_ratio",
    "searchcount_diff_cummean", "seatcount_diff_cummean", "seatcount_rank_in_route_doj",
    "seatcount_rank_by_dbd", "seatcount_rank_by_route", "searchcount_rank_in_route_doj",
    "searchcount_rank_by_dbd", "momentum_score", "efficiency_score", "growth_synergy_score",
    "booking_search_accel_ratio", "seatcount_rolling_mean_3", "seatcount_rolling_std_3",
    "seatcount_rolling_max_3", "seatcount_rolling_min_3", "seatcount_rolling_median_5",
    "seatcount_rolling_q80_5", "searchcount_rolling_mean_3", "searchcount_rolling_std_3",
    "seatcount_volatility_3", "searchcount_volatility_3",
]


def curve_window() -> Window:
    return Window.partitionBy(*JOURNEY_KEY).orderBy("doi")


def with_differences(df: DataFrame) -> DataFrame:
    """First differences and second differences along the curve."""
    w = curve_window()
    cols = {}
    for counter, name in ((SEATS, "seatcount"), (SEARCHES, "searchcount")):
        x = F.col(counter)
        prev1 = F.lag(x, 1).over(w)
        prev2 = F.lag(x, 2).over(w)
        cols[f"{name}_diff"] = x - prev1
        cols[f"{name}_acceleration"] = x - F.lit(2.0) * prev1 + prev2
    return df.withColumns(cols)


def with_growth_rates(df: DataFrame) -> DataFrame:
    """(x - previous) / previous along the curve, IEEE division."""
    w = curve_window()
    cols = {}
    for counter, name in ((SEATS, "seatcount"), (SEARCHES, "searchcount")):
        prev = F.lag(F.col(counter), 1).over(w)
        cols[f"{name}_growth_rate"] = ieee_div(F.col(counter) - prev, prev)
    return df.withColumns(cols)


def with_lags_ratios(df: DataFrame) -> DataFrame:
    """Earlier counter values along the curve and previous / (current + 1)."""
    w = curve_window()
    cols = {f"seatcount_lag{k}": F.lag(F.col(SEATS), k).over(w) for k in (1, 2, 3)}
    cols.update({f"searchcount_lag{k}": F.lag(F.col(SEARCHES), k).over(w) for k in (1, 2)})
    cols["seatcount_ratio_prev"] = ieee_div(F.lag(F.col(SEATS), 1).over(w), F.col(SEATS) + 1)
    cols["searchcount_ratio_prev"] = ieee_div(F.lag(F.col(SEARCHES), 1).over(w), F.col(SEARCHES) + 1)
    return df.withColumns(cols)


def with_cumulative_means(df: DataFrame) -> DataFrame:
    """Running sums of one counter's differences over the other's running count + 1.

    Needs ``seatcount_diff`` and ``searchcount_diff``; null where the row's own
    difference is null.
    """
    running = curve_window().rowsBetween(Window.unboundedPreceding, 0)
    sd, qd = F.col("seatcount_diff"), F.col("searchcount_diff")
    return df.withColumns({
        "searchcount_diff_cummean": F.when(
            qd.isNotNull(), ieee_div(F.sum(qd).over(running), F.count(sd).over(running) + 1)),
        "seatcount_diff_cummean": F.when(
            sd.isNotNull(), ieee_div(F.sum(sd).over(running), F.count(qd).over(running) + 1)),
    })


def with_conversion_intensity(df: DataFrame) -> DataFrame:
    s, q, dbd = F.col(SEATS), F.col(SEARCHES), F.col("dbd")
    return df.withColumns({
        "booking_conversion_rate": ieee_div(s, q + 1),
        "booking_intensity_per_day": ieee_div(s, dbd + 1),
        "search_intensity_per_day": ieee_div(q, dbd + 1),
    })


def with_change_ratios_and_scores(df: DataFrame) -> DataFrame:
    """Ratios of differences and momentum scores; needs differences, growth and conversion."""
    return df.withColumns({
        "search_seat_diff_ratio": ieee_div(F.col("searchcount_diff"), F.abs(F.col("seatcount_diff")) + 1),
        "booking_search_accel_ratio": ieee_div(F.col("seatcount_acceleration"),
                                               F.abs(F.col("searchcount_acceleration")) + 1),
        "momentum_score": F.col("seatcount_acceleration") * F.col("booking_conversion_rate"),
        "efficiency_score": F.col("booking_intensity_per_day") * F.col("booking_conversion_rate"),
        "growth_synergy_score": F.col("seatcount_growth_rate") * F.col("searchcount_growth_rate"),
    })


def with_curve_ranks(df: DataFrame) -> DataFrame:
    """Tie-averaged ascending ranks within the curve, the lead time and the route.

    The rows and the rank of each value of a lead time or route are written once below the shared work folder. Spark
    then knows the size of each rank table and sends a small one to the rows, which are not shuffled for it.
    """
    out = with_window_average_rank(df, JOURNEY_KEY, SEATS, "seatcount_rank_in_route_doj")
    out = with_window_average_rank(out, JOURNEY_KEY, SEARCHES, "searchcount_rank_in_route_doj")
    scratch_dir = run_folder(df.sparkSession, "curve_ranks")
    rows = out = _written(out, f"{scratch_dir}/rows")
    for keys, value, name in ((["dbd"], SEATS, "seatcount_rank_by_dbd"), (["dbd"], SEARCHES, "searchcount_rank_by_dbd"),
                              (ROUTE_KEY, SEATS, "seatcount_rank_by_route")):
        ranks = _written(average_ranks(rows, keys, value, name), f"{scratch_dir}/{name}")
        out = out.join(ranks, [*keys, value], "left")
    return out


def _written(df: DataFrame, table_dir: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(table_store.commit_version(df, table_dir))


def snapshot_day_stats(df: DataFrame) -> DataFrame:
    """Per (route, snapshot day): statistics of the counters over all journeys seen that day."""
    return (df.groupBy(*ROUTE_KEY, "doi")
            .agg(F.avg(SEATS).alias("seatcount_mean"),
                 F.stddev_samp(SEATS).alias("seatcount_std"),
                 F.median(SEATS).alias("seatcount_median"),
                 F.avg(SEARCHES).alias("searchcount_mean"),
                 F.stddev_samp(SEARCHES).alias("searchcount_std")))


def with_snapshot_day_stats(df: DataFrame) -> DataFrame:
    stats = snapshot_day_stats(df)
    renamed = stats.select(
        *ROUTE_KEY, "doi",
        F.col("seatcount_mean").alias("seatcount_mean_by_route_doi"),
        F.col("seatcount_std").alias("seatcount_std_by_route_doi"),
        F.col("seatcount_median").alias("seatcount_median_by_route_doi"),
        F.col("searchcount_mean").alias("searchcount_mean_by_route_doi"),
        F.col("searchcount_std").alias("searchcount_std_by_route_doi"))
    return df.join(renamed, on=[*ROUTE_KEY, "doi"], how="left")


def _guarded(agg, x, frame, size: int):
    return F.when(F.count(x).over(frame) == size, agg.over(frame))


# Rows the widest route frame looks back (the 5-snapshot quantiles).
ROUTE_LOOKBACK = 4


def with_route_carry(df: DataFrame, lookback: int = ROUTE_LOOKBACK) -> DataFrame:
    """Add, to each journey's rows, the route's ``lookback`` rows just before the journey.

    Route frames run over the route's snapshots in (doj, doi) order. Instead of
    one window over a whole route (a hot route would be one task), every
    journey gets copies of the last ``lookback`` rows of the journeys before it
    (``_own`` false), so the frames can be evaluated per journey, in the same
    partitioning as the curve windows. Each journey contributes at most
    ``lookback`` rows to the copies, and a journey looks at most ``lookback``
    journeys back, so the copies are bounded per journey.
    """
    rows = F.sort_array(F.collect_list(F.struct(F.col("doj").alias("_o1"), F.col("doi").alias("_o2"), SEATS, SEARCHES)), asc=False)
    tails = df.groupBy(*JOURNEY_KEY).agg(F.slice(rows, 1, lookback).alias("_tail"))
    by_route = Window.partitionBy(*ROUTE_KEY).orderBy("doj")
    earlier = F.flatten(F.array(*[F.coalesce(F.lag("_tail", i).over(by_route), F.slice("_tail", 1, 0))
                                  for i in range(1, lookback + 1)]))
    carry = (tails.withColumn("_earlier", earlier)
             .select(*JOURNEY_KEY, F.inline(F.slice("_earlier", 1, lookback)), F.lit(False).alias("_own")))
    own = df.withColumns({"_o1": F.col("doj"), "_o2": F.col("doi"), "_own": F.lit(True)})
    return own.unionByName(carry, allowMissingColumns=True)


def with_route_rolling(df: DataFrame) -> DataFrame:
    """Rolling statistics over the route's last 3 (and 5) snapshots in (doj, doi) order.

    A value is null unless its frame holds the full number of non-null values.
    The 5-row quantiles take sorted positions 2 (median) and 3 (80th percentile),
    the nearest ranks floor(4q + 0.5), so they are always input values. Frames
    are evaluated per journey on rows extended by ``with_route_carry``.
    """
    w = Window.partitionBy(*JOURNEY_KEY).orderBy("_o1", "_o2")
    f3 = w.rowsBetween(-2, 0)
    f5 = w.rowsBetween(-4, 0)
    s, q = F.col(SEATS), F.col(SEARCHES)
    sorted5 = F.array_sort(F.collect_list(s).over(f5))
    full5 = F.count(s).over(f5) == 5
    out = with_route_carry(df).withColumns({
        "seatcount_rolling_mean_3": _guarded(F.avg(s), s, f3, 3),
        "seatcount_rolling_std_3": _guarded(F.stddev_samp(s), s, f3, 3),
        "seatcount_rolling_max_3": _guarded(F.max(s), s, f3, 3),
        "seatcount_rolling_min_3": _guarded(F.min(s), s, f3, 3),
        "seatcount_rolling_median_5": F.when(full5, F.element_at(sorted5, 3)),
        "seatcount_rolling_q80_5": F.when(full5, F.element_at(sorted5, 4)),
        "searchcount_rolling_mean_3": _guarded(F.avg(q), q, f3, 3),
        "searchcount_rolling_std_3": _guarded(F.stddev_samp(q), q, f3, 3),
    })
    out = out.where(F.col("_own")).drop("_o1", "_o2", "_own")
    return out.withColumns({
        "seatcount_volatility_3": ieee_div(F.col("seatcount_rolling_std_3"),
                                           F.col("seatcount_rolling_mean_3") + 1),
        "searchcount_volatility_3": ieee_div(F.col("searchcount_rolling_std_3"),
                                             F.col("searchcount_rolling_mean_3") + 1),
    })


def snapshot_metrics(h: DataFrame) -> DataFrame:
    """All 45 snapshot metrics on horizon snapshots ``h`` (one row per snapshot)."""
    out = with_differences(h)
    out = with_growth_rates(out)
    out = with_lags_ratios(out)
    out = with_conversion_intensity(out)
    out = with_cumulative_means(out)
    out = with_change_ratios_and_scores(out)
    out = with_curve_ranks(out)
    out = with_snapshot_day_stats(out)
    out = with_route_rolling(out)
    return out
