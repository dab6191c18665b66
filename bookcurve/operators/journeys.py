"""Journey-grain summaries of booking curves and the per-route journey banks.

Per journey: moments, first and last values, quantiles and lead-time counts of
its horizon snapshots. Per route, the journeys form a series ordered by journey
date; lag, rolling and relative-change banks look back along that series,
counted in journeys, not days. Everything is computed in long form
``(journey, metric, stat, ...)`` so that the number of metrics does not widen
the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookcurve.functions.columns import ieee_div, max_skip_nan, min_skip_nan, sum_or_zero
from bookcurve.functions.order_stats import group_order_stats
from bookcurve.operators.curves import SEARCHES, SEATS
from bookcurve.sources.tables import JOURNEY_KEY, ROUTE_KEY

COUNTERS = [SEATS, SEARCHES]

# Nearest-rank quantiles of the grain statistics, as whole percentages.
QUANTILE_PERCENTS = {"q2": 2, "q5": 5, "q20": 20, "q80": 80, "q95": 95, "q98": 98}

# Thresholds in days before departure for the lead-time counts.
LEAD_TIME_THRESHOLDS = [18, 21, 28, 35]

# Journey-series banks: rolling windows (in journeys), lags and relative-change steps.
ROLLING_WINDOWS = [2, 3, 5, 7, 10, 14, 21, 30, 60, 90, 180]
LAG_STEPS = list(range(1, 11))
PCT_STEPS = list(range(1, 11))
BANK_STATS = ["mean", "std", "min", "max", "median"]
PCT_STATS = ["mean", "std", "min"]


def to_long(df: DataFrame, keys: Sequence[str], metrics: Sequence[str],
            name: str = "metric", value: str = "value") -> DataFrame:
    """Unpivot metric columns into ``(keys, metric, value)`` rows."""
    return df.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        list(keys), list(metrics), name, value)


def journey_moments(h: DataFrame, metrics: Sequence[str] = COUNTERS) -> DataFrame:
    """Per (journey, metric): mean, sample std, min, max, count and sum (0 when all null)."""
    v = F.col("value")
    return (to_long(h, JOURNEY_KEY, metrics)
            .groupBy(*JOURNEY_KEY, "metric")
            .agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                 min_skip_nan(v).alias("min"), max_skip_nan(v).alias("max"),
                 F.count(v).alias("count"), sum_or_zero(v).alias("sum")))


def journey_quantiles(h: DataFrame, metrics: Sequence[str] = COUNTERS,
                      percents=QUANTILE_PERCENTS) -> DataFrame:
    """Per (journey, metric): interpolated median and nearest-rank quantiles; null when no values."""
    long = to_long(h, JOURNEY_KEY, metrics)
    groups = long.select(*JOURNEY_KEY, "metric").distinct()
    stats = group_order_stats(long, [*JOURNEY_KEY, "metric"], "value", percents, "median")
    return groups.join(stats, on=[*JOURNEY_KEY, "metric"], how="left")


def journey_first_last(h: DataFrame) -> DataFrame:
    """Counters at the earliest and latest snapshot of each journey, nulls kept."""
    vals = F.struct(F.col(SEATS).alias("s"), F.col(SEARCHES).alias("q"))
    return (h.groupBy(*JOURNEY_KEY)
            .agg(F.min("doi").alias("first_doi"), F.max("doi").alias("last_doi"),
                 F.min_by(vals, F.col("doi")).alias("_first"),
                 F.max_by(vals, F.col("doi")).alias("_last"))
            .select(*JOURNEY_KEY, "first_doi", "last_doi",
                    F.col("_first.s").alias("first_seats"), F.col("_last.s").alias("last_seats"),
                    F.col("_first.q").alias("first_searches"), F.col("_last.q").alias("last_searches")))


def lead_time_counts(h: DataFrame, thresholds: Sequence[int] = LEAD_TIME_THRESHOLDS) -> DataFrame:
    """Per journey: snapshots with dbd <= w and with dbd >= w (counts snapshots, not seats)."""
    aggs = []
    for w in thresholds:
        aggs.append(F.count_if(F.col("dbd") <= w).alias(f"bookings_within_{w}d"))
        aggs.append(F.count_if(F.col("dbd") >= w).alias(f"bookings_after_{w}d"))
    return h.groupBy(*JOURNEY_KEY).agg(*aggs)


def lead_time_profile(h: DataFrame, value: str = SEATS) -> DataFrame:
    """Per (route, lead-time bin): moments and median of ``value`` over the route's snapshots."""
    v = F.col(value)
    return (h.groupBy(*ROUTE_KEY, "dbd_bin")
            .agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                 min_skip_nan(v).alias("min"), max_skip_nan(v).alias("max"),
                 F.median(v).alias("median"), F.count(v).alias("count"),
                 sum_or_zero(v).alias("sum")))


UNIQUE_ROUTE_GRAINS = {
    "src": ["srcid"],
    "dest": ["destid"],
    "doj": ["doj"],
    "src_doj": ["srcid", "doj"],
    "dest_doj": ["destid", "doj"],
}


def grain_unique_routes(h: DataFrame, grains=UNIQUE_ROUTE_GRAINS) -> DataFrame:
    """Distinct routes per group for each grain; key columns outside the grain are null."""
    parts = []
    for grain, keys in grains.items():
        agg = h.groupBy(*keys).agg(F.count_distinct("srcid", "destid").alias("unique_routes"))
        parts.append(agg.select(
            F.lit(grain).alias("grain"),
            *[(F.col(k) if k in keys else F.lit(None)).cast(t).alias(k)
              for k, t in (("srcid", "long"), ("destid", "long"), ("doj", "date"))],
            "unique_routes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def journey_stat_series(h: DataFrame, metrics: Sequence[str] = COUNTERS,
                        stats: Sequence[str] = BANK_STATS) -> DataFrame:
    """Per (journey, metric, stat): the journey's statistic of its non-null metric values."""
    v = F.col("value")
    funcs = {
        "mean": F.avg(v), "std": F.stddev_samp(v), "min": min_skip_nan(v),
        "max": max_skip_nan(v), "median": F.median(v),
    }
    wide = (to_long(h, JOURNEY_KEY, metrics)
            .groupBy(*JOURNEY_KEY, "metric")
            .agg(*[funcs[s].alias(s) for s in stats]))
    return wide.unpivot([*JOURNEY_KEY, "metric"], list(stats), "stat", "value")


def _series_window() -> Window:
    return Window.partitionBy(*ROUTE_KEY, "metric", "stat").orderBy("doj")


def journey_lag_bank(series: DataFrame, steps: Sequence[int] = LAG_STEPS) -> DataFrame:
    """Value of the statistic ``lag`` journeys earlier on the route."""
    w = _series_window()
    lags = F.array(*[F.struct(F.lit(s).cast("int").alias("lag"),
                              F.lag(F.col("value"), s).over(w).alias("value")) for s in steps])
    return (series.withColumn("_bank", lags)
            .select(*JOURNEY_KEY, "metric", "stat", F.inline("_bank")))


def _joined_frames(near: Column, far: Column, n_near: int, n_far: int) -> Column:
    """Statistics of two adjacent frames as one; null if either lacks a value."""
    n = float(n_near + n_far)
    gap = far["mean"] - near["mean"]
    return F.when(near.isNotNull() & far.isNotNull(), F.struct(
        (near["mean"] * (n_near / n) + far["mean"] * (n_far / n)).alias("mean"),
        (near["ss"] + far["ss"] + gap * gap * (n_near * n_far / n)).alias("ss"),
        F.least(near["lo"], far["lo"]).alias("lo"), F.greatest(near["hi"], far["hi"]).alias("hi")))


def journey_rolling_bank(series: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS) -> DataFrame:
    """Rolling mean, sample std, max and min over the journey and the ``window - 1`` before it.

    Null unless the frame holds ``window`` non-null values; a NaN in the frame
    makes every statistic NaN. Frames of 1, 2, 4, ... journeys are each joined
    from two of half the length, and every window from those, so that the work
    per journey grows with the logarithm of the window, not with its length.
    """
    w = _series_window()
    v = F.col("value")
    sizes = [1 << i for i in range(max(windows).bit_length())]
    df = series.withColumn("_f1", F.when(v.isNotNull(), F.struct(
        v.alias("mean"), F.lit(0.0).alias("ss"), v.alias("lo"), v.alias("hi"))))
    for half, size in zip(sizes, sizes[1:]):
        df = (df.withColumn("_far", F.lag(f"_f{half}", half).over(w))
              .withColumn(f"_f{size}", _joined_frames(F.col(f"_f{half}"), F.col("_far"), half, half)).drop("_far"))
    lags, chains = {}, {}
    for window in windows:
        offset, chains[window] = 0, []
        for size in (x for x in reversed(sizes) if window & x):
            name = f"_f{size}_{offset}" if offset else f"_f{size}"
            if offset:
                lags[name] = F.lag(f"_f{size}", offset).over(w)
            chains[window].append((name, size))
            offset += size
    df = df.withColumns(lags)
    for step in range(1, max(len(c) for c in chains.values())):
        # one step of every window at a time keeps the expressions small
        df = df.withColumns({
            f"_w{window}": _joined_frames(F.col(f"_w{window}" if step > 1 else chain[0][0]), F.col(chain[step][0]),
                                          sum(size for _, size in chain[:step]), chain[step][1])
            for window, chain in chains.items() if step < len(chain)})
    nan, inf = F.lit(float("nan")), F.lit(float("inf"))
    structs = []
    for window, chain in chains.items():
        f = F.col(f"_w{window}" if len(chain) > 1 else chain[0][0])
        has_nan = F.isnan(f["hi"])  # NaN counts as the largest value
        std = F.sqrt(f["ss"] / float(window - 1)) if window > 1 else F.lit(None).cast("double")
        structs.append(F.struct(
            F.lit(window).cast("int").alias("window"), f["mean"].alias("rolling_mean"),
            F.when(F.abs(f["mean"]) == inf, nan).otherwise(std).alias("rolling_std"),
            f["hi"].alias("rolling_max"), F.when(has_nan, nan).otherwise(f["lo"]).alias("rolling_min")))
    return df.select(*JOURNEY_KEY, "metric", "stat", F.inline(F.array(*structs)))


def journey_pct_bank(series: DataFrame, steps: Sequence[int] = PCT_STEPS,
                     stats: Sequence[str] = PCT_STATS, fill_forward: bool = True) -> DataFrame:
    """Relative change ``value / value step journeys earlier - 1`` along the route's series.

    With ``fill_forward`` null values first take the last earlier non-null value
    (leading nulls stay null). Division by zero gives IEEE inf or NaN.
    """
    w = _series_window()
    filled = F.last(F.col("value"), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)) if fill_forward else F.col("value")
    base = (series.where(F.col("stat").isin(list(stats)))
            .withColumn("_filled", filled))
    changes = F.array(*[F.struct(F.lit(s).cast("int").alias("step"),
                                 (ieee_div(F.col("_filled"), F.lag(F.col("_filled"), s).over(w))
                                  - F.lit(1.0)).alias("pct_change")) for s in steps])
    return (base.withColumn("_bank", changes)
            .select(*JOURNEY_KEY, "metric", "stat", F.inline("_bank")))
