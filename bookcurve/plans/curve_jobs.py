"""Jobs over booking curves: per-snapshot metrics and journey summaries.

All of them start from the current horizon snapshots: the latest version of
each snapshot taken at least 15 days before departure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.functions.columns import ieee_div, sanitize_nonfinite
from bookcurve.operators import curves, journeys
from bookcurve.operators.journey_calendar import journeys as journey_table
from bookcurve.operators.snapshots import horizon_snapshots as build_horizon
from bookcurve.plans._sql import CURRENT_SNAPSHOTS_CTE, ieee
from bookcurve.sources import tables
from bookcurve.sources.tables import JOURNEY_KEY, ROUTE_KEY, SNAPSHOT_KEY

SNAPSHOT_OUT = ["srcid", "destid", "doj", "doi"]


def _horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_horizon(tables.transactions(spark, data_dir))


def horizon_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current snapshots at least 15 days out, with route text and lead-time bin."""
    return _horizon(spark, data_dir).select(
        "srcid", "destid", "doj", "doi", "route", "dbd", "dbd_bin",
        "cumsum_seatcount", "cumsum_searchcount")


HORIZON_SNAPSHOTS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}
SELECT srcid, destid, doj, doi, concat(srcid::VARCHAR, '_', destid::VARCHAR) AS route, dbd,
  CASE WHEN dbd < 18 THEN 'dbd_15_18' WHEN dbd < 21 THEN 'dbd_18_21' WHEN dbd < 26 THEN 'dbd_21_26'
       WHEN dbd < 31 THEN 'dbd_26_31' WHEN dbd < 45 THEN 'dbd_31_45' ELSE 'dbd_45_plus' END AS dbd_bin,
  cumsum_seatcount, cumsum_searchcount
FROM h
"""


def curve_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second differences of both counters along each curve."""
    return curves.with_differences(_horizon(spark, data_dir)).select(
        *SNAPSHOT_OUT, "seatcount_diff", "searchcount_diff",
        "seatcount_acceleration", "searchcount_acceleration")


CURVE_DIFFERENCES_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
l AS (
  SELECT *,
    lag(cumsum_seatcount, 1) OVER w AS s1, lag(cumsum_seatcount, 2) OVER w AS s2,
    lag(cumsum_searchcount, 1) OVER w AS q1, lag(cumsum_searchcount, 2) OVER w AS q2
  FROM h WINDOW w AS (PARTITION BY srcid, destid, doj ORDER BY doi)
)
SELECT srcid, destid, doj, doi,
  cumsum_seatcount - s1 AS seatcount_diff, cumsum_searchcount - q1 AS searchcount_diff,
  cumsum_seatcount - 2 * s1 + s2 AS seatcount_acceleration,
  cumsum_searchcount - 2 * q1 + q2 AS searchcount_acceleration
FROM l
"""


def curve_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - previous) / previous for both counters, infinities and NaN kept."""
    return curves.with_growth_rates(_horizon(spark, data_dir)).select(
        *SNAPSHOT_OUT, "seatcount_growth_rate", "searchcount_growth_rate")


CURVE_GROWTH_RATES_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
l AS (
  SELECT *, lag(cumsum_seatcount) OVER w AS s1, lag(cumsum_searchcount) OVER w AS q1
  FROM h WINDOW w AS (PARTITION BY srcid, destid, doj ORDER BY doi)
)
SELECT srcid, destid, doj, doi,
  {ieee('cumsum_seatcount - s1', 's1')} AS seatcount_growth_rate,
  {ieee('cumsum_searchcount - q1', 'q1')} AS searchcount_growth_rate
FROM l
"""


def sanitize_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth rates cleaned for model input: null/NaN -> 0, +-inf -> +-1e6."""
    g = curves.with_growth_rates(_horizon(spark, data_dir))
    return g.select(*SNAPSHOT_OUT,
                    sanitize_nonfinite(F.col("seatcount_growth_rate")).alias("seatcount_growth_rate"),
                    sanitize_nonfinite(F.col("searchcount_growth_rate")).alias("searchcount_growth_rate"))


def curve_lags_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier counter values along the curve and previous / (current + 1)."""
    return curves.with_lags_ratios(_horizon(spark, data_dir)).select(
        *SNAPSHOT_OUT, "seatcount_lag1", "seatcount_lag2", "seatcount_lag3",
        "searchcount_lag1", "searchcount_lag2", "seatcount_ratio_prev", "searchcount_ratio_prev")


CURVE_LAGS_RATIOS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
l AS (
  SELECT *,
    lag(cumsum_seatcount, 1) OVER w AS seatcount_lag1, lag(cumsum_seatcount, 2) OVER w AS seatcount_lag2,
    lag(cumsum_seatcount, 3) OVER w AS seatcount_lag3,
    lag(cumsum_searchcount, 1) OVER w AS searchcount_lag1, lag(cumsum_searchcount, 2) OVER w AS searchcount_lag2
  FROM h WINDOW w AS (PARTITION BY srcid, destid, doj ORDER BY doi)
)
SELECT srcid, destid, doj, doi, seatcount_lag1, seatcount_lag2, seatcount_lag3,
  searchcount_lag1, searchcount_lag2,
  {ieee('seatcount_lag1', 'cumsum_seatcount + 1')} AS seatcount_ratio_prev,
  {ieee('searchcount_lag1', 'cumsum_searchcount + 1')} AS searchcount_ratio_prev
FROM l
"""


def curve_cumulative_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sums of one counter's differences over the other's running count + 1."""
    out = curves.with_cumulative_means(curves.with_differences(_horizon(spark, data_dir)))
    return out.select(*SNAPSHOT_OUT, "searchcount_diff_cummean", "seatcount_diff_cummean")


CURVE_CUMULATIVE_MEANS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
d AS (
  SELECT *, cumsum_seatcount - lag(cumsum_seatcount) OVER w AS sd,
            cumsum_searchcount - lag(cumsum_searchcount) OVER w AS qd
  FROM h WINDOW w AS (PARTITION BY srcid, destid, doj ORDER BY doi)
),
r AS (
  SELECT *, sum(qd) OVER w AS qsum, count(sd) OVER w AS scnt, sum(sd) OVER w AS ssum, count(qd) OVER w AS qcnt
  FROM d WINDOW w AS (PARTITION BY srcid, destid, doj ORDER BY doi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT srcid, destid, doj, doi,
  CASE WHEN qd IS NOT NULL THEN {ieee('qsum', 'scnt + 1')} END AS searchcount_diff_cummean,
  CASE WHEN sd IS NOT NULL THEN {ieee('ssum', 'qcnt + 1')} END AS seatcount_diff_cummean
FROM r
"""


def curve_average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie-averaged ranks of the counters within the curve, the lead time and the route."""
    counters = _horizon(spark, data_dir).select(*SNAPSHOT_OUT, "dbd", curves.SEATS, curves.SEARCHES)
    return curves.with_curve_ranks(counters).select(
        *SNAPSHOT_OUT, "seatcount_rank_in_route_doj", "searchcount_rank_in_route_doj",
        "seatcount_rank_by_dbd", "searchcount_rank_by_dbd", "seatcount_rank_by_route")


def _avg_rank_sql(value: str, part: str) -> str:
    return (f"CASE WHEN {value} IS NOT NULL THEN "
            f"(rank() OVER (PARTITION BY {part} ORDER BY {value} ASC NULLS LAST) "
            f"+ (count(*) OVER (PARTITION BY {part}, {value}) - 1) / 2.0)::DOUBLE END")


CURVE_AVERAGE_RANKS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}
SELECT srcid, destid, doj, doi,
  {_avg_rank_sql('cumsum_seatcount', 'srcid, destid, doj')} AS seatcount_rank_in_route_doj,
  {_avg_rank_sql('cumsum_searchcount', 'srcid, destid, doj')} AS searchcount_rank_in_route_doj,
  {_avg_rank_sql('cumsum_seatcount', 'dbd')} AS seatcount_rank_by_dbd,
  {_avg_rank_sql('cumsum_searchcount', 'dbd')} AS searchcount_rank_by_dbd,
  {_avg_rank_sql('cumsum_seatcount', 'srcid, destid')} AS seatcount_rank_by_route
FROM h
"""


def conversion_momentum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion, intensity, change ratios and momentum scores per horizon snapshot."""
    out = curves.with_differences(_horizon(spark, data_dir))
    out = curves.with_growth_rates(out)
    out = curves.with_conversion_intensity(out)
    out = curves.with_change_ratios_and_scores(out)
    return out.select(*SNAPSHOT_OUT, "booking_conversion_rate", "booking_intensity_per_day",
                      "search_intensity_per_day", "search_seat_diff_ratio",
                      "booking_search_accel_ratio", "momentum_score", "efficiency_score",
                      "growth_synergy_score")


CONVERSION_MOMENTUM_SCORES_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
l AS (
  SELECT *, lag(cumsum_seatcount, 1) OVER w AS s1, lag(cumsum_seatcount, 2) OVER w AS s2,
    lag(cumsum_searchcount, 1) OVER w AS q1, lag(cumsum_searchcount, 2) OVER w AS q2
  FROM h WINDOW w AS (PARTITION BY srcid, destid, doj ORDER BY doi)
),
d AS (
  SELECT *, cumsum_seatcount - s1 AS ds, cumsum_searchcount - q1 AS dq,
    cumsum_seatcount - 2 * s1 + s2 AS acs, cumsum_searchcount - 2 * q1 + q2 AS acq,
    {ieee('cumsum_seatcount - s1', 's1')} AS gs, {ieee('cumsum_searchcount - q1', 'q1')} AS gq,
    {ieee('cumsum_seatcount', 'cumsum_searchcount + 1')} AS conv,
    {ieee('cumsum_seatcount', 'dbd + 1')} AS bint
  FROM l
)
SELECT srcid, destid, doj, doi, conv AS booking_conversion_rate, bint AS booking_intensity_per_day,
  {ieee('cumsum_searchcount', 'dbd + 1')} AS search_intensity_per_day,
  {ieee('dq', 'abs(ds) + 1')} AS search_seat_diff_ratio,
  {ieee('acs', 'abs(acq) + 1')} AS booking_search_accel_ratio,
  acs * conv AS momentum_score, bint * conv AS efficiency_score, gs * gq AS growth_synergy_score
FROM d
"""


def snapshot_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (route, snapshot day): counter statistics across the journeys seen that day."""
    return curves.snapshot_day_stats(_horizon(spark, data_dir))


SNAPSHOT_DAY_STATS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}
SELECT srcid, destid, doi,
  avg(cumsum_seatcount) AS seatcount_mean, stddev_samp(cumsum_seatcount) AS seatcount_std,
  median(cumsum_seatcount) AS seatcount_median,
  avg(cumsum_searchcount) AS searchcount_mean, stddev_samp(cumsum_searchcount) AS searchcount_std
FROM h GROUP BY srcid, destid, doi
"""


def route_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 3-snapshot statistics per route across journeys, with volatility."""
    return curves.with_route_rolling(_horizon(spark, data_dir)).select(
        *SNAPSHOT_OUT, "seatcount_rolling_mean_3", "seatcount_rolling_std_3",
        "seatcount_rolling_max_3", "seatcount_rolling_min_3", "searchcount_rolling_mean_3",
        "searchcount_rolling_std_3", "seatcount_volatility_3", "searchcount_volatility_3")


ROUTE_ROLLING_STATS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
r AS (
  SELECT *,
    count(cumsum_seatcount) OVER w AS sn, avg(cumsum_seatcount) OVER w AS sm,
    stddev_samp(cumsum_seatcount) OVER w AS ss, max(cumsum_seatcount) OVER w AS sx,
    min(cumsum_seatcount) OVER w AS si,
    count(cumsum_searchcount) OVER w AS qn, avg(cumsum_searchcount) OVER w AS qm,
    stddev_samp(cumsum_searchcount) OVER w AS qs
  FROM h WINDOW w AS (PARTITION BY srcid, destid ORDER BY doj, doi ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT srcid, destid, doj, doi,
  CASE WHEN sn = 3 THEN sm END AS seatcount_rolling_mean_3,
  CASE WHEN sn = 3 THEN ss END AS seatcount_rolling_std_3,
  CASE WHEN sn = 3 THEN sx END AS seatcount_rolling_max_3,
  CASE WHEN sn = 3 THEN si END AS seatcount_rolling_min_3,
  CASE WHEN qn = 3 THEN qm END AS searchcount_rolling_mean_3,
  CASE WHEN qn = 3 THEN qs END AS searchcount_rolling_std_3,
  CASE WHEN sn = 3 THEN {ieee('ss', 'sm + 1')} END AS seatcount_volatility_3,
  CASE WHEN qn = 3 THEN {ieee('qs', 'qm + 1')} END AS searchcount_volatility_3
FROM r
"""


def route_rolling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 5-snapshot median and 80th percentile of seats per route, nearest rank."""
    return curves.with_route_rolling(_horizon(spark, data_dir)).select(
        *SNAPSHOT_OUT, "seatcount_rolling_median_5", "seatcount_rolling_q80_5")


ROUTE_ROLLING_QUANTILES_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
r AS (
  SELECT *, list_sort(list(cumsum_seatcount) OVER w) AS vals
  FROM h WINDOW w AS (PARTITION BY srcid, destid ORDER BY doj, doi ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT srcid, destid, doj, doi,
  CASE WHEN len(list_filter(vals, lambda x: x IS NOT NULL)) = 5 THEN vals[3] END AS seatcount_rolling_median_5,
  CASE WHEN len(list_filter(vals, lambda x: x IS NOT NULL)) = 5 THEN vals[4] END AS seatcount_rolling_q80_5
FROM r
"""


def curve_at_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every labelled or to-forecast journey, its booking curve 15 days before departure.

    Spine journeys without horizon snapshots keep a row with zero snapshots.
    """
    h = curves.with_differences(_horizon(spark, data_dir))
    summary = (h.groupBy(*JOURNEY_KEY)
               .agg(F.count(F.lit(1)).alias("snapshots"),
                    F.min_by(F.struct(F.col("cumsum_seatcount").alias("s")), F.col("doi")).alias("_first"),
                    F.max_by(F.struct(F.col("cumsum_seatcount").alias("s"),
                                      F.col("cumsum_searchcount").alias("q")), F.col("doi")).alias("_last"),
                    F.avg("seatcount_diff").alias("mean_seat_diff")))
    spine = journey_table(tables.train(spark, data_dir), tables.test(spark, data_dir))
    return (spine.join(summary, JOURNEY_KEY, "left")
            .select(*JOURNEY_KEY,
                    F.coalesce(F.col("snapshots"), F.lit(0)).cast("long").alias("snapshots"),
                    F.col("_first.s").alias("first_seats"),
                    F.col("_last.s").alias("last_seats"),
                    F.col("_last.q").alias("last_searches"),
                    "mean_seat_diff",
                    ieee_div(F.col("_last.s"), F.col("_last.q") + 1).alias("last_conversion")))


CURVE_AT_HORIZON_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
d AS (
  SELECT *, cumsum_seatcount - lag(cumsum_seatcount) OVER (PARTITION BY srcid, destid, doj ORDER BY doi) AS sd
  FROM h
),
s AS (
  SELECT srcid, destid, doj, count(*) AS snapshots,
    first(cumsum_seatcount ORDER BY doi) AS first_seats,
    last(cumsum_seatcount ORDER BY doi) AS last_seats,
    last(cumsum_searchcount ORDER BY doi) AS last_searches,
    avg(sd) AS mean_seat_diff
  FROM d GROUP BY srcid, destid, doj
),
spine AS (SELECT srcid, destid, doj FROM train UNION SELECT srcid, destid, doj FROM test)
SELECT spine.srcid, spine.destid, spine.doj, coalesce(snapshots, 0) AS snapshots,
  first_seats, last_seats, last_searches, mean_seat_diff,
  {ieee('last_seats', 'last_searches + 1')} AS last_conversion
FROM spine LEFT JOIN s USING (srcid, destid, doj)
"""


def journey_curve_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per journey and counter: mean, sample std, min, max, count and sum."""
    return journeys.journey_moments(_horizon(spark, data_dir))


JOURNEY_CURVE_MOMENTS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
l AS (
  SELECT srcid, destid, doj, 'cumsum_seatcount' AS metric, cumsum_seatcount AS v FROM h
  UNION ALL SELECT srcid, destid, doj, 'cumsum_searchcount', cumsum_searchcount FROM h
)
SELECT srcid, destid, doj, metric, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
  count(v) AS count, coalesce(sum(v), 0) AS sum
FROM l GROUP BY srcid, destid, doj, metric
"""


def journey_curve_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters at each journey's earliest and latest horizon snapshot, nulls kept."""
    return journeys.journey_first_last(_horizon(spark, data_dir))


JOURNEY_CURVE_FIRST_LAST_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}
SELECT srcid, destid, doj, min(doi) AS first_doi, max(doi) AS last_doi,
  first(cumsum_seatcount ORDER BY doi) AS first_seats, last(cumsum_seatcount ORDER BY doi) AS last_seats,
  first(cumsum_searchcount ORDER BY doi) AS first_searches, last(cumsum_searchcount ORDER BY doi) AS last_searches
FROM h GROUP BY srcid, destid, doj
"""


def journey_curve_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per journey and counter: interpolated median and six nearest-rank quantiles."""
    return journeys.journey_quantiles(_horizon(spark, data_dir))


def _nearest_sql(p: int) -> str:
    return f"list_sort(list(v) FILTER (WHERE v IS NOT NULL))[((count(v) - 1) * {p} + 50) // 100 + 1]"


JOURNEY_CURVE_QUANTILES_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
l AS (
  SELECT srcid, destid, doj, 'cumsum_seatcount' AS metric, cumsum_seatcount AS v FROM h
  UNION ALL SELECT srcid, destid, doj, 'cumsum_searchcount', cumsum_searchcount FROM h
)
SELECT srcid, destid, doj, metric, median(v) AS median,
  {_nearest_sql(2)} AS q2, {_nearest_sql(5)} AS q5, {_nearest_sql(20)} AS q20,
  {_nearest_sql(80)} AS q80, {_nearest_sql(95)} AS q95, {_nearest_sql(98)} AS q98
FROM l GROUP BY srcid, destid, doj, metric
"""


def lead_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per journey: horizon snapshots within and beyond 18, 21, 28 and 35 days out."""
    return journeys.lead_time_counts(_horizon(spark, data_dir))


LEAD_TIME_COUNTS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}
SELECT srcid, destid, doj,
  count(*) FILTER (WHERE dbd <= 18) AS bookings_within_18d, count(*) FILTER (WHERE dbd >= 18) AS bookings_after_18d,
  count(*) FILTER (WHERE dbd <= 21) AS bookings_within_21d, count(*) FILTER (WHERE dbd >= 21) AS bookings_after_21d,
  count(*) FILTER (WHERE dbd <= 28) AS bookings_within_28d, count(*) FILTER (WHERE dbd >= 28) AS bookings_after_28d,
  count(*) FILTER (WHERE dbd <= 35) AS bookings_within_35d, count(*) FILTER (WHERE dbd >= 35) AS bookings_after_35d
FROM h GROUP BY srcid, destid, doj
"""


def lead_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and lead-time bin: statistics of booked seats."""
    return journeys.lead_time_profile(_horizon(spark, data_dir))


LEAD_TIME_PROFILE_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
b AS (
  SELECT *, CASE WHEN dbd < 18 THEN 'dbd_15_18' WHEN dbd < 21 THEN 'dbd_18_21' WHEN dbd < 26 THEN 'dbd_21_26'
       WHEN dbd < 31 THEN 'dbd_26_31' WHEN dbd < 45 THEN 'dbd_31_45' ELSE 'dbd_45_plus' END AS dbd_bin
  FROM h
)
SELECT srcid, destid, dbd_bin, avg(cumsum_seatcount) AS mean, stddev_samp(cumsum_seatcount) AS std,
  min(cumsum_seatcount) AS min, max(cumsum_seatcount) AS max, median(cumsum_seatcount) AS median,
  count(cumsum_seatcount) AS count, coalesce(sum(cumsum_seatcount), 0) AS sum
FROM b GROUP BY srcid, destid, dbd_bin
"""


def grain_unique_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes with horizon snapshots per source, destination and date group."""
    return journeys.grain_unique_routes(_horizon(spark, data_dir))


GRAIN_UNIQUE_ROUTES_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}
SELECT 'src' AS grain, srcid, NULL::BIGINT AS destid, NULL::DATE AS doj, count(DISTINCT (srcid, destid)) AS unique_routes FROM h GROUP BY srcid
UNION ALL SELECT 'dest', NULL, destid, NULL, count(DISTINCT (srcid, destid)) FROM h GROUP BY destid
UNION ALL SELECT 'doj', NULL, NULL, doj, count(DISTINCT (srcid, destid)) FROM h GROUP BY doj
UNION ALL SELECT 'src_doj', srcid, NULL, doj, count(DISTINCT (srcid, destid)) FROM h GROUP BY srcid, doj
UNION ALL SELECT 'dest_doj', NULL, destid, doj, count(DISTINCT (srcid, destid)) FROM h GROUP BY destid, doj
"""


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.journey_stat_series(_horizon(spark, data_dir))


def journey_lag_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-journey counter statistics of the route's 1st to 10th previous journey."""
    return journeys.journey_lag_bank(_series(spark, data_dir))


def journey_rolling_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling statistics of per-journey counter statistics over the route's last 2 to 180 journeys."""
    return journeys.journey_rolling_bank(_series(spark, data_dir))


def journey_pct_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of per-journey mean, std and min over the route's previous 1 to 10 journeys."""
    return journeys.journey_pct_bank(_series(spark, data_dir))


_SERIES_CTE = f"""
{CURRENT_SNAPSHOTS_CTE},
l AS (
  SELECT srcid, destid, doj, 'cumsum_seatcount' AS metric, cumsum_seatcount AS v FROM h
  UNION ALL SELECT srcid, destid, doj, 'cumsum_searchcount', cumsum_searchcount FROM h
),
g AS (
  SELECT srcid, destid, doj, metric, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
    median(v) AS median FROM l GROUP BY srcid, destid, doj, metric
),
series AS (
  SELECT srcid, destid, doj, metric, 'mean' AS stat, mean AS value FROM g
  UNION ALL SELECT srcid, destid, doj, metric, 'std' AS stat, std AS value FROM g
  UNION ALL SELECT srcid, destid, doj, metric, 'min' AS stat, min AS value FROM g
  UNION ALL SELECT srcid, destid, doj, metric, 'max' AS stat, max AS value FROM g
  UNION ALL SELECT srcid, destid, doj, metric, 'median' AS stat, median AS value FROM g
)
"""


JOURNEY_LAG_BANK_SQL = f"""
WITH {_SERIES_CTE}
SELECT srcid, destid, doj, metric, stat, 1::INT AS lag, lag(value, 1) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj) AS value FROM series
  UNION ALL SELECT srcid, destid, doj, metric, stat, 2::INT AS lag, lag(value, 2) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj) AS value FROM series
  UNION ALL SELECT srcid, destid, doj, metric, stat, 3::INT AS lag, lag(value, 3) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj) AS value FROM series
  UNION ALL SELECT srcid, destid, doj, metric, stat, 4::INT AS lag, lag(value, 4) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj) AS value FROM series
  UNION ALL SELECT srcid, destid, doj, metric, stat, 5::INT AS lag, lag(value, 5) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj) AS value FROM series
  UNION ALL SELECT srcid, destid, doj, metric, stat, 6::INT AS lag, lag(value, 6) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj) AS value FROM series
  UNION ALL SELECT srcid, destid, doj, metric, stat, 7::INT AS lag, lag(value, 7) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj) AS value FROM series
  UNION ALL SELECT srcid, destid, doj, metric, stat, 8::INT AS lag, lag(value, 8) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj) AS value FROM series
  UNION ALL SELECT srcid, destid, doj, metric, stat, 9::INT AS lag, lag(value, 9) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj) AS value FROM series
  UNION ALL SELECT srcid, destid, doj, metric, stat, 10::INT AS lag, lag(value, 10) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj) AS value FROM series
"""

SANITIZE_GROWTH_RATES_SQL = f"""
WITH growth AS ({CURVE_GROWTH_RATES_SQL})
SELECT srcid, destid, doj, doi,
  CASE WHEN seatcount_growth_rate IS NULL OR isnan(seatcount_growth_rate) THEN 0
       WHEN seatcount_growth_rate = 'inf'::DOUBLE THEN 1e6 WHEN seatcount_growth_rate = '-inf'::DOUBLE THEN -1e6
       ELSE seatcount_growth_rate END AS seatcount_growth_rate,
  CASE WHEN searchcount_growth_rate IS NULL OR isnan(searchcount_growth_rate) THEN 0
       WHEN searchcount_growth_rate = 'inf'::DOUBLE THEN 1e6 WHEN searchcount_growth_rate = '-inf'::DOUBLE THEN -1e6
       ELSE searchcount_growth_rate END AS searchcount_growth_rate
FROM growth
"""


JOURNEY_ROLLING_BANK_SQL = f"""
WITH {_SERIES_CTE}
SELECT srcid, destid, doj, metric, stat, 2::INT AS window,
    CASE WHEN count(value) OVER w2 = 2 THEN avg(value) OVER w2 END AS rolling_mean,
    CASE WHEN count(value) OVER w2 = 2 THEN stddev_samp(value) OVER w2 END AS rolling_std,
    CASE WHEN count(value) OVER w2 = 2 THEN max(value) OVER w2 END AS rolling_max,
    CASE WHEN count(value) OVER w2 = 2 THEN min(value) OVER w2 END AS rolling_min
  FROM series WINDOW w2 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
UNION ALL SELECT srcid, destid, doj, metric, stat, 3::INT AS window,
    CASE WHEN count(value) OVER w3 = 3 THEN avg(value) OVER w3 END AS rolling_mean,
    CASE WHEN count(value) OVER w3 = 3 THEN stddev_samp(value) OVER w3 END AS rolling_std,
    CASE WHEN count(value) OVER w3 = 3 THEN max(value) OVER w3 END AS rolling_max,
    CASE WHEN count(value) OVER w3 = 3 THEN min(value) OVER w3 END AS rolling_min
  FROM series WINDOW w3 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
UNION ALL SELECT srcid, destid, doj, metric, stat, 5::INT AS window,
    CASE WHEN count(value) OVER w5 = 5 THEN avg(value) OVER w5 END AS rolling_mean,
    CASE WHEN count(value) OVER w5 = 5 THEN stddev_samp(value) OVER w5 END AS rolling_std,
    CASE WHEN count(value) OVER w5 = 5 THEN max(value) OVER w5 END AS rolling_max,
    CASE WHEN count(value) OVER w5 = 5 THEN min(value) OVER w5 END AS rolling_min
  FROM series WINDOW w5 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
UNION ALL SELECT srcid, destid, doj, metric, stat, 7::INT AS window,
    CASE WHEN count(value) OVER w7 = 7 THEN avg(value) OVER w7 END AS rolling_mean,
    CASE WHEN count(value) OVER w7 = 7 THEN stddev_samp(value) OVER w7 END AS rolling_std,
    CASE WHEN count(value) OVER w7 = 7 THEN max(value) OVER w7 END AS rolling_max,
    CASE WHEN count(value) OVER w7 = 7 THEN min(value) OVER w7 END AS rolling_min
  FROM series WINDOW w7 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
UNION ALL SELECT srcid, destid, doj, metric, stat, 10::INT AS window,
    CASE WHEN count(value) OVER w10 = 10 THEN avg(value) OVER w10 END AS rolling_mean,
    CASE WHEN count(value) OVER w10 = 10 THEN stddev_samp(value) OVER w10 END AS rolling_std,
    CASE WHEN count(value) OVER w10 = 10 THEN max(value) OVER w10 END AS rolling_max,
    CASE WHEN count(value) OVER w10 = 10 THEN min(value) OVER w10 END AS rolling_min
  FROM series WINDOW w10 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
UNION ALL SELECT srcid, destid, doj, metric, stat, 14::INT AS window,
    CASE WHEN count(value) OVER w14 = 14 THEN avg(value) OVER w14 END AS rolling_mean,
    CASE WHEN count(value) OVER w14 = 14 THEN stddev_samp(value) OVER w14 END AS rolling_std,
    CASE WHEN count(value) OVER w14 = 14 THEN max(value) OVER w14 END AS rolling_max,
    CASE WHEN count(value) OVER w14 = 14 THEN min(value) OVER w14 END AS rolling_min
  FROM series WINDOW w14 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
UNION ALL SELECT srcid, destid, doj, metric, stat, 21::INT AS window,
    CASE WHEN count(value) OVER w21 = 21 THEN avg(value) OVER w21 END AS rolling_mean,
    CASE WHEN count(value) OVER w21 = 21 THEN stddev_samp(value) OVER w21 END AS rolling_std,
    CASE WHEN count(value) OVER w21 = 21 THEN max(value) OVER w21 END AS rolling_max,
    CASE WHEN count(value) OVER w21 = 21 THEN min(value) OVER w21 END AS rolling_min
  FROM series WINDOW w21 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
UNION ALL SELECT srcid, destid, doj, metric, stat, 30::INT AS window,
    CASE WHEN count(value) OVER w30 = 30 THEN avg(value) OVER w30 END AS rolling_mean,
    CASE WHEN count(value) OVER w30 = 30 THEN stddev_samp(value) OVER w30 END AS rolling_std,
    CASE WHEN count(value) OVER w30 = 30 THEN max(value) OVER w30 END AS rolling_max,
    CASE WHEN count(value) OVER w30 = 30 THEN min(value) OVER w30 END AS rolling_min
  FROM series WINDOW w30 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
UNION ALL SELECT srcid, destid, doj, metric, stat, 60::INT AS window,
    CASE WHEN count(value) OVER w60 = 60 THEN avg(value) OVER w60 END AS rolling_mean,
    CASE WHEN count(value) OVER w60 = 60 THEN stddev_samp(value) OVER w60 END AS rolling_std,
    CASE WHEN count(value) OVER w60 = 60 THEN max(value) OVER w60 END AS rolling_max,
    CASE WHEN count(value) OVER w60 = 60 THEN min(value) OVER w60 END AS rolling_min
  FROM series WINDOW w60 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
UNION ALL SELECT srcid, destid, doj, metric, stat, 90::INT AS window,
    CASE WHEN count(value) OVER w90 = 90 THEN avg(value) OVER w90 END AS rolling_mean,
    CASE WHEN count(value) OVER w90 = 90 THEN stddev_samp(value) OVER w90 END AS rolling_std,
    CASE WHEN count(value) OVER w90 = 90 THEN max(value) OVER w90 END AS rolling_max,
    CASE WHEN count(value) OVER w90 = 90 THEN min(value) OVER w90 END AS rolling_min
  FROM series WINDOW w90 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
UNION ALL SELECT srcid, destid, doj, metric, stat, 180::INT AS window,
    CASE WHEN count(value) OVER w180 = 180 THEN avg(value) OVER w180 END AS rolling_mean,
    CASE WHEN count(value) OVER w180 = 180 THEN stddev_samp(value) OVER w180 END AS rolling_std,
    CASE WHEN count(value) OVER w180 = 180 THEN max(value) OVER w180 END AS rolling_max,
    CASE WHEN count(value) OVER w180 = 180 THEN min(value) OVER w180 END AS rolling_min
  FROM series WINDOW w180 AS (PARTITION BY srcid, destid, metric, stat ORDER BY doj ROWS BETWEEN 179 PRECEDING AND CURRENT ROW)
"""

JOURNEY_PCT_BANK_SQL = f"""
WITH {_SERIES_CTE},
f AS (
  SELECT *, last(value IGNORE NULLS) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM series WHERE stat IN ('mean', 'std', 'min')
)
SELECT srcid, destid, doj, metric, stat, 1::INT AS step,
    (CASE WHEN (lag(filled, 1) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) = 0 THEN (CASE WHEN (filled) > 0 THEN 'inf'::DOUBLE WHEN (filled) < 0 THEN '-inf'::DOUBLE WHEN (filled) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) ELSE (filled)::DOUBLE / (lag(filled, 1) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) END) - 1 AS pct_change FROM f
UNION ALL SELECT srcid, destid, doj, metric, stat, 2::INT AS step,
    (CASE WHEN (lag(filled, 2) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) = 0 THEN (CASE WHEN (filled) > 0 THEN 'inf'::DOUBLE WHEN (filled) < 0 THEN '-inf'::DOUBLE WHEN (filled) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) ELSE (filled)::DOUBLE / (lag(filled, 2) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) END) - 1 AS pct_change FROM f
UNION ALL SELECT srcid, destid, doj, metric, stat, 3::INT AS step,
    (CASE WHEN (lag(filled, 3) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) = 0 THEN (CASE WHEN (filled) > 0 THEN 'inf'::DOUBLE WHEN (filled) < 0 THEN '-inf'::DOUBLE WHEN (filled) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) ELSE (filled)::DOUBLE / (lag(filled, 3) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) END) - 1 AS pct_change FROM f
UNION ALL SELECT srcid, destid, doj, metric, stat, 4::INT AS step,
    (CASE WHEN (lag(filled, 4) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) = 0 THEN (CASE WHEN (filled) > 0 THEN 'inf'::DOUBLE WHEN (filled) < 0 THEN '-inf'::DOUBLE WHEN (filled) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) ELSE (filled)::DOUBLE / (lag(filled, 4) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) END) - 1 AS pct_change FROM f
UNION ALL SELECT srcid, destid, doj, metric, stat, 5::INT AS step,
    (CASE WHEN (lag(filled, 5) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) = 0 THEN (CASE WHEN (filled) > 0 THEN 'inf'::DOUBLE WHEN (filled) < 0 THEN '-inf'::DOUBLE WHEN (filled) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) ELSE (filled)::DOUBLE / (lag(filled, 5) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) END) - 1 AS pct_change FROM f
UNION ALL SELECT srcid, destid, doj, metric, stat, 6::INT AS step,
    (CASE WHEN (lag(filled, 6) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) = 0 THEN (CASE WHEN (filled) > 0 THEN 'inf'::DOUBLE WHEN (filled) < 0 THEN '-inf'::DOUBLE WHEN (filled) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) ELSE (filled)::DOUBLE / (lag(filled, 6) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) END) - 1 AS pct_change FROM f
UNION ALL SELECT srcid, destid, doj, metric, stat, 7::INT AS step,
    (CASE WHEN (lag(filled, 7) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) = 0 THEN (CASE WHEN (filled) > 0 THEN 'inf'::DOUBLE WHEN (filled) < 0 THEN '-inf'::DOUBLE WHEN (filled) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) ELSE (filled)::DOUBLE / (lag(filled, 7) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) END) - 1 AS pct_change FROM f
UNION ALL SELECT srcid, destid, doj, metric, stat, 8::INT AS step,
    (CASE WHEN (lag(filled, 8) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) = 0 THEN (CASE WHEN (filled) > 0 THEN 'inf'::DOUBLE WHEN (filled) < 0 THEN '-inf'::DOUBLE WHEN (filled) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) ELSE (filled)::DOUBLE / (lag(filled, 8) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) END) - 1 AS pct_change FROM f
UNION ALL SELECT srcid, destid, doj, metric, stat, 9::INT AS step,
    (CASE WHEN (lag(filled, 9) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) = 0 THEN (CASE WHEN (filled) > 0 THEN 'inf'::DOUBLE WHEN (filled) < 0 THEN '-inf'::DOUBLE WHEN (filled) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) ELSE (filled)::DOUBLE / (lag(filled, 9) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) END) - 1 AS pct_change FROM f
UNION ALL SELECT srcid, destid, doj, metric, stat, 10::INT AS step,
    (CASE WHEN (lag(filled, 10) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) = 0 THEN (CASE WHEN (filled) > 0 THEN 'inf'::DOUBLE WHEN (filled) < 0 THEN '-inf'::DOUBLE WHEN (filled) IS NULL THEN NULL ELSE 'nan'::DOUBLE END) ELSE (filled)::DOUBLE / (lag(filled, 10) OVER (PARTITION BY srcid, destid, metric, stat ORDER BY doj)) END) - 1 AS pct_change FROM f
"""
