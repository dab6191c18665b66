"""Jobs over labelled journeys: splits, samples, label profiles and simple baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookcurve.functions.columns import ieee_div, is_finite, iso_weekday, round_clip
from bookcurve.operators import journey_calendar as calendar, evaluation, splits
from bookcurve.operators.snapshots import current_snapshots, horizon
from bookcurve.plans._sql import CURRENT_SNAPSHOTS_CTE, LABELS_CTE, ieee
from bookcurve.sources import tables
from bookcurve.sources.tables import JOURNEY_KEY, ROUTE_KEY

SAMPLE_SEED = 42


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.labels(tables.train(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled journey tagged train, validation or holdout by date relative to the latest."""
    return splits.with_split(_labels(spark, data_dir)).select(
        "doj", "srcid", "destid", "final_seatcount", "split")


TEMPORAL_SPLIT_SQL = f"""
WITH {LABELS_CTE}, m AS (SELECT max(doj) AS m FROM labels)
SELECT doj, srcid, destid, final_seatcount,
  CASE WHEN doj < m - INTERVAL 120 DAY THEN 'train' WHEN doj < m - INTERVAL 60 DAY THEN 'validation'
       ELSE 'holdout' END AS split
FROM labels, m
"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys and first and last journey date per split."""
    return splits.split_counts(splits.with_split(_labels(spark, data_dir)))


SPLIT_COUNTS_SQL = f"""
SELECT split, count(*) AS journeys, min(doj) AS first_doj, max(doj) AS last_doj
FROM ({TEMPORAL_SPLIT_SQL}) GROUP BY split
"""


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of 10,000 training-split journeys without replacement, for quick runs."""
    population = splits.with_split(_labels(spark, data_dir)).where(F.col("split") == "train")
    return splits.seeded_sample(population.drop("split"), splits.QUICK_SAMPLE_ROWS, SAMPLE_SEED,
                                JOURNEY_KEY).select("doj", "srcid", "destid", "final_seatcount")


def holiday_uplift_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: mean final seats on holiday journeys against other journeys, and the uplift."""
    lab = calendar.with_holiday_flag(_labels(spark, data_dir),
                                     calendar.holiday_dates(tables.holidays(spark, data_dir)))
    hol = F.col("is_holiday") == 1
    out = lab.groupBy(*ROUTE_KEY).agg(
        F.count_if(hol).alias("holiday_journeys"), F.count_if(~hol).alias("other_journeys"),
        F.avg(F.when(hol, F.col("final_seatcount"))).alias("holiday_mean"),
        F.avg(F.when(~hol, F.col("final_seatcount"))).alias("other_mean"))
    return out.withColumn("uplift", ieee_div(F.col("holiday_mean"), F.col("other_mean")) - F.lit(1.0))


HOLIDAY_UPLIFT_BY_ROUTE_SQL = f"""
WITH {LABELS_CTE}, hd AS (SELECT DISTINCT holiday_date FROM holidays),
l AS (SELECT *, doj IN (SELECT holiday_date FROM hd) AS hol FROM labels),
g AS (
  SELECT srcid, destid, count(*) FILTER (WHERE hol) AS holiday_journeys, count(*) FILTER (WHERE NOT hol) AS other_journeys,
    avg(final_seatcount) FILTER (WHERE hol) AS holiday_mean, avg(final_seatcount) FILTER (WHERE NOT hol) AS other_mean
  FROM l GROUP BY srcid, destid
)
SELECT *, {ieee('holiday_mean', 'other_mean')} - 1 AS uplift FROM g
"""


def weekday_route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and departure weekday: journeys, mean and sample std of final seats, and share."""
    lab = _labels(spark, data_dir).withColumn("weekday", iso_weekday(F.col("doj")))
    out = lab.groupBy(*ROUTE_KEY, "weekday").agg(
        F.count(F.lit(1)).alias("journeys"), F.avg("final_seatcount").alias("mean_seats"),
        F.stddev_samp("final_seatcount").alias("std_seats"))
    return out.withColumn("share", F.col("journeys") / F.sum("journeys").over(Window.partitionBy(*ROUTE_KEY)))


WEEKDAY_ROUTE_PROFILE_SQL = f"""
WITH {LABELS_CTE},
g AS (SELECT srcid, destid, isodow(doj)::INT AS weekday, count(*) AS journeys, avg(final_seatcount) AS mean_seats,
        stddev_samp(final_seatcount) AS std_seats FROM labels GROUP BY ALL)
SELECT *, journeys / sum(journeys) OVER (PARTITION BY srcid, destid) AS share FROM g
"""


def booking_curve_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and days before departure: mean share of final seats already booked."""
    lab = (tables.train(spark, data_dir).where(F.col("final_seatcount") > 0)
           .select(*JOURNEY_KEY, "final_seatcount").distinct())
    snaps = current_snapshots(tables.transactions(spark, data_dir)).where(
        F.col("cumsum_seatcount").isNotNull())
    j = snaps.join(lab, JOURNEY_KEY, "inner")
    return j.groupBy(*ROUTE_KEY, "dbd").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.avg(F.col("cumsum_seatcount") / F.col("final_seatcount")).alias("mean_share"))


BOOKING_CURVE_PROFILE_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
lab AS (SELECT DISTINCT doj, srcid, destid, final_seatcount FROM train WHERE final_seatcount > 0)
SELECT srcid, destid, dbd, count(*) AS journeys, avg(cumsum_seatcount / final_seatcount) AS mean_share
FROM cur JOIN lab USING (srcid, destid, doj) WHERE cumsum_seatcount IS NOT NULL GROUP BY srcid, destid, dbd
"""


def journey_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: labelled journeys with missing, short or full curves, null labels, labels below the curve."""
    train = tables.train(spark, data_dir).select(*JOURNEY_KEY, "final_seatcount").distinct()
    per_journey = (current_snapshots(tables.transactions(spark, data_dir))
                   .groupBy(*JOURNEY_KEY)
                   .agg(F.count(F.lit(1)).alias("_snaps"),
                        F.count_if(F.col("dbd") >= 15).alias("_horizon"),
                        F.max("cumsum_seatcount").alias("_max_seats")))
    j = train.join(per_journey, JOURNEY_KEY, "left")
    return j.groupBy(*ROUTE_KEY).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("_snaps").isNull()).alias("no_curve"),
        F.count_if((F.col("_snaps") > 0) & (F.col("_horizon") == 0)).alias("short_curve"),
        F.count_if(F.col("final_seatcount").isNull()).alias("null_label"),
        F.count_if(F.col("final_seatcount") < F.col("_max_seats")).alias("label_below_curve"))


JOURNEY_DATA_QUALITY_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
t AS (SELECT DISTINCT srcid, destid, doj, final_seatcount FROM train),
p AS (SELECT srcid, destid, doj, count(*) AS n, count(*) FILTER (WHERE dbd >= 15) AS nh, max(cumsum_seatcount) AS mx
      FROM cur GROUP BY ALL)
SELECT srcid, destid, count(*) AS journeys, count(*) FILTER (WHERE n IS NULL) AS no_curve,
  count(*) FILTER (WHERE n > 0 AND nh = 0) AS short_curve,
  count(*) FILTER (WHERE final_seatcount IS NULL) AS null_label,
  count(*) FILTER (WHERE final_seatcount < mx) AS label_below_curve
FROM t LEFT JOIN p USING (srcid, destid, doj) GROUP BY srcid, destid
"""


def horizon_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per journey: counters of its latest current snapshot at least 15 days out (nulls kept)."""
    h = horizon(current_snapshots(tables.transactions(spark, data_dir)))
    last = F.max_by(F.struct(F.col("cumsum_seatcount").alias("s"), F.col("cumsum_searchcount").alias("q")),
                    F.col("doi"))
    return (h.groupBy(*JOURNEY_KEY).agg(last.alias("_last"))
            .select(*JOURNEY_KEY, F.col("_last.s").alias("last_seats"),
                    F.col("_last.q").alias("last_searches")))


def pickup_forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast = seats at the 15-day horizon x the route's median pickup ratio (final / horizon)."""
    hl = horizon_last(spark, data_dir)
    ratios = (_labels(spark, data_dir).join(hl, JOURNEY_KEY, "inner")
              .where(F.col("last_seats") > 0)
              .groupBy(*ROUTE_KEY)
              .agg(F.median(F.col("final_seatcount") / F.col("last_seats")).alias("ratio")))
    test = tables.test(spark, data_dir)
    j = (test.join(hl, JOURNEY_KEY, "left").join(ratios, ROUTE_KEY, "left"))
    return j.select("route_key", F.col("last_seats").alias("horizon_seats"), "ratio",
                    round_clip(F.col("ratio") * F.col("last_seats")).alias("final_seatcount"))


_HORIZON_LAST_CTE = """
hl AS (SELECT srcid, destid, doj, last(cumsum_seatcount ORDER BY doi) AS last_seats,
         last(cumsum_searchcount ORDER BY doi) AS last_searches FROM h GROUP BY ALL)
"""

PICKUP_FORECAST_BASELINE_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}, {LABELS_CTE}, {_HORIZON_LAST_CTE},
r AS (SELECT srcid, destid, median(final_seatcount / last_seats) AS ratio
      FROM labels JOIN hl USING (srcid, destid, doj) WHERE last_seats > 0 GROUP BY ALL)
SELECT route_key, last_seats AS horizon_seats, ratio,
  CASE WHEN ratio * last_seats IS NOT NULL THEN greatest(round_even(ratio * last_seats, 0), 0)::BIGINT END AS final_seatcount
FROM test LEFT JOIN hl USING (srcid, destid, doj) LEFT JOIN r USING (srcid, destid)
"""


def zscore_table(spine: DataFrame, cols: list[str], eps: float = 1e-8) -> DataFrame:
    """``(x - mean) / (std + eps)`` with statistics over finite values; null x gives 0.

    The statistics are one aggregate row, joined to every journey.
    """
    stats = spine.agg(*[F.avg(F.when(is_finite(F.col(c)), F.col(c))).alias(f"_m_{c}") for c in cols],
                      *[F.stddev_samp(F.when(is_finite(F.col(c)), F.col(c))).alias(f"_s_{c}") for c in cols])
    out = spine.crossJoin(F.broadcast(stats))
    for c in cols:
        z = (F.col(c) - F.col(f"_m_{c}")) / (F.col(f"_s_{c}") + F.lit(eps))
        out = out.withColumn(f"{c}_z", F.coalesce(z, F.lit(0.0)))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def zscore_curve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of each journey's counters at the 15-day horizon, over train and test journeys."""
    spine = calendar.journeys(tables.train(spark, data_dir), tables.test(spark, data_dir))
    feats = spine.join(horizon_last(spark, data_dir), JOURNEY_KEY, "left")
    return zscore_table(feats, ["last_seats", "last_searches"]).select(
        *JOURNEY_KEY, "last_seats_z", "last_searches_z")


ZSCORE_CURVE_FEATURES_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}, {_HORIZON_LAST_CTE},
spine AS (SELECT srcid, destid, doj FROM train UNION SELECT srcid, destid, doj FROM test),
f AS (SELECT * FROM spine LEFT JOIN hl USING (srcid, destid, doj)),
s AS (SELECT avg(last_seats) AS ms, stddev_samp(last_seats) AS ss, avg(last_searches) AS mq,
        stddev_samp(last_searches) AS sq FROM f)
SELECT srcid, destid, doj, coalesce((last_seats - ms) / (ss + 1e-8), 0) AS last_seats_z,
  coalesce((last_searches - mq) / (sq + 1e-8), 0) AS last_searches_z
FROM f, s
"""
