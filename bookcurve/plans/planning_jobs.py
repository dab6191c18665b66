"""Reports for planners and the point-in-time feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.operators import forecasts as fc
from bookcurve.operators import planning, point_in_time
from bookcurve.plans._sql import CURRENT_SNAPSHOTS_CTE
from bookcurve.sources import tables

_RUN_SQL = """
SELECT route_key, min(final_seatcount) AS v FROM forecasts WHERE run_name = '{}' GROUP BY route_key
HAVING count(DISTINCT final_seatcount) = 1 AND count(*) = count(final_seatcount)
"""


def load_factor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected load factor and missing seats of every journey to forecast, from the blended forecast."""
    expected = fc.blend(fc.shared_keys(tables.forecasts(spark, data_dir))).withColumnRenamed("final_seatcount", "expected_seats")
    return planning.load_factors(tables.test(spark, data_dir), expected, tables.services(spark, data_dir),
                                 tables.train(spark, data_dir))


LOAD_FACTOR_FORECAST_SQL = f"""
WITH offered AS (SELECT srcid, destid, doj, sum(seats)::BIGINT AS offered_seats
                 FROM (SELECT DISTINCT * FROM services) GROUP BY ALL),
e AS (SELECT a.route_key, greatest(round_even(0.75 * a.v + 0.25 * b.v, 0), 0)::BIGINT AS expected_seats
      FROM ({_RUN_SQL.format(fc.FIRST_RUN)}) a JOIN ({_RUN_SQL.format(fc.SECOND_RUN)}) b USING (route_key)),
past AS (SELECT srcid, destid, sum(final_seatcount) / nullif(sum(offered_seats), 0) AS past_load_factor
         FROM (SELECT DISTINCT * FROM train WHERE isfinite(final_seatcount)) JOIN offered USING (srcid, destid, doj)
         WHERE offered_seats IS NOT NULL GROUP BY ALL)
SELECT route_key, expected_seats, offered_seats, expected_seats::DOUBLE / nullif(offered_seats, 0) AS load_factor,
  CASE WHEN expected_seats > offered_seats THEN expected_seats - offered_seats
       WHEN expected_seats <= offered_seats THEN 0 END AS shortfall, past_load_factor
FROM test LEFT JOIN e USING (route_key) LEFT JOIN offered USING (srcid, destid, doj) LEFT JOIN past USING (srcid, destid)
"""


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80% range around every submitted forecast, from the route's errors in the holdout."""
    forecast = (fc.run_keys(tables.forecasts(spark, data_dir), fc.FIRST_RUN).where("usable")
                .select("route_key", F.col("value").alias("forecast")))
    factors = planning.error_factors(tables.backtest_predictions(spark, data_dir), tables.train(spark, data_dir))
    return planning.forecast_ranges(tables.test(spark, data_dir), forecast, factors)


FORECAST_INTERVALS_SQL = f"""
WITH p AS (
  SELECT srcid, destid, doj, avg(prediction) AS prediction FROM backtest_predictions
  WHERE split = 'holdout' AND model <> 'context' AND isfinite(prediction)
  GROUP BY ALL HAVING count(DISTINCT (model, tier)) = 12
),
r AS (
  SELECT srcid, destid, final_seatcount / prediction AS ratio,
    row_number() OVER (PARTITION BY srcid, destid ORDER BY final_seatcount / prediction) AS place,
    count(*) OVER (PARTITION BY srcid, destid) AS n
  FROM p JOIN (SELECT DISTINCT * FROM train WHERE isfinite(final_seatcount)) USING (srcid, destid, doj)
  WHERE prediction > 0
),
f AS (
  SELECT srcid, destid, count(*) AS n, max(ratio) FILTER (n >= 9 AND place = (n + 1) // 10) AS low,
    max(ratio) FILTER (n >= 9 AND place = (9 * (n + 1) + 9) // 10) AS high
  FROM r GROUP BY ALL
)
SELECT route_key, v AS forecast, coalesce(n, 0) AS holdout_journeys, v * low AS lower, v * high AS upper
FROM test LEFT JOIN ({_RUN_SQL.format(fc.FIRST_RUN)}) USING (route_key) LEFT JOIN f USING (srcid, destid)
"""


def booking_pace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the bookings of every journey to forecast compare with its route's past journeys at the same lead time."""
    return planning.booking_pace(tables.transactions(spark, data_dir), tables.test(spark, data_dir))


BOOKING_PACE_REPORT_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
s AS (SELECT srcid, destid, doj, doi, (doj - doi)::INT AS lead, cumsum_seatcount AS seats
      FROM cur WHERE isfinite(cumsum_seatcount)),
now AS (SELECT route_key, t.srcid, t.destid, max(s.doi) AS doi, arg_max(lead, s.doi) AS lead, arg_max(seats, s.doi) AS seats
        FROM test t LEFT JOIN s USING (srcid, destid, doj) GROUP BY ALL),
met AS (SELECT route_key, s.doj, any_value(now.seats) AS seats, arg_min(s.seats, s.lead) AS past
         FROM now JOIN s ON now.srcid = s.srcid AND now.destid = s.destid AND s.doj < now.doi AND s.lead >= now.lead
         GROUP BY ALL),
c AS (SELECT route_key, count(*) AS past_journeys, median(past) AS typical_seats,
        avg(CASE WHEN past < seats THEN 1 WHEN past = seats THEN 0.5 ELSE 0 END) AS pace FROM met GROUP BY ALL)
SELECT route_key, doi, lead, seats, coalesce(past_journeys, 0) AS past_journeys, typical_seats, pace
FROM now LEFT JOIN c USING (route_key)
"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring table with only what was known 15 days before each departure."""
    return point_in_time.known_features(tables.transactions(spark, data_dir), tables.train(spark, data_dir),
                                        tables.test(spark, data_dir))


POINT_IN_TIME_FEATURES_SQL = """
WITH j AS (
  SELECT srcid, destid, doj, doj - 15 AS forecast_day, max(label) AS label
  FROM (SELECT srcid, destid, doj, final_seatcount AS label FROM train
        UNION ALL SELECT srcid, destid, doj, NULL FROM test) GROUP BY ALL
),
own AS (
  SELECT srcid, destid, doj, arg_max(struct_pack(a := cumsum_seatcount, b := cumsum_searchcount),
                                     struct_pack(a := doi, b := loaded_at)) AS c
  FROM transactions JOIN j USING (srcid, destid, doj)
  WHERE dbd >= 15 AND loaded_at < (forecast_day + 1)::TIMESTAMP GROUP BY ALL
),
tiers AS (
  SELECT j.srcid, j.destid, j.doj, arg_max(struct_pack(a := srcid_tier, b := destid_tier),
                                           struct_pack(a := doi, b := loaded_at, c := t.doj)) AS t
  FROM j JOIN transactions t ON j.srcid = t.srcid AND j.destid = t.destid AND loaded_at < (forecast_day + 1)::TIMESTAMP
  GROUP BY ALL
),
past AS (
  SELECT j.srcid, j.destid, j.doj, count(*) AS n, avg(p.label) AS m,
    avg(p.label) FILTER (dayofweek(p.doj) = dayofweek(j.doj)) AS w, arg_max(p.label, p.doj) AS l
  FROM j JOIN j p ON j.srcid = p.srcid AND j.destid = p.destid AND p.doj < j.forecast_day AND isfinite(p.label)
  GROUP BY ALL
)
SELECT srcid, destid, doj, forecast_day::DATE AS forecast_day, c.a AS seats, c.b AS searches, t.a AS srcid_tier,
  t.b AS destid_tier, coalesce(n, 0) AS past_journeys, m AS past_mean, w AS weekday_mean, l AS past_last, label
FROM j LEFT JOIN own USING (srcid, destid, doj) LEFT JOIN tiers USING (srcid, destid, doj)
LEFT JOIN past USING (srcid, destid, doj)
"""
