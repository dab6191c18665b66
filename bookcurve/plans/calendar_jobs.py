"""Jobs over journey dates, holidays, routes and the journey spine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.functions.columns import cyclic_cos, cyclic_sin, date_part_columns
from bookcurve.operators import journey_calendar as calendar, dimensions
from bookcurve.operators.snapshots import current_snapshots
from bookcurve.plans._sql import CURRENT_SNAPSHOTS_CTE
from bookcurve.sources import tables
from bookcurve.sources.tables import JOURNEY_KEY, ROUTE_KEY


def _dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.journey_dates(tables.train(spark, data_dir), tables.test(spark, data_dir))


def _holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.holiday_dates(tables.holidays(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday (Monday 1), month, day, quarter, ISO week, day of year and calendar year per journey date."""
    return calendar.date_parts(_dates(spark, data_dir))


_DATES_CTE = "dates AS (SELECT doj FROM train UNION SELECT doj FROM test)"

DATE_PARTS_SQL = f"""
WITH {_DATES_CTE}
SELECT doj, isodow(doj)::INT AS weekday, month(doj)::INT AS month, day(doj)::INT AS day,
  quarter(doj)::INT AS quarter, weekofyear(doj)::INT AS week, dayofyear(doj)::INT AS day_of_year,
  year(doj)::INT AS year
FROM dates
"""


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of day, month, weekday and ISO week per journey date."""
    enc = calendar.cyclical_encoding(calendar.date_parts(_dates(spark, data_dir)))
    return enc.select("doj", "day_sin", "day_cos", "month_sin", "month_cos",
                      "weekday_sin", "weekday_cos", "week_sin", "week_cos")


def _cyc_sql(part: str, period: int) -> str:
    return (f"sin(2 * 3.14159 * {part} / {period}.0) AS {{n}}_sin, "
            f"cos(2 * 3.14159 * {part} / {period}.0) AS {{n}}_cos")


CYCLICAL_ENCODING_SQL = f"""
WITH {_DATES_CTE}
SELECT doj,
  {_cyc_sql('day(doj)', 31).format(n='day')},
  {_cyc_sql('month(doj)', 12).format(n='month')},
  {_cyc_sql('isodow(doj)', 7).format(n='weekday')},
  {_cyc_sql('weekofyear(doj)', 52).format(n='week')}
FROM dates
"""


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag, days to the next/previous holiday and holidays within three days, per journey date."""
    return calendar.holiday_features(_dates(spark, data_dir), _holiday_dates(spark, data_dir))


HOLIDAY_FEATURES_SQL = f"""
WITH {_DATES_CTE},
hd AS (SELECT DISTINCT holiday_date FROM holidays),
nx AS (
  SELECT d.doj, min(datediff('day', d.doj, hd.holiday_date)) AS k
  FROM dates d JOIN hd ON hd.holiday_date > d.doj AND hd.holiday_date <= d.doj + INTERVAL 365 DAY GROUP BY d.doj
),
pv AS (
  SELECT d.doj, min(datediff('day', hd.holiday_date, d.doj)) AS k
  FROM dates d JOIN hd ON hd.holiday_date < d.doj AND hd.holiday_date >= d.doj - INTERVAL 365 DAY GROUP BY d.doj
),
n3 AS (
  SELECT d.doj, count(*) AS c FROM dates d JOIN hd
  ON hd.holiday_date > d.doj AND hd.holiday_date <= d.doj + INTERVAL 3 DAY GROUP BY d.doj
),
p3 AS (
  SELECT d.doj, count(*) AS c FROM dates d JOIN hd
  ON hd.holiday_date < d.doj AND hd.holiday_date >= d.doj - INTERVAL 3 DAY GROUP BY d.doj
)
SELECT dates.doj,
  (CASE WHEN dates.doj IN (SELECT holiday_date FROM hd) THEN 1 ELSE 0 END)::INT AS is_holiday,
  coalesce(nx.k, 365)::BIGINT AS days_to_next_holiday, coalesce(pv.k, 365)::BIGINT AS days_to_prev_holiday,
  coalesce(n3.c, 0)::BIGINT AS holidays_next_3_days, coalesce(p3.c, 0)::BIGINT AS holidays_prev_3_days
FROM dates LEFT JOIN nx USING (doj) LEFT JOIN pv USING (doj) LEFT JOIN n3 USING (doj) LEFT JOIN p3 USING (doj)
"""


def calendar_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday and calendar-part products and seasonal interactions per journey date."""
    cal = calendar.calendar_table(_dates(spark, data_dir), _holiday_dates(spark, data_dir))
    return cal.select("doj", "holiday_weekday_interaction", "holiday_month_interaction",
                      "holiday_quarter_interaction", "upcoming_holiday_weekday",
                      "month_weekday_interaction", "quarter_week_interaction",
                      "month_weekday_seasonal_interaction", "month_weekday_seasonal_interaction_cos",
                      "week_day_seasonal_interaction")


CALENDAR_INTERACTIONS_SQL = f"""
WITH {_DATES_CTE},
hd AS (SELECT DISTINCT holiday_date FROM holidays),
n3 AS (SELECT d.doj, count(*) AS c FROM dates d JOIN hd
       ON hd.holiday_date > d.doj AND hd.holiday_date <= d.doj + INTERVAL 3 DAY GROUP BY d.doj),
p AS (
  SELECT doj, (CASE WHEN doj IN (SELECT holiday_date FROM hd) THEN 1 ELSE 0 END)::BIGINT AS hol,
    coalesce(n3.c, 0)::BIGINT AS next3, isodow(doj)::BIGINT AS wd, month(doj)::BIGINT AS mo,
    quarter(doj)::BIGINT AS qu, weekofyear(doj)::BIGINT AS wk, day(doj)::BIGINT AS dy
  FROM dates LEFT JOIN n3 USING (doj)
)
SELECT doj, hol * wd AS holiday_weekday_interaction, hol * mo AS holiday_month_interaction,
  hol * qu AS holiday_quarter_interaction, next3 * wd AS upcoming_holiday_weekday,
  mo * wd AS month_weekday_interaction, qu * wk AS quarter_week_interaction,
  sin(2 * 3.14159 * mo / 12.0) * sin(2 * 3.14159 * wd / 7.0) AS month_weekday_seasonal_interaction,
  cos(2 * 3.14159 * mo / 12.0) * cos(2 * 3.14159 * wd / 7.0) AS month_weekday_seasonal_interaction_cos,
  sin(2 * 3.14159 * wk / 52.0) * sin(2 * 3.14159 * dy / 31.0) AS week_day_seasonal_interaction
FROM p
"""


def route_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the route's first and until its last labelled or to-forecast journey."""
    spine = calendar.journeys(tables.train(spark, data_dir), tables.test(spark, data_dir))
    return calendar.route_timeline(spine).select(
        *JOURNEY_KEY, "days_since_route_start", "days_until_route_end", "route_timeline_position")


_SPINE_CTE = "spine AS (SELECT srcid, destid, doj FROM train UNION SELECT srcid, destid, doj FROM test)"

ROUTE_TIMELINE_SQL = f"""
WITH {_SPINE_CTE},
t AS (
  SELECT *, datediff('day', min(doj) OVER (PARTITION BY srcid, destid), doj)::INT AS since,
            datediff('day', doj, max(doj) OVER (PARTITION BY srcid, destid))::INT AS until
  FROM spine
)
SELECT srcid, destid, doj, since AS days_since_route_start, until AS days_until_route_end,
  since / (since + until + 1.0) AS route_timeline_position
FROM t
"""


def polynomial_time_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact integer powers of calendar parts, square roots of timeline distances, progress ratios."""
    spine = calendar.journeys(tables.train(spark, data_dir), tables.test(spark, data_dir))
    parts = date_part_columns(F.col("doj"))
    long = lambda name: parts[name].cast("long")
    out = calendar.route_timeline(spine)
    return out.select(
        *JOURNEY_KEY,
        (long("day_of_year") * long("day_of_year")).alias("day_of_year_squared"),
        (long("day_of_year") * long("day_of_year") * long("day_of_year")).alias("day_of_year_cubed"),
        (long("week") * long("week")).alias("week_squared"),
        (long("month") * long("month")).alias("month_squared"),
        "days_since_route_start_sqrt", "days_until_route_end_sqrt",
        (parts["day_of_year"] / F.lit(365.0)).alias("year_progress"),
        (parts["week"] / F.lit(52.0)).alias("week_progress"))


POLYNOMIAL_TIME_PROGRESS_SQL = f"""
WITH {_SPINE_CTE},
t AS (
  SELECT *, datediff('day', min(doj) OVER (PARTITION BY srcid, destid), doj) AS since,
            datediff('day', doj, max(doj) OVER (PARTITION BY srcid, destid)) AS until
  FROM spine
)
SELECT srcid, destid, doj,
  (dayofyear(doj)::BIGINT * dayofyear(doj)) AS day_of_year_squared,
  (dayofyear(doj)::BIGINT * dayofyear(doj) * dayofyear(doj)) AS day_of_year_cubed,
  (weekofyear(doj)::BIGINT * weekofyear(doj)) AS week_squared,
  (month(doj)::BIGINT * month(doj)) AS month_squared,
  sqrt(since) AS days_since_route_start_sqrt, sqrt(until) AS days_until_route_end_sqrt,
  dayofyear(doj) / 365.0 AS year_progress, weekofyear(doj) / 52.0 AS week_progress
FROM t
"""


def _route_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.route_dimension(current_snapshots(tables.transactions(spark, data_dir)))


def route_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct route attribute sets with region and tier codes; fails on an unseen destination value."""
    return _route_dim(spark, data_dir)


_CODES_CTE = """
rc AS (SELECT srcid_region AS v, (row_number() OVER (ORDER BY srcid_region) - 1)::INT AS code
       FROM (SELECT DISTINCT srcid_region FROM cur)),
tc AS (SELECT srcid_tier AS v, (row_number() OVER (ORDER BY srcid_tier) - 1)::INT AS code
       FROM (SELECT DISTINCT srcid_tier FROM cur)),
dim AS (
  SELECT DISTINCT c.srcid, c.destid, r1.code AS srcid_region_encoded, r2.code AS destid_region_encoded,
    t1.code AS srcid_tier_encoded, t2.code AS destid_tier_encoded
  FROM cur c JOIN rc r1 ON c.srcid_region = r1.v JOIN rc r2 ON c.destid_region = r2.v
  JOIN tc t1 ON c.srcid_tier = t1.v JOIN tc t2 ON c.destid_tier = t2.v
)
"""

ROUTE_DIMENSION_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}, {_CODES_CTE}
SELECT * FROM dim
"""


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and tier code maps fitted on source values, with destination usage counts."""
    return dimensions.category_codes(current_snapshots(tables.transactions(spark, data_dir)))


CATEGORY_CODES_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}, {_CODES_CTE}
SELECT 'region' AS attribute, v AS value, code,
  (SELECT count(*) FROM cur WHERE destid_region = v) AS as_destination FROM rc
UNION ALL
SELECT 'tier', v, code, (SELECT count(*) FROM cur WHERE destid_tier = v) FROM tc
"""


def regional_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route region and tier codes crossed with the seasonal encodings of the journey date."""
    spine = calendar.journeys(tables.train(spark, data_dir), tables.test(spark, data_dir))
    # a route can change its destination tier, which is not among these codes
    codes = _route_dim(spark, data_dir).select(
        *ROUTE_KEY, "srcid_region_encoded", "srcid_tier_encoded", "destid_region_encoded").distinct()
    joined = spine.join(codes, on=ROUTE_KEY, how="inner")
    month = F.month("doj")
    weekday = F.weekday("doj") + 1
    return joined.select(
        *JOURNEY_KEY, "srcid_region_encoded", "srcid_tier_encoded", "destid_region_encoded",
        (F.col("srcid_region_encoded") * cyclic_sin(month, 12)).alias("src_region_month_seasonal"),
        (F.col("destid_region_encoded") * cyclic_cos(month, 12)).alias("dest_region_month_seasonal"),
        (F.col("srcid_tier_encoded") * cyclic_sin(weekday, 7)).alias("src_tier_weekday_seasonal"))


REGIONAL_SEASONALITY_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}, {_CODES_CTE}, {_SPINE_CTE}
SELECT DISTINCT s.srcid, s.destid, s.doj, srcid_region_encoded, srcid_tier_encoded, destid_region_encoded,
  srcid_region_encoded * sin(2 * 3.14159 * month(s.doj) / 12.0) AS src_region_month_seasonal,
  destid_region_encoded * cos(2 * 3.14159 * month(s.doj) / 12.0) AS dest_region_month_seasonal,
  srcid_tier_encoded * sin(2 * 3.14159 * isodow(s.doj) / 7.0) AS src_tier_weekday_seasonal
FROM spine s JOIN dim USING (srcid, destid)
"""


def journey_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and to-forecast journeys with route text, flag, forecast key and route codes."""
    return dimensions.journey_spine(tables.train(spark, data_dir), tables.test(spark, data_dir),
                                    _route_dim(spark, data_dir))


JOURNEY_SPINE_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}, {_CODES_CTE},
sp AS (
  SELECT doj, srcid, destid, final_seatcount, 0 AS is_test, NULL::VARCHAR AS route_key FROM (SELECT DISTINCT * FROM train)
  UNION ALL SELECT doj, srcid, destid, NULL, 1, route_key FROM test
)
SELECT doj, srcid, destid, concat(srcid::VARCHAR, '_', destid::VARCHAR) AS route, final_seatcount,
  is_test::INT AS is_test, route_key,
  srcid_region_encoded, destid_region_encoded, srcid_tier_encoded, destid_tier_encoded
FROM sp LEFT JOIN dim USING (srcid, destid)
"""
