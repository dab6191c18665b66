"""Calendar, holiday and route-timeline features of journey dates.

Calendar features depend only on the date, so they are computed once per
distinct journey date (a table bounded by the calendar, not by the data) and
joined back. Holiday distances and counts are found with an equi-join: each
holiday date is expanded to the dates within ``max_distance`` days of it,
which replaces a per-row search through a holiday library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookcurve.functions.columns import CYCLE_PERIODS, cyclic_cos, cyclic_sin, date_part_columns
from bookcurve.sources.tables import JOURNEY_KEY, ROUTE_KEY

MAX_HOLIDAY_DISTANCE = 365
NEAR_HOLIDAY_DAYS = 3


def journey_dates(*tables: DataFrame) -> DataFrame:
    """Distinct ``doj`` over the given journey tables."""
    out = tables[0].select("doj")
    for t in tables[1:]:
        out = out.unionByName(t.select("doj"))
    return out.distinct()


def journeys(*tables: DataFrame) -> DataFrame:
    """Distinct (srcid, destid, doj) over the given journey tables."""
    out = tables[0].select(*JOURNEY_KEY)
    for t in tables[1:]:
        out = out.unionByName(t.select(*JOURNEY_KEY))
    return out.distinct()


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates; a date with two names counts once."""
    return holidays.select("holiday_date").where(F.col("holiday_date").isNotNull()).distinct()


def holiday_features(dates: DataFrame, hdates: DataFrame,
                     max_distance: int = MAX_HOLIDAY_DISTANCE,
                     near_days: int = NEAR_HOLIDAY_DAYS) -> DataFrame:
    """Per date: holiday flag, days to the next/previous holiday, holidays in the next/previous days.

    Distances look strictly after or before the date, up to ``max_distance``
    days, and are ``max_distance`` when there is none. The counts cover dates
    1 to ``near_days`` days away; the date itself never counts.
    """
    k = F.col("k")
    near = hdates.select("holiday_date",
                         F.explode(F.sequence(F.lit(1), F.lit(max_distance))).alias("k"))
    ahead = (near.select(F.date_sub("holiday_date", k).alias("doj"), k)
             .groupBy("doj")
             .agg(F.min(k).cast("long").alias("days_to_next_holiday"),
                  F.count_if(k <= near_days).alias(f"holidays_next_{near_days}_days")))
    behind = (near.select(F.date_add("holiday_date", k).alias("doj"), k)
              .groupBy("doj")
              .agg(F.min(k).cast("long").alias("days_to_prev_holiday"),
                   F.count_if(k <= near_days).alias(f"holidays_prev_{near_days}_days")))
    flags = hdates.select(F.col("holiday_date").alias("doj"), F.lit(1).alias("_is_holiday"))
    return (dates.join(flags, "doj", "left")
            .join(ahead, "doj", "left")
            .join(behind, "doj", "left")
            .select("doj",
                    F.coalesce(F.col("_is_holiday"), F.lit(0)).cast("int").alias("is_holiday"),
                    F.coalesce(F.col("days_to_next_holiday"), F.lit(max_distance)).cast("long")
                    .alias("days_to_next_holiday"),
                    F.coalesce(F.col("days_to_prev_holiday"), F.lit(max_distance)).cast("long")
                    .alias("days_to_prev_holiday"),
                    F.coalesce(F.col(f"holidays_next_{near_days}_days"), F.lit(0)).cast("long")
                    .alias(f"holidays_next_{near_days}_days"),
                    F.coalesce(F.col(f"holidays_prev_{near_days}_days"), F.lit(0)).cast("long")
                    .alias(f"holidays_prev_{near_days}_days")))


def with_holiday_flag(df: DataFrame, hdates: DataFrame, date_col: str = "doj") -> DataFrame:
    flags = hdates.select(F.col("holiday_date").alias(date_col), F.lit(1).alias("_is_holiday"))
    return (df.join(flags, date_col, "left")
            .withColumn("is_holiday", F.coalesce(F.col("_is_holiday"), F.lit(0)).cast("int"))
            .drop("_is_holiday"))


def date_parts(dates: DataFrame) -> DataFrame:
    d = F.col("doj")
    return dates.select("doj", *[c.alias(n) for n, c in date_part_columns(d).items()])


def cyclical_encoding(parts: DataFrame) -> DataFrame:
    """Adds ``x_sin`` and ``x_cos`` for day, month, weekday and week."""
    out = parts
    for part, period in CYCLE_PERIODS.items():
        out = (out.withColumn(f"{part}_sin", cyclic_sin(F.col(part), period))
               .withColumn(f"{part}_cos", cyclic_cos(F.col(part), period)))
    return out


def calendar_interactions(cal: DataFrame) -> DataFrame:
    """Needs date parts, cyclical encodings, ``is_holiday`` and ``holidays_next_3_days``."""
    long = lambda c: F.col(c).cast("long")
    return (cal
            .withColumn("holiday_weekday_interaction", long("is_holiday") * long("weekday"))
            .withColumn("holiday_month_interaction", long("is_holiday") * long("month"))
            .withColumn("holiday_quarter_interaction", long("is_holiday") * long("quarter"))
            .withColumn("upcoming_holiday_weekday", long("holidays_next_3_days") * long("weekday"))
            .withColumn("month_weekday_interaction", long("month") * long("weekday"))
            .withColumn("quarter_week_interaction", long("quarter") * long("week"))
            .withColumn("month_weekday_seasonal_interaction", F.col("month_sin") * F.col("weekday_sin"))
            .withColumn("month_weekday_seasonal_interaction_cos", F.col("month_cos") * F.col("weekday_cos"))
            .withColumn("week_day_seasonal_interaction", F.col("week_sin") * F.col("day_sin")))


def calendar_table(dates: DataFrame, hdates: DataFrame) -> DataFrame:
    """Every date-only feature for each distinct journey date."""
    cal = cyclical_encoding(date_parts(dates)).join(holiday_features(dates, hdates), "doj")
    cal = calendar_interactions(cal)
    long = lambda c: F.col(c).cast("long")
    return (cal
            .withColumn("day_of_year_squared", long("day_of_year") * long("day_of_year"))
            .withColumn("day_of_year_cubed", long("day_of_year") * long("day_of_year") * long("day_of_year"))
            .withColumn("week_squared", long("week") * long("week"))
            .withColumn("month_squared", long("month") * long("month"))
            .withColumn("year_progress", F.col("day_of_year") / F.lit(365.0))
            .withColumn("week_progress", F.col("week") / F.lit(52.0)))


def route_timeline(spine: DataFrame) -> DataFrame:
    """Days since the route's first and until its last journey, and the position in between.

    ``spine`` holds journeys; a route's span covers labelled and to-forecast
    journeys alike. Routes have at most one journey per date, so the window
    over a route is bounded by the calendar.
    """
    route = Window.partitionBy(*ROUTE_KEY)
    since = F.datediff(F.col("doj"), F.min("doj").over(route))
    until = F.datediff(F.max("doj").over(route), F.col("doj"))
    return (spine
            .withColumn("days_since_route_start", since.cast("int"))
            .withColumn("days_until_route_end", until.cast("int"))
            .withColumn("route_timeline_position",
                        F.col("days_since_route_start")
                        / (F.col("days_since_route_start") + F.col("days_until_route_end") + F.lit(1.0)))
            .withColumn("days_since_route_start_sqrt", F.sqrt(F.col("days_since_route_start")))
            .withColumn("days_until_route_end_sqrt", F.sqrt(F.col("days_until_route_end"))))
