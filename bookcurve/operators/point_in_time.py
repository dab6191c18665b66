"""Features that hold only what was known on a journey's forecast day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookcurve.functions.columns import is_finite
from bookcurve.operators.backtests import MICROS_PER_DAY, known_horizon_counters
from bookcurve.operators.snapshots import FORECAST_HORIZON_DAYS
from bookcurve.sources.tables import JOURNEY_KEY, ROUTE_KEY

TIERS = ["srcid_tier", "destid_tier"]


def known_route_tiers(tx: DataFrame, journeys: DataFrame) -> DataFrame:
    """``journeys`` plus the city tiers in the route's newest snapshot delivered by ``forecast_day``.

    Snapshots are reduced to the newest one per route and day of delivery before they meet the journeys, so a
    route brings at most one row a day to the running maximum, however many snapshots it has.
    """
    day = F.floor(F.unix_micros("loaded_at") / MICROS_PER_DAY)
    newest = (tx.groupBy(*ROUTE_KEY, day.alias("_day"))
              .agg(F.max(F.struct("doi", "loaded_at", "doj", *TIERS)).alias("_newest")))
    asked = journeys.withColumn("_day", F.unix_date("forecast_day").cast("long"))
    known = Window.partitionBy(*ROUTE_KEY).orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (asked.unionByName(newest, allowMissingColumns=True)
            .withColumn("_newest", F.max("_newest").over(known))
            .where(F.col("forecast_day").isNotNull())
            .select(*journeys.columns, *[F.col("_newest")[c].alias(c) for c in TIERS]))


def with_past_labels(journeys: DataFrame, days: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """``journeys`` plus count, mean, weekday mean and latest of the route's labels departed before the forecast day.

    Only finite labels count. A route has at most one journey a day, which bounds its window.
    """
    label = F.when(is_finite(F.col("label")), F.col("label"))
    route = Window.partitionBy(*ROUTE_KEY).orderBy(F.unix_date("doj")).rangeBetween(Window.unboundedPreceding, -days - 1)
    same_weekday = (Window.partitionBy(*ROUTE_KEY, F.weekday("doj")).orderBy(F.unix_date("doj"))
                    .rangeBetween(Window.unboundedPreceding, -days - 1))
    return (journeys.withColumn("past_journeys", F.count(label).over(route))
            .withColumn("past_mean", F.avg(label).over(route))
            .withColumn("weekday_mean", F.avg(label).over(same_weekday))
            .withColumn("past_last", F.last(label, ignorenulls=True).over(route)))


def known_features(tx: DataFrame, train: DataFrame, test: DataFrame, days: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """One row per journey of ``train`` and ``test``: features known ``days`` days before departure, and the label.

    Rows delivered later and labels of later departures never change a feature. What does not exist is null.
    """
    journeys = (train.select(*JOURNEY_KEY, F.col("final_seatcount").alias("label"))
                .unionByName(test.select(*JOURNEY_KEY), allowMissingColumns=True)
                .groupBy(*JOURNEY_KEY).agg(F.max("label").alias("label"))
                .withColumn("forecast_day", F.date_sub("doj", days)))
    counters = {"seats": "cumsum_seatcount", "searches": "cumsum_searchcount"}
    known = known_route_tiers(tx, known_horizon_counters(tx, with_past_labels(journeys, days), counters))
    return known.select(*JOURNEY_KEY, "forecast_day", *counters, *TIERS, "past_journeys", "past_mean", "weekday_mean",
                        "past_last", "label")
