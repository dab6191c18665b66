"""Backtests that use only what had been delivered by the day of the forecast."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookcurve.operators.snapshots import FORECAST_HORIZON_DAYS, current_snapshots, horizon
from bookcurve.sources.tables import JOURNEY_KEY, ROUTE_KEY

MICROS_PER_DAY = 86_400_000_000


def known_horizon_counters(tx: DataFrame, journeys: DataFrame, counters: Mapping[str, str]) -> DataFrame:
    """``journeys`` plus counters of the latest horizon snapshot delivered by ``forecast_day``.

    ``counters`` maps the name of each new column to the counter that it takes.
    Days end at midnight UTC, whatever the session's time zone.
    """
    day_end = (F.unix_date("forecast_day").cast("long") + 1) * MICROS_PER_DAY
    known = (tx.join(journeys.select(*JOURNEY_KEY, "forecast_day"), JOURNEY_KEY)
             .where(F.unix_micros("loaded_at") < day_end))
    latest = (horizon(current_snapshots(known)).groupBy(*JOURNEY_KEY)
              .agg(*[F.max_by(counter, "doi").alias(name) for name, counter in counters.items()]))
    return journeys.join(latest, JOURNEY_KEY, "left")


def pickup_backtest(tx: DataFrame, labels: DataFrame, days: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """Forecast each labelled journey as its known seats times the route's median pickup ratio.

    The ratio (final seats over the seats known at the horizon) is taken over the
    route's journeys that departed before the forecast day. A route has at most one
    journey a day, which bounds its window. Non-finite labels drop out; a journey
    without known seats or without past journeys has no prediction.
    """
    label, seats = F.col("final_seatcount"), F.col("horizon_seats")
    journeys = (labels.where(~F.isnan(label) & (F.abs(label) < float("inf"))).dropDuplicates(JOURNEY_KEY)
                .withColumn("forecast_day", F.date_sub("doj", days)))
    usable = (seats > 0) & ~F.isnan(seats) & (seats < float("inf"))
    past = (Window.partitionBy(*ROUTE_KEY).orderBy(F.unix_date("doj"))
            .rangeBetween(Window.unboundedPreceding, -days - 1))
    return (known_horizon_counters(tx, journeys, {"horizon_seats": "cumsum_seatcount"})
            .withColumn("_pickup", F.when(usable, label / seats))
            .withColumn("past_journeys", F.count("_pickup").over(past))
            .withColumn("ratio", F.percentile("_pickup", F.lit(0.5)).over(past))
            .select(*JOURNEY_KEY, "forecast_day", "horizon_seats", "past_journeys", "ratio",
                    (F.col("ratio") * seats).alias("prediction"), "final_seatcount"))
