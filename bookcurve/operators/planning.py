"""Figures for planners: expected load, uncertainty of forecasts and booking pace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookcurve.functions.columns import is_finite
from bookcurve.operators.evaluation import labels, mean_ensemble
from bookcurve.operators.snapshots import current_snapshots
from bookcurve.sources.tables import JOURNEY_KEY, ROUTE_KEY

#: Share of a route's past errors that an interval leaves out on each side.
TAIL = 10


def finite_labels(train: DataFrame) -> DataFrame:
    return labels(train).where(is_finite(F.col("final_seatcount")))


def offered_seats(services: DataFrame) -> DataFrame:
    """Seats offered per journey over all its services; journeys without any known number are missing."""
    return (services.distinct().where(F.col("seats").isNotNull())
            .groupBy(*JOURNEY_KEY).agg(F.sum("seats").alias("offered_seats")))


def load_factors(journeys: DataFrame, expected: DataFrame, services: DataFrame, train: DataFrame) -> DataFrame:
    """Expected seats of ``journeys`` against the seats offered, and the route's load factor so far.

    ``expected`` holds ``route_key`` and ``expected_seats``. Load factors above 1 stay, as a seat can be sold
    more than once along the way.
    """
    offered = offered_seats(services)
    past = (finite_labels(train).join(offered, JOURNEY_KEY).groupBy(*ROUTE_KEY)
            .agg(F.try_divide(F.sum("final_seatcount"), F.sum("offered_seats")).alias("past_load_factor")))
    short = F.col("expected_seats") - F.col("offered_seats")
    return (journeys.join(expected, "route_key", "left").join(offered, JOURNEY_KEY, "left").join(past, ROUTE_KEY, "left")
            .select("route_key", "expected_seats", "offered_seats",
                    F.try_divide(F.col("expected_seats").cast("double"), F.col("offered_seats")).alias("load_factor"),
                    F.when(short.isNotNull(), F.greatest(short, F.lit(0))).alias("shortfall"), "past_load_factor"))


def error_factors(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Per route, how many holdout journeys it has and the factors ``low`` and ``high`` around its forecasts.

    The factors are the first and last tenth of final seats over the mean prediction of all tree models, by rank.
    Routes with fewer than nine journeys have none. A route's list is bounded by the days of the holdout.
    """
    usable = predictions.where((F.col("split") == "holdout") & is_finite(F.col("prediction")))
    ratios = (mean_ensemble(usable).where("prediction > 0").join(finite_labels(train), JOURNEY_KEY)
              .groupBy(*ROUTE_KEY)
              .agg(F.sort_array(F.collect_list(F.col("final_seatcount") / F.col("prediction"))).alias("ratios")))
    n = F.size("ratios")
    enough = n >= TAIL - 1
    low, high = F.floor((n + 1) / TAIL), F.ceil((TAIL - 1) * (n + 1) / TAIL)
    return ratios.select(*ROUTE_KEY, n.cast("long").alias("holdout_journeys"),
                         F.when(enough, F.get("ratios", low.cast("int") - 1)).alias("low"),
                         F.when(enough, F.get("ratios", high.cast("int") - 1)).alias("high"))


def forecast_ranges(journeys: DataFrame, forecast: DataFrame, factors: DataFrame) -> DataFrame:
    """The range around each journey's forecast that its route's past errors support."""
    return (journeys.join(forecast, "route_key", "left").join(factors, ROUTE_KEY, "left")
            .select("route_key", "forecast", F.coalesce("holdout_journeys", F.lit(0)).alias("holdout_journeys"),
                    (F.col("forecast") * F.col("low")).alias("lower"), (F.col("forecast") * F.col("high")).alias("upper")))


def booking_pace(tx: DataFrame, journeys: DataFrame) -> DataFrame:
    """Newest seats of ``journeys`` against those of the route's earlier journeys at the same lead time.

    Curves travel as one sorted list per journey, bounded by its days on sale, and only those of routes with a
    journey to compare. ``pace`` is the share of earlier journeys with fewer seats, equal ones counting half.
    """
    point = F.struct(F.date_diff("doj", "doi").alias("lead"), F.col("cumsum_seatcount").alias("seats"))
    wanted = tx.select(*JOURNEY_KEY, "doi", "cumsum_seatcount", "loaded_at").join(
        journeys.select(*ROUTE_KEY).distinct(), ROUTE_KEY, "left_semi")
    curves = (current_snapshots(wanted).where(is_finite(F.col("cumsum_seatcount")))
              .groupBy(*JOURNEY_KEY).agg(F.sort_array(F.collect_list(point)).alias("curve")))
    now = (journeys.join(curves, JOURNEY_KEY, "left")
           .select("route_key", *ROUTE_KEY, F.date_sub("doj", F.get("curve", F.lit(0))["lead"]).alias("doi"),
                   F.get("curve", F.lit(0))["lead"].alias("lead"), F.get("curve", F.lit(0))["seats"].alias("seats")))
    past = curves.select(*ROUTE_KEY, F.col("doj").alias("past_doj"), "curve")
    then = F.get(F.filter("curve", lambda p: p["lead"] >= F.col("lead")), F.lit(0))["seats"]
    compared = (now.join(past, ROUTE_KEY).where(F.col("past_doj") < F.col("doi"))
                .select("route_key", "seats", then.alias("then")).where(F.col("then").isNotNull())
                .groupBy("route_key")
                .agg(F.count("then").alias("past_journeys"), F.percentile("then", F.lit(0.5)).alias("typical_seats"),
                     F.avg(F.when(F.col("then") < F.col("seats"), 1.0).when(F.col("then") == F.col("seats"), 0.5)
                           .otherwise(0.0)).alias("pace")))
    return (now.join(compared, "route_key", "left")
            .select("route_key", "doi", "lead", "seats", F.coalesce("past_journeys", F.lit(0)).alias("past_journeys"),
                    "typical_seats", "pace"))
