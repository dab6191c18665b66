"""bookcurve: demand forecasting from advance-booking curves, as Spark DataFrame jobs.

A journey is one bus route (source city, destination city) on one journey date.
The feed holds cumulative seat and search counters seen on snapshot dates before
departure. The package turns that feed into curve, calendar, holiday and
multi-grain features, selects features, backtests regression models on
time-based splits and blends their forecasts.

Layout:
    sources/    schemas, readers, the versioned table store and sinks
    functions/  column helpers (IEEE division, rounding, calendar parts) and
                order statistics (exact quantiles and average ranks at any grain)
    operators/  DataFrame -> DataFrame building blocks
    models/     MLlib boosted trees and nearest-neighbour regression
    plans/      whole jobs taking (spark, data_dir), one per published query
    streaming/  Structured Streaming jobs over the snapshot feed
"""

__all__ = ["session"]
