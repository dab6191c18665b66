"""The three input feeds as CSV files, loaded with explicit types into one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.functions.columns import route_text
from bookcurve.sources.tables import read_csv_table

CSV_INPUTS = ["transactions", "train", "test"]
COLUMNS = ["file", "doj", "doi", "srcid", "destid", "route", "route_key", "srcid_region", "destid_region",
           "srcid_tier", "destid_tier", "cumsum_seatcount", "cumsum_searchcount", "dbd", "loaded_at",
           "final_seatcount"]


def load_csv_inputs(spark: SparkSession, csv_dir: str) -> DataFrame:
    """All rows of ``<csv_dir>/<name>.csv`` with the file's name and the route; columns a file lacks are null."""
    parts = [read_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name)
             .withColumns({"file": F.lit(name), "route": route_text("srcid", "destid")}) for name in CSV_INPUTS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*COLUMNS)
