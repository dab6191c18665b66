"""Explicit schemas and readers for the input tables.

Every reader takes the folder that holds the tables and reads
``<folder>/<name>.parquet`` with a fixed schema, so that a drifting file
fails loudly instead of changing types downstream. CSV inputs (the format
the original feeds arrive in) are read with the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT_KEY = ["srcid", "destid", "doj", "doi"]
JOURNEY_KEY = ["srcid", "destid", "doj"]
ROUTE_KEY = ["srcid", "destid"]

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("doj", T.DateType()),
    T.StructField("doi", T.DateType()),
    T.StructField("srcid", T.LongType()),
    T.StructField("destid", T.LongType()),
    T.StructField("srcid_region", T.StringType()),
    T.StructField("destid_region", T.StringType()),
    T.StructField("srcid_tier", T.StringType()),
    T.StructField("destid_tier", T.StringType()),
    T.StructField("cumsum_seatcount", T.DoubleType()),
    T.StructField("cumsum_searchcount", T.DoubleType()),
    T.StructField("dbd", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TRAIN_SCHEMA = T.StructType([
    T.StructField("doj", T.DateType()),
    T.StructField("srcid", T.LongType()),
    T.StructField("destid", T.LongType()),
    T.StructField("final_seatcount", T.DoubleType()),
])

TEST_SCHEMA = T.StructType([
    T.StructField("route_key", T.StringType()),
    T.StructField("doj", T.DateType()),
    T.StructField("srcid", T.LongType()),
    T.StructField("destid", T.LongType()),
])

HOLIDAYS_SCHEMA = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

IMPORTANCE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

BACKTEST_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("doj", T.DateType()),
    T.StructField("srcid", T.LongType()),
    T.StructField("destid", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
])

FORECASTS_SCHEMA = T.StructType([
    T.StructField("route_key", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("final_seatcount", T.LongType()),
])

SERVICES_SCHEMA = T.StructType([
    T.StructField("service_id", T.LongType()),
    T.StructField("doj", T.DateType()),
    T.StructField("srcid", T.LongType()),
    T.StructField("destid", T.LongType()),
    T.StructField("seats", T.LongType()),
])

# The snapshot feed as delivered, before validation: dates are still text.
RAW_FEED_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("doj", T.StringType()),
    T.StructField("doi", T.StringType()),
    T.StructField("srcid", T.LongType()),
    T.StructField("destid", T.LongType()),
    T.StructField("srcid_region", T.StringType()),
    T.StructField("destid_region", T.StringType()),
    T.StructField("srcid_tier", T.StringType()),
    T.StructField("destid_tier", T.StringType()),
    T.StructField("cumsum_seatcount", T.DoubleType()),
    T.StructField("cumsum_searchcount", T.DoubleType()),
    T.StructField("dbd", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "train": TRAIN_SCHEMA,
    "test": TEST_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "importance": IMPORTANCE_SCHEMA,
    "backtest_predictions": BACKTEST_PREDICTIONS_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
    "services": SERVICES_SCHEMA,
    "raw_feed": RAW_FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# Stands for an unquoted empty field while a CSV file is parsed; a quoted one is an empty text.
CSV_NULL = "\ufdd0null\ufdd0"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of one input table (header row, ISO dates, quotes doubled inside quotes).

    A field that does not fit its type, such as a date that does not exist, and a
    header other than the table's columns make the read fail. Texts may span lines,
    so a file cannot be split: large exports should come as a folder of files.
    """
    return (spark.read.schema(SCHEMAS[name])
            .options(header=True, enforceSchema=False, multiLine=True, lineSep="\n", escape='"',
                     nullValue=CSV_NULL, emptyValue="", dateFormat="yyyy-MM-dd", mode="FAILFAST")
            .csv(path))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train")


def test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holidays")


def importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "importance")


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backtest_predictions")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts")


def services(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "services")
