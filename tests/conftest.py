"""Shared fixtures: one local Spark session, table folders and a DuckDB restatement check."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

TABLES = ["transactions", "train", "test", "holidays", "importance", "backtest_predictions", "forecasts",
          "services"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder
    if not SparkConf().get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", scratch)
    session = (builder.master("local[4]")
               .appName("bookcurve-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "..", "odd") if not os.path.isdir(os.path.join(data_root(), "odd")) \
        else os.path.join(data_root(), "odd")
    path = os.path.normpath(path)
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


class Rows:
    """Result rows as plain Python values, with column names."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duck(data_dir: str, sql: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


def _norm_value(v):
    if v is None:
        return None
    name = type(v).__name__
    if name in ("datetime", "Timestamp"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if name == "date":
        return v.isoformat()
    if name == "Decimal":
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, expected: Rows, key: list[str] | None = None):
    """Compare a Spark result with expected rows, order-free, floats with tolerance."""
    cols = spark_df.columns
    assert sorted(cols) == sorted(expected.columns), (cols, expected.columns)
    key = key or cols
    order = key + [c for c in cols if c not in key]
    gi = [cols.index(c) for c in order]
    ei = [expected.columns.index(c) for c in order]
    g = sorted((tuple(_norm_value(r[i]) for i in gi) for r in spark_df.collect()),
               key=lambda r: _sort_key(r[:len(key)]))
    e = sorted((tuple(_norm_value(r[i]) for i in ei) for r in expected.rows),
               key=lambda r: _sort_key(r[:len(key)]))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for rg, re_ in zip(g, e):
        for c, a, b in zip(order, rg, re_):
            assert _close(a, b), f"column {c}: {a!r} != {b!r} in row {rg[:len(key)]}"
