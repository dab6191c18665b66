"""Nearest-neighbour regression without all-pairs joins.

Exact search in a few dimensions uses a grid: points are bucketed into cells
and a query is joined only with the cells around it. A query is settled once
its k nearest candidates all lie within the radius the searched ring of cells
guarantees; unsettled queries widen the ring in the next round. Points that
share exact coordinates are cut to the first k in tie order first, since no
query can need more of them, and queries that share them are searched once.
For thousands of dimensions see ``context_search``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookcurve.session import run_folder
from bookcurve.sources import table_store
from bookcurve.tasks import ship_by_value

ID = ["doj", "srcid", "destid"]
# Rows of (query, cell) that a task makes at a time.
CHUNK = 500_000
log = logging.getLogger(__name__)

ship_by_value(__name__)


class Grid:
    """Cells with about equally many points: strips across one axis, each cut at its own quantiles of another.

    With correlated axes, cuts that all strips share would leave most cells empty and a few of them crowded. Bin j
    of some edges holds the values in (edges[j - 1], edges[j]].
    """

    def __init__(self, across: np.ndarray, inside: list[np.ndarray]):
        self.across, self.inside = across, inside
        self.width = 1 + max(len(edges) for edges in inside)

    def cells(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        strip = np.searchsorted(self.across, x)
        out = strip * self.width
        for s in np.unique(strip):
            own = strip == s
            out[own] += np.searchsorted(self.inside[s], y[own])
        return out

    def around(self, x: np.ndarray, y: np.ndarray, ring: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries and the cells within ``ring`` bins of them, and per query the least distance to any other point."""
        strip = np.searchsorted(self.across, x)
        radius = self._gap(self.across, strip, x, ring)
        rows, cells = [], []
        for s in range(max(strip.min() - ring, 0), min(strip.max() + ring, len(self.across)) + 1):
            own = np.flatnonzero(np.abs(strip - s) <= ring)
            edges = self.inside[s]
            at = np.searchsorted(edges, y[own])
            radius[own] = np.minimum(radius[own], self._gap(edges, at, y[own], ring))
            first, last = np.maximum(at - ring, 0), np.minimum(at + ring, len(edges))
            n = last - first + 1
            rows.append(np.repeat(own, n))
            cells.append(s * self.width + np.arange(n.sum()) + np.repeat(first - n.cumsum() + n, n))
        return np.concatenate(rows), np.concatenate(cells), radius

    @staticmethod
    def _gap(edges: np.ndarray, at: np.ndarray, values: np.ndarray, ring: int) -> np.ndarray:
        """Distance to the nearest edge beyond the ring of bins; infinite where the ring reaches both ends."""
        ends = np.full(ring + 1, np.inf)
        padded = np.concatenate((-ends, edges, ends))
        return np.minimum(values - padded[at], padded[at + 2 * ring + 1] - values)


def fit_grid(points: DataFrame, axes: tuple[str, str], per_axis: int) -> Grid:
    """Cut the points into ``per_axis`` strips of ``per_axis`` cells at approximate quantiles."""
    probs = [j / per_axis for j in range(1, per_axis)]
    if not probs:
        return Grid(np.array([]), [np.array([])])
    across = np.unique(points.approxQuantile(axes[0], probs, 0.1 / per_axis))

    @F.pandas_udf("int")
    def strip(x: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(across, x))

    inside = [np.array([])] * (len(across) + 1)
    for row in (points.groupBy(strip(axes[0]).alias("strip"))
                .agg(F.percentile_approx(axes[1], probs, 10 * per_axis).alias("edges")).collect()):
        inside[row.strip] = np.unique(row.edges)
    return Grid(across, inside)


def exact_knn(points: DataFrame, queries: DataFrame, dims: Sequence[str], label: str, k: int,
              max_rounds: int = 64) -> DataFrame:
    """Exact k-nearest-neighbour mean label for each query, ties broken by (doj, srcid, destid).

    ``points`` and ``queries`` carry ``doj, srcid, destid`` and the ``dims``
    columns (finite doubles); ``points`` also carries ``label``. Returns
    ``doj, srcid, destid, prediction, neighbours`` for every query.

    The grid cuts the first and the last of the ``dims``, so that a cell holds
    about k points. A query is joined with the points in the cells within
    ``ring`` of its own; it is settled once its k-th candidate is strictly
    closer than the nearest point these cells could have missed, and unsettled
    queries retry with a doubled ring. Each round is written once.
    """
    spark, dims, scratch_dir = queries.sparkSession, list(dims), run_folder(queries.sparkSession, "neighbour_search")
    written = lambda df, name: spark.read.parquet(table_store.commit_version(df, f"{scratch_dir}/{name}"))
    queries = queries.select(*ID, *dims).distinct()
    tie = [F.col(f"p_{c}") for c in ID]
    per_spot = Window.partitionBy(*dims).orderBy(*[F.col(c) for c in ID])
    pts = written(points.select(*ID, *dims, label).withColumn("_spot", F.row_number().over(per_spot))
                  .where(F.col("_spot") <= k).drop("_spot"), "points")
    n = pts.count()
    if n == 0:
        return queries.select(*ID, F.lit(None).cast("double").alias("prediction"),
                              F.lit(0).alias("neighbours"))
    axes = dims[0], dims[-1]
    grid = fit_grid(pts, axes, int(math.ceil(math.sqrt(n / max(k, 1)))))
    shared = spark.sparkContext.broadcast((grid.across, grid.inside))
    want = min(k, n)

    @F.pandas_udf("long")
    def cell(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(Grid(*shared.value).cells(x.to_numpy(), y.to_numpy()))

    pts = pts.select(*[F.col(c).alias(f"p_{c}") for c in ID], *[F.col(d).alias(f"p_{d}") for d in dims],
                     F.col(label).alias("p_label"), cell(*axes).alias("_cell"))
    pending = written(queries.select(*dims).distinct(), "queries")
    settled: list[DataFrame] = []
    ring = 1
    for _ in range(max_rounds):
        def around(batches: Iterator[pd.DataFrame], ring: int = ring) -> Iterator[pd.DataFrame]:
            grid = Grid(*shared.value)
            size = max(1, CHUNK // min((2 * ring + 1) ** 2, (len(grid.across) + 1) * grid.width))
            for batch in batches:
                for start in range(0, len(batch), size):
                    part = batch.iloc[start:start + size]
                    rows, cells, radius = grid.around(*[part[axis].to_numpy() for axis in axes], ring)
                    yield part.iloc[rows].assign(_radius=radius[rows], _cell=cells)

        columns = ", ".join(f"`{d}` double" for d in dims)
        cand = pending.mapInPandas(around, f"{columns}, _radius double, _cell long").join(pts, "_cell")
        dist2 = sum((F.col(d) - F.col(f"p_{d}")) ** 2 for d in dims)
        ranked = cand.select(*dims, "_radius", dist2.alias("_d2"), *tie, "p_label").withColumn(
            "_r", F.row_number().over(Window.partitionBy(*dims).orderBy("_d2", *tie)))
        summary = ranked.where(F.col("_r") <= want).groupBy(*dims).agg(
            F.count(F.lit(1)).alias("_n"), F.max("_d2").alias("_kth"), F.first("_radius").alias("_radius"),
            F.avg("p_label").alias("prediction"))
        done = written(summary.where((F.col("_n") == want) & (F.col("_kth") < F.col("_radius") * F.col("_radius")))
                       .select(*dims, "prediction"), f"ring_{ring}")
        settled.append(done)
        pending = pending.join(done.select(*dims), dims, "left_anti")
        if pending.isEmpty():
            log.info("nearest neighbours settled within a ring of %d bins", ring)
            break
        ring *= 2
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return queries.join(out, dims).select(*ID, "prediction", F.lit(want).alias("neighbours"))
