"""Gradient boosting of regression trees for three tuned profiles.

Features are binned once: Spark finds the bin edges of each feature, and every row carries its bin numbers as bytes.

Boosting goes in steps. A step grows several trees side by side, each in its own task and each for the errors that
the steps before have left; together they move the forecast by at most ``STEP_LIMIT`` of these errors. A task works on
a lane of rows: the whole table where it has at most ``LANE_ROWS`` rows, otherwise a random part of that size, dealt
anew every ``STEPS_PER_DEAL`` steps. So memory is bounded, large tables take part over all steps, and a step needs
only one job, whose result is a handful of trees. A lost executor costs the lanes that it held.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookcurve.models import tree_growing
from bookcurve.models.tree_growing import Growth, Trees, grow
from bookcurve.tasks import ship_by_value

SEED = 42
STEP_LIMIT = 0.9
LANES = 8
LANE_ROWS = 20_000
STEPS_PER_DEAL = 16
#: Bin edges come from at most about so many rows, chosen by a hash of their values.
EDGE_ROWS = 20_000
EDGE_COLUMNS = 100


@dataclass(frozen=True)
class Profile:
    name: str
    rounds: int
    rate: float
    row_fraction: float
    column_fraction: float
    bins: int
    growth: Growth


# Tuned parameters of the three tree learners: leaf by leaf, level by level, and the same question per level.
PROFILES = {
    "leafwise": Profile("leafwise", 1144, 0.0271, 0.578, 0.785, 107, Growth(8, 46, 5, 55.75, 22.82, 6.06)),
    "depthwise": Profile("depthwise", 1803, 0.0550, 0.618, 0.566, 32, Growth(5, 32, 9, 44.63, 97.53, 1.39)),
    "symmetric": Profile("symmetric", 625, 0.2268, 0.878, 0.432, 243, Growth(6, 64, 1, 0.0, 5.04, 0.0, True)),
}

# The feature-selection fit: every tree draws one feature in a hundred, so that all compete in one model.
SELECTOR = Profile("selector", 450, 0.03, 1.0, 0.01, 25, Growth(104, 105, 30, 10.0, 10.0, 0.0))


@dataclass
class Model:
    """Trees with the mean label that they start from."""

    profile: Profile
    base: float
    trees: Trees
    features: int

    def prediction(self, bins: str = "bins") -> Column:
        """The forecast of a row from its bin numbers."""
        trees, rate, base, depth = self.trees, self.profile.rate, self.base, self.profile.growth.depth

        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            return pd.Series(base + rate * trees.score(_matrix(rows.tolist()), depth))

        return score(F.col(bins)) if len(trees) else F.lit(base)

    def importances(self) -> np.ndarray:
        """Total gain of all splits per feature."""
        asked = self.trees.feature >= 0
        return np.bincount(self.trees.feature[asked], self.trees.gain[asked], minlength=self.features)


def _matrix(rows: Sequence[bytes]) -> np.ndarray:
    """Bin numbers with one row per feature."""
    return np.ascontiguousarray(np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1).T)


def edges_of(values: np.ndarray, bins: int) -> np.ndarray:
    """The last value of each bin but the final one: single values where they suffice, else equal shares of rows."""
    seen = np.unique(values)
    if len(seen) > bins:
        seen = np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:], method="lower"))
    return seen[:-1]


def bin_edges(matrix: DataFrame, bins: int, features: str = "features") -> list[np.ndarray]:
    """Bin edges of every feature in a vector column without nulls or NaN."""
    values = matrix.select(vector_to_array(features).alias("x"))
    count, width = values.agg(F.count("*"), F.max(F.size("x"))).first()
    if not count:
        return []
    chosen = values.where(F.pmod(F.xxhash64("x"), F.lit(1_000_003)) < 1_000_003 * min(1.0, EDGE_ROWS / count))
    starts = F.sequence(F.lit(0), F.lit(width - 1), F.lit(EDGE_COLUMNS))
    parts = chosen.select(F.explode(F.transform(starts, lambda a: F.struct(
        a.alias("first"), F.slice("x", a + 1, EDGE_COLUMNS).alias("part")))).alias("p")).select("p.*")

    def run(group: pa.Table) -> pa.Table:
        part = group["part"].combine_chunks()
        columns = part.flatten().to_numpy().reshape(len(part), -1).T
        first = group["first"][0].as_py()
        return pa.table({"feature": pa.array(range(first, first + len(columns)), pa.int32()),
                         "edges": pa.array([edges_of(column, bins) for column in columns], pa.list_(pa.float64()))})

    found = parts.groupBy("first").applyInArrow(run, "feature int, edges array<double>").toArrow().sort_by("feature")
    return [np.array(edges, np.float64) for edges in found["edges"].to_pylist()]


def with_bins(matrix: DataFrame, edges: list[np.ndarray], features: str = "features") -> DataFrame:
    """``matrix`` with ``bins``, a byte per feature, in place of the features."""
    @F.pandas_udf("binary")
    def binned(rows: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(rows), 500):
            values = np.stack(rows.iloc[start:start + 500].tolist()).T
            places = np.stack([np.searchsorted(own, column) for own, column in zip(edges, values)]).astype(np.uint8)
            out += [row.tobytes() for row in places.T]
        return pd.Series(out, dtype=object)

    return matrix.withColumn("bins", binned(vector_to_array(features))).drop(features)


def _lanes(rows: DataFrame, model: Model, lanes: int, share: float, deal: int) -> DataFrame:
    """``(lane, error, bins)``: what the model so far leaves, with a partition of rows for each lane."""
    errors = rows.select((F.col("target") - model.prediction()).alias("error"), "bins")
    each = F.sequence(F.lit(0), F.lit(lanes - 1))
    if share < 1:
        each = F.filter(each, lambda lane: F.pmod(F.xxhash64("bins", "error", lane, F.lit(deal)), F.lit(1_000_003))
                        < int(1_000_003 * share))
    return errors.select(F.explode(each).alias("lane"), "error", "bins").repartitionById(lanes, "lane")


def fit(rows: DataFrame, edges: list[np.ndarray], profile: Profile, features: Sequence[int] | None = None,
        label: str = "final_seatcount", seed: int = SEED) -> Model:
    """Fit a profile to rows with ``bins`` and a label, with all features or the given positions.

    Rows without a label are left out. Without rows, the model forecasts 0.
    """
    rows = rows.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("target"), "bins")
    count, base = rows.agg(F.count("*"), F.avg("target")).first()
    sizes = np.array([len(own) + 1 for own in edges], np.int64)
    growth, places = profile.growth, 2 * profile.growth.leaves - 1
    model = Model(profile, base or 0.0, Trees.empty(places), len(edges))
    usable = np.intersect1d(np.flatnonzero(sizes > 1), np.arange(len(edges)) if features is None else features)
    if not count or not len(usable):
        return model
    together = max(1, int(STEP_LIMIT / profile.rate))
    lanes, share = min(LANES, together), min(1.0, LANE_ROWS / count)
    arrays = ["feature", "cut", "left", "value", "gain"]
    held, dealt = None, 0
    for start in range(0, profile.rounds, together):
        if start % (together * STEPS_PER_DEAL) == 0:
            if held is not None:
                held.unpersist()
            held, dealt = _lanes(rows, model, lanes, share, start).persist(), start
        numbers = np.arange(start, min(start + together, profile.rounds))
        recent = Trees(*(getattr(model.trees, name)[dealt:] for name in arrays))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled = [batch for batch in batches if len(batch)]
            if not filled:
                return
            table = pa.Table.from_batches(filled)
            bins = _matrix(table["bins"].to_pylist())
            error = table["error"].to_numpy() - profile.rate * recent.score(bins, growth.depth)
            for number in numbers[numbers % lanes == table["lane"][0].as_py()].tolist():
                random = np.random.default_rng([seed, number])
                own = np.flatnonzero(random.random(len(error)) < profile.row_fraction)
                asked = usable[random.random(len(usable)) < profile.column_fraction]
                tree = grow(bins, sizes, error, own, asked, growth)
                yield pa.RecordBatch.from_pylist([{"number": number, **{name: getattr(tree, name)[0].tolist() for name in arrays}}],
                                                 TREE_SCHEMA)

        found = held.mapInArrow(run, "number long, feature array<int>, cut array<int>, left array<int>, "
                                     "value array<double>, gain array<double>").toArrow().sort_by("number")
        grown = Trees.empty(places, len(numbers))  # a tree whose lane is empty stays a leaf of value 0
        for name in arrays:
            getattr(grown, name)[found["number"].to_numpy() - start] = np.array(found[name].to_pylist()).reshape(-1, places)
        model.trees = model.trees + grown
    held.unpersist()
    return model


TREE_SCHEMA = pa.schema([("number", pa.int64()), *[(name, pa.list_(pa.int32())) for name in ("feature", "cut", "left")],
                         *[(name, pa.list_(pa.float64())) for name in ("value", "gain")]])


def describe(profile: Profile, column_fraction: float | None = None) -> dict:
    """The parameters of a fit, to record with its scores."""
    shown = profile if column_fraction is None else replace(profile, column_fraction=column_fraction)
    return {**asdict(shown), "seed": SEED}


ship_by_value(tree_growing.__name__)
ship_by_value(__name__)
