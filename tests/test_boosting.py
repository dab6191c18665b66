"""Trees against brute force, and boosting on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from bookcurve.models import boosting, tree_growing
from bookcurve.models.tree_growing import Growth, Trees, grow


def plain_gain(target, left, growth):
    """What a split gains, from the sums of both sides."""
    def strength(own):
        return max(abs(own.sum()) - growth.l1, 0) ** 2 / (len(own) + growth.l2 + 1e-9)
    return strength(target[left]) + strength(target[~left]) - strength(target)


def plain_tree(bins, target, growth):
    """Leaf-wise growth by trying every split of every leaf: the (feature, cut, rows) of each split in order."""
    leaves, splits = [(np.arange(len(target)), 0)], []
    while len(leaves) < growth.leaves:
        options = []
        for k, (rows, depth) in enumerate(leaves):
            for f in range(len(bins)) if depth < growth.depth else ():
                for cut in np.unique(bins[f, rows])[:-1]:
                    left = bins[f, rows] <= cut
                    if min(left.sum(), (~left).sum()) >= growth.min_rows:
                        options.append((plain_gain(target[rows], left, growth), k, f, cut))
        best = max(options, default=(0,))
        if best[0] <= growth.min_gain:
            break
        gain, k, f, cut = best
        rows, depth = leaves.pop(k)
        left = bins[f, rows] <= cut
        leaves += [(rows[left], depth + 1), (rows[~left], depth + 1)]
        splits.append((round(gain, 6), len(rows)))
    return splits, leaves


@pytest.mark.parametrize("few", [0, 128])
@pytest.mark.parametrize("l1", [0.0, 3.0])
def test_splits_match_brute_force(monkeypatch, few, l1):
    monkeypatch.setattr(tree_growing, "FEW_ROWS", few)
    rng = np.random.default_rng(7)
    bins, target = rng.integers(0, [[3], [20], [6], [1]], (4, 120)).astype(np.uint8), rng.normal(0, 10, 120)
    target += 9.0 * (bins[1] > 11) * (bins[2] > 2)
    growth = Growth(4, 9, 4, l1, 2.0, 0.5)
    tree = grow(bins, np.array([3, 20, 6, 1]), target, np.arange(120), np.arange(3), growth)
    splits, leaves = plain_tree(bins[:3], target, growth)
    assert sorted(np.round(tree.gain[0][tree.feature[0] >= 0], 6)) == pytest.approx(sorted(g for g, _ in splits))
    wanted = np.zeros(120)
    for rows, _ in leaves:
        total = target[rows].sum()
        wanted[rows] = np.sign(total) * max(abs(total) - l1, 0) / (len(rows) + 2.0 + 1e-9)
    assert tree.score(bins, growth.depth) == pytest.approx(wanted)


def test_symmetric_trees_ask_one_question_per_level():
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 8, (5, 300)).astype(np.uint8)
    target = 5.0 * (bins[1] > 3) + 3.0 * (bins[4] > 5) + rng.normal(0, 0.1, 300)
    tree = grow(bins, np.full(5, 8), target, np.arange(300), np.arange(5), Growth(2, 4, 1, 0.0, 0.0, 0.0, True))
    asked = [(int(f), int(c)) for f, c in zip(tree.feature[0], tree.cut[0]) if f >= 0]
    assert asked == [(1, 3), (4, 5), (4, 5)]
    assert np.abs(tree.score(bins, 2) - target).max() < 0.6


def test_scores_equal_a_walk_through_each_tree():
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 30, (6, 50)).astype(np.uint8)
    trees = Trees.empty(15)
    for _ in range(7):
        trees = trees + grow(bins, np.full(6, 30), rng.normal(0, 1, 50), np.arange(50), np.arange(6), Growth(4, 8, 2, 0.0, 1.0, 0.0))
    total = np.zeros(50)
    for row in range(50):
        for t in range(7):
            at = 0
            while trees.feature[t, at] >= 0:
                at = trees.left[t, at] + (bins[trees.feature[t, at], row] > trees.cut[t, at])
            total[row] += trees.value[t, at]
    assert trees.score(bins, 4, block=3) == pytest.approx(total)


def _table(spark, rows=500):
    """Made-up labels that depend on the third of six features; a constant feature, and rows without a label."""
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, (rows, 6))
    x[:, 5] = 1.0
    y = 30 * x[:, 2] + rng.normal(0, 1, rows)
    data = [(i, Vectors.dense(row), None if i % 50 == 0 else float(v)) for i, (row, v) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, ["id", "features", "final_seatcount"])


@pytest.mark.parametrize("name,lane_rows", [("leafwise", 20_000), ("depthwise", 150), ("symmetric", 20_000)])
def test_profiles_find_the_planted_signal(spark, monkeypatch, name, lane_rows):
    monkeypatch.setattr(boosting, "LANE_ROWS", lane_rows)
    profile = boosting.replace(boosting.PROFILES[name], rounds=300)
    table = _table(spark)
    edges = boosting.bin_edges(table, profile.bins)
    assert len(edges) == 6 and len(edges[5]) == 0 and max(map(len, edges)) < profile.bins
    data = boosting.with_bins(table, edges)
    model = boosting.fit(data.where("id < 380"), edges, profile)
    assert len(model.trees) == 300 and int(model.importances().argmax()) == 2
    test = data.where("id >= 380 and final_seatcount is not null").withColumn("p", model.prediction())
    error, spread = test.select(F.sqrt(F.avg(F.pow(F.col("p") - F.col("final_seatcount"), 2))), F.stddev("final_seatcount")).first()
    assert error < 0.5 * spread


def test_tables_without_use(spark):
    table = _table(spark, 20)
    edges = boosting.bin_edges(table, 16)
    data = boosting.with_bins(table, edges)
    assert boosting.fit(data.limit(0), edges, boosting.PROFILES["depthwise"]).base == 0.0
    model = boosting.fit(data, edges, boosting.PROFILES["depthwise"], features=[5])
    assert len(model.trees) == 0
    assert data.select(model.prediction().alias("p")).distinct().count() == 1
    assert boosting.bin_edges(table.limit(0), 16) == []
