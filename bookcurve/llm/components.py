"""Connected components of an edge table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookcurve.llm.tables import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
    return (both.filter("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("root"))
    moved = edges.join(least, "src").filter("dst > root").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return moved.unionByName(least.select("src", F.col("root").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(src, dst)`` to the smallest node it can reach, as ``(node, root)``.

    Both columns are longs. Each step only aggregates and joins, so a node with very many
    neighbours is pre-aggregated or split like any other key; the edge table is written after each
    step. The number of steps grows with the logarithm of the longest path. Self-links and null
    ends are ignored; an empty table gives an empty result.
    """
    edges = materialize(edges.filter("src <> dst")
                        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                        .distinct(), "components")
    mark = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == mark:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        mark = now
