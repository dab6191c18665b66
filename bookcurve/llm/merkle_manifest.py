"""A Merkle manifest of a dataset, as a persistent tree whose versions share all unchanged nodes.

Every row is a leaf, the digest of its fields. The leaves of one source, in id order, form a tree in which
``FANOUT`` neighbours have one parent; the sources' roots, in source order, form the tree above them.

A tree is built in aligned blocks of ``FANOUT ** BLOCK_LEVELS`` nodes. One task folds one block, however large
a source is, and the blocks' tops are the nodes of the next tier, which is built in the same way.

A changed leaf makes a new version of the manifest. It copies only the leaf's ancestors: first those within the
leaf's block, then those along the block's own path above. All other nodes are shared with the first version.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookcurve.llm.tables import materialize, read_table
from bookcurve.tasks import ship_by_value

FANOUT = 3
BLOCK_LEVELS = 7
BLOCK = FANOUT ** BLOCK_LEVELS
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*fields: Column) -> Column:
    """Hex digest of fields, each as its length in bytes and its text, or a dash for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.when(text.isNull(), "-").otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts]), 256)


def fold_block(nodes: list[str], levels: int | None) -> tuple[list[list[dict]], str]:
    """The siblings of every node on its way up, left and right of it, and the block's top.

    Folds ``levels`` times, or until one node remains where ``levels`` is None.
    """
    paths, level, below = [[] for _ in nodes], nodes, 1
    while (len(level) > 1) if levels is None else levels:
        parents = []
        for start in range(0, len(level), FANOUT):
            run = level[start:start + FANOUT]
            parents.append(sha256("".join(run).encode()).hexdigest())
            for k in range(len(run)):
                siblings = {"left": "".join(run[:k]), "right": "".join(run[k + 1:])}
                for path in paths[(start + k) * below:(start + k + 1) * below]:
                    path.append(siblings)
        level, below, levels = parents, below * FANOUT, levels and levels - 1
    return paths, level[0]


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, their place within their tree, and ``size``, the tree's number of rows.

    Rows are sorted over all tasks by range; only the number of rows of each tree in each task is added up.
    """
    placed = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("at", F.monotonically_increasing_id())
                         .withColumn("part", F.shiftright("at", 33)), "manifest-order")
    tree = Window.partitionBy("tree")
    runs = (placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .select(F.col("tree").alias("run_tree"), F.col("part").alias("run_part"), "first",
                    (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"),
                    F.sum("n").over(tree).alias("size")))
    return (placed.join(runs, F.col("tree").eqNullSafe(F.col("run_tree")) & (F.col("part") == F.col("run_part")))
            .withColumn("pos", F.col("at") - F.col("first") + F.col("before"))
            .drop("at", "part", "run_tree", "run_part", "first", "before"))


def _with_paths(nodes: DataFrame) -> DataFrame:
    """Add ``path``, the siblings from each node up to its tree's root, and ``top``, that root.

    ``nodes`` has ``tree``, ``pos``, ``size`` and ``node``; other columns stay.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("pos") / BLOCK))
    kept = [c for c in nodes.columns if c != "block"]

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        levels = BLOCK_LEVELS if rows["size"][0].as_py() > BLOCK else None
        paths, top = fold_block(rows["node"].to_pylist(), levels)
        side = pa.struct([("left", pa.string()), ("right", pa.string())])
        return (rows.append_column("path", pa.array(paths, pa.list_(side)))
                .append_column("top", pa.array([top] * len(rows), pa.string())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    folded = materialize(nodes.groupBy("tree", "block").applyInArrow(run, f"{fields}, path {PATH}, top string"),
                         "manifest-blocks")
    if folded.filter(F.col("size") > BLOCK).isEmpty():
        return folded.drop("block")
    tops = (folded.filter(F.col("pos") % BLOCK == 0)
            .select("tree", F.col("block").alias("pos"), F.ceil(F.col("size") / BLOCK).alias("size"),
                    F.col("top").alias("node")))
    above = _with_paths(tops).select(F.col("tree").alias("tree_above"), F.col("pos").alias("pos_above"),
                                     F.col("path").alias("path_above"), F.col("top").alias("top_above"))
    return (folded.join(above, F.col("tree").eqNullSafe(F.col("tree_above")) & (F.col("block") == F.col("pos_above")))
            .select(*kept, F.concat("path", "path_above").alias("path"), F.col("top_above").alias("top")))


def version_nodes(leaf: Column, path: Column) -> Column:
    """The nodes that a version with this leaf doesn't share: the leaf, its new ancestors and the new root."""
    return F.aggregate(path, F.array(leaf), lambda copied, at: F.concat(copied, F.array(
        F.sha2(F.concat(at["left"], F.element_at(copied, -1), at["right"]), 256))))


def manifest_versions(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves(id, source, leaf, changed)`` and the version that each changed leaf creates.

    Returns ``id, source, leaf, subroot, root``, ``path`` (the siblings from the leaf to the root) and ``version``
    (the copied nodes from the changed leaf up to the version's root; where nothing changed, the first version's own).
    Leaves of a source follow their ids, nulls first, and equal ids their digests, so repeated rows are leaves of their
    own and the result doesn't depend on row order. Rows without a source form a source, which comes first. A source
    with a single row has that leaf as its root. An empty table gives an empty result.
    """
    rows = leaves.select(F.col("source").alias("tree"), "id", "leaf", "changed")
    sources = _with_paths(_numbered(rows, ["id", "leaf", "changed"]).withColumn("node", F.col("leaf")))
    subroots = sources.filter("pos = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("source"), F.col("top").alias("node"))
    whole = _with_paths(_numbered(subroots, ["source"])).select(
        F.col("source").alias("whole_source"), F.col("path").alias("path_above"), F.col("top").alias("root"))
    path = F.concat("path", "path_above")
    return (sources.join(whole, F.col("tree").eqNullSafe(F.col("whole_source")))
            .select("id", F.col("tree").alias("source"), "leaf", F.col("top").alias("subroot"), "root",
                    path.alias("path"), version_nodes(F.col("changed"), path).alias("version")))


def tampered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the manifest: half of the documents, by a checksum of their ids, lose their line breaks.

    Each document gets its proof, and the root of the version that its text now leads to.
    """
    docs = read_table(spark, data_dir, "documents")
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    before, after = ([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
                     for text in (F.col("text"), joined.otherwise(F.col("text"))))
    versions = manifest_versions(materialize(docs.select(
        F.col("doc_id").alias("id"), "source", leaf_digest(*before).alias("leaf"), leaf_digest(*after).alias("changed")),
        "manifest-leaves"))
    proof = F.array_join(F.transform("path", lambda at: F.concat(at["left"], at["right"])), "")
    return (versions.withColumn("folded_root", F.element_at("version", -1))
            .select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


ship_by_value(__name__)
