"""SimHash near-duplicate groups with pigeonring candidate filtering.

Each text gets a 64-bit fingerprint: the majority vote of the XXH64 hashes of its word shingles.
Texts whose fingerprints differ in at most three bits are linked, and linked texts form groups.

Candidates come from the pigeonring principle. Cut the 64 bits into a ring of five segments. If two
fingerprints differ in at most three bits, some segment starts a chain in which the first ``l``
segments together differ in at most ``3 l / 5`` bits, for every ``l``. The start segment is therefore
equal in both, and so is one of the next two. Only fingerprints that agree on such a pair of segments
meet; the chain budget is tested before the full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.llm.components import connected_components
from bookcurve.llm.tables import materialize, read_table
from bookcurve.tasks import ship_by_value

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: First bit and width of the five ring segments.
SEGMENTS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
#: Fingerprints compared by one task at a time; larger buckets are dealt out in pairs of blocks.
BLOCK = 2048


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; 0 for a text without words.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer words than a shingle is
    one shingle. A bit is set if more than half of the shingle hashes have it.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - k] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[k - 1:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):  # at most 255 rows, so that one byte holds a count
        bits = np.unpackbits(hashes[at:at + 255].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` per document; ``fp`` holds the fingerprint's 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fp"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(run, f"id {narrow.schema['id'].dataType.simpleString()}, fp long")


def _segment(column, index: int):
    first, width = SEGMENTS[index % 5]
    return F.shiftrightunsigned(column, first).bitwiseAND((1 << width) - 1)


def _chain_mask(start: int) -> int:
    """Bits of the three segments from ``start`` on; linked pairs differ there in one bit at most."""
    return sum(((1 << w) - 1) << first for first, w in (SEGMENTS[(start + i) % 5] for i in range(3)))


def group_links(prints: np.ndarray, start: int) -> tuple[list, list]:
    """Links that join the fingerprints of one bucket as all close pairs would, one per joined row."""
    mask, rest, src, dst = np.uint64(_chain_mask(start)), np.unique(prints), [], []
    while len(rest) > 1:
        root, queue, rest = rest[0], [rest[:1]], rest[1:]
        while queue and len(rest):
            differ = queue.pop()[:, None] ^ rest[None, :]
            near = np.bitwise_count(differ & mask) <= 1
            near[near] = np.bitwise_count(differ[near]) <= MAX_BITS
            found = near.any(axis=0)
            new, rest = rest[found], rest[~found]
            queue += [new[i:i + 64] for i in range(0, len(new), 64)]
            src += new.tolist()
            dst += [root] * len(new)
    return src, dst


def _links_of_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of rows ``(bucket, start, fp)`` that arrive ordered by bucket; holds one bucket at a time."""
    held = None

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        bucket, start, prints = rows
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        firsts, lasts = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(bucket)]))
        src, dst = [], []
        for a, b in zip(firsts[lasts - firsts > 1].tolist(), lasts[lasts - firsts > 1].tolist()):
            s, d = group_links(prints[a:b], int(start[a]))
            src += s
            dst += d
        ends = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (src, dst)]
        return pa.RecordBatch.from_arrays(ends, ["src", "dst"])

    for batch in batches:
        rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)]
        if not len(rows[0]):
            continue
        held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        whole = int(np.searchsorted(held[0], held[0][-1]))  # the last bucket may go on in the next batch
        if whole:
            yield links([x[:whole] for x in held])
            held = [x[whole:] for x in held]
    if held is not None:
        yield links(held)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` that connect distinct fingerprints ``fp`` as all pairs within three bits do."""
    keys = F.array(*[F.struct(F.lit(i).alias("start"),
                              F.xxhash64(F.lit(i), F.lit(j), _segment(F.col("fp"), i), _segment(F.col("fp"), i + j))
                              .alias("bucket")) for i in range(5) for j in (1, 2)])
    rows = prints.select("fp", F.inline(keys))
    crowded = (rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
               .filter("blocks > 1"))
    own = F.pmod(F.xxhash64("fp"), "blocks").cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    dealt = (rows.join(crowded, "bucket", "left")
             .select("start", "fp", F.explode(F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(meets))
                     .alias("bucket")))
    return (dealt.select("bucket", "start", "fp").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_links_of_sorted, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row ``(id, fp, component_id)`` per document; the component is named by its smallest id.

    Equal fingerprints are reduced to one before any comparison, so copies cost nothing further.
    Null and empty texts, and texts of white space alone, share fingerprint 0. Repeated rows stay
    repeated. Rows with a null id take part, but never name a component unless all its ids are null.
    An empty table gives an empty result. Other columns are ignored.
    """
    marked = materialize(with_fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    prints = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints.select("fp")))
    rooted = (prints.join(roots, prints["fp"] == roots["node"], "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("fp", "component_id"), "fp").select("id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Exactly one row of each group of near duplicates, columns unchanged.

    The row with the group's smallest id stays; a row without an id stays only if no row of its group has
    one. Ids need not be unique: a row is told from others with its id by a hash of its text.
    """
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    keyed = docs.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), row.alias("row"))
                        .alias("key"), F.col(text_col).alias("text"))
    leaders = (near_duplicate_groups(keyed, "key", "text", shingle_words).select("component_id").distinct()
               .select(F.col("component_id.id").alias("_leader"), F.col("component_id.row").alias("_leader_row")))
    # the input's columns travel in one struct, where their names can't clash
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(id_col).alias("id"), row.alias("row"))
    kept = held.join(leaders, F.col("id").eqNullSafe(F.col("_leader")) & (F.col("row") == F.col("_leader_row")), "left_semi")
    return kept.dropDuplicates(["id", "row"]).select("document.*")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")


ship_by_value(__name__)
