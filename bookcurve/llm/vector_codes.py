"""Compressing vectors to one byte per part, with exact nearest-entry search by intersected bitmasks.

Vectors become integers and are cut into ``PARTS`` equal parts; each part is coded by the nearest of up to
``ENTRIES`` codebook entries, which Spark refines over all vectors.

For the search, the entries' coordinates are sorted per dimension, and before each place in that order stands a
bitmask of all entries that come earlier. The entries within a radius in one dimension are then the difference of
two such masks, and the AND over all dimensions leaves the few entries whose distance is measured. The nearest entry
is certain once it lies within the radius; where none does, the radius grows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.llm.tables import materialize, read_table
from bookcurve.tasks import ship_by_value

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Scaled components beyond this saturate, so that no sum of squares leaves a 64-bit integer.
LARGEST = 2 ** 24
CHUNK = 8192


class EntrySearch:
    """Nearest entries of one part's codebook, an integer array of shape (entries, dimensions)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        size, dims = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        words = -(-size // 64)
        bits = np.zeros((size, words), np.uint64)
        bits[np.arange(size), np.arange(size) // 64] = np.uint64(1) << (np.arange(size) % 64).astype(np.uint64)
        self.prefix = np.zeros((dims, size + 1, words), np.uint64)
        for j in range(dims):
            self.prefix[j, 1:] = np.bitwise_or.accumulate(bits[order[:, j]], axis=0)
        self.radius = self._spacing()

    def _spacing(self) -> int:
        """First radius: the middle distance from an entry to the nearest one that differs."""
        gaps = ((self.entries[:, None, :] - self.entries[None, :, :]) ** 2).sum(axis=2)
        nearest = np.where(gaps == 0, np.iinfo(np.int64).max, gaps).min(axis=1)
        return max(1, int(np.sqrt(float(np.median(nearest))))) if (gaps > 0).any() else 1

    def candidates(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each row, a flag per entry that differs by at most the radius in every dimension."""
        masks = np.full((len(rows), self.prefix.shape[2]), ~np.uint64(0))
        for j, (values, prefix) in enumerate(zip(self.sorted, self.prefix)):
            first = np.searchsorted(values, rows[:, j] - radius)
            last = np.searchsorted(values, rows[:, j] + radius, "right")
            masks &= prefix[last] ^ prefix[first]
        return np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, :len(self.entries)]

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry, the smaller one on ties, and its squared distance."""
        index, error = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_rows, radius = np.arange(len(rows)), np.full(len(rows), self.radius, np.int64)
        while len(open_rows):
            part = rows[open_rows]
            at, entry = np.nonzero(self.candidates(part, radius))
            gaps = ((part[at] - self.entries[entry]) ** 2).sum(axis=1)
            found = np.flatnonzero(np.diff(at, prepend=-1))
            best = np.full(len(part), np.iinfo(np.int64).max)
            if len(found):
                best[at[found]] = np.minimum.reduceat(gaps, found)
            hits = np.flatnonzero(gaps == best[at])[::-1]
            chosen = np.zeros(len(part), np.int64)
            chosen[at[hits]] = entry[hits]  # the last assignment is the smallest entry
            sure = best <= radius ** 2
            index[open_rows[sure]], error[open_rows[sure]] = chosen[sure], best[sure]
            seen = best < np.iinfo(np.int64).max
            radius = np.where(seen, np.ceil(np.sqrt(np.where(seen, best, 0))).astype(np.int64) + 1, radius * 2)[~sure]
            open_rows = open_rows[~sure]
        return index, error


def _parts(column: pa.Array, books: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Each part of a batch of vectors, as rows of integers."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)
    width = books[0].shape[1]
    for part in range(len(books)):
        yield part, rows[:, part * width:(part + 1) * width]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), CHUNK):
            yield batch.slice(start, CHUNK)


def _refined(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the rounded-down mean of the parts that it is nearest to."""
    size, width = books[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(book) for book in books]
        sums = np.zeros((len(books), size, width + 1), np.int64)
        for batch in _chunks(batches):
            for part, rows in _parts(batch.column(0), books):
                chosen, _ = searches[part].nearest(rows)
                np.add.at(sums[part], chosen, np.column_stack((rows, np.ones(len(rows), np.int64))))
        flat = sums.ravel()
        seen = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(flat[seen])], ["slot", "total"])

    totals = vectors.select("vector").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
    sums = np.zeros(len(books) * size * (width + 1), np.int64)
    for row in totals.toLocalIterator():  # one number per component of the codebooks
        sums[row.slot] = row.total
    sums = sums.reshape(len(books), size, width + 1)
    used = sums[:, :, width:] > 0
    return list(np.where(used, sums[:, :, :width] // np.maximum(sums[:, :, width:], 1), np.stack(books)))


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """``(id, label, code, error)`` per vector, and the codebooks.

    ``code`` is an array with one entry number per part, ``error`` the squared distance to the coded vector, in units of
    ``1 / SCALE``. Vectors that are null, empty, or hold null or non-finite components are left out, and so are those of
    another length than the first one by id; a length must divide by ``PARTS``. The codebooks start as the parts of the
    first ``ENTRIES`` vectors by id (fewer where there are fewer), and all vectors refine them. Repeated rows count and
    stay. Without any vector the result is empty and there are no codebooks.
    """
    scaled = F.transform(F.col(vector_col), lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = materialize(vectors.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).filter(finite)
                       .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled.alias("vector")), "vector-codes")
    id_type, label_type = (kept.schema[c].dataType.simpleString() for c in ("id", "label"))
    result = f"id {id_type}, label {label_type}, code array<int>, error long"
    first = kept.orderBy("id", "vector").select("vector").first()
    if first is None:
        return kept.sparkSession.createDataFrame([], result), []
    if len(first.vector) % PARTS:
        raise ValueError(f"vectors of {len(first.vector)} components can't be cut into {PARTS} equal parts")
    kept = kept.filter(F.size("vector") == len(first.vector))
    start = np.array([r.vector for r in kept.orderBy("id", "vector").select("vector").limit(ENTRIES).collect()], np.int64)
    books = np.split(start, PARTS, axis=1)
    for _ in range(ROUNDS):
        books = _refined(kept, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(book) for book in books]
        for batch in _chunks(batches):
            found = [searches[part].nearest(rows) for part, rows in _parts(batch.column(2), books)]
            codes = np.column_stack([index for index, _ in found]).astype(np.int32)
            ends = np.arange(0, codes.size + 1, len(books), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, codes.ravel()),
                 pa.array(sum(error for _, error in found))], ["id", "label", "code", "error"])

    return kept.mapInArrow(run, result), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of its label, and a checksum of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = materialize(coded, "vector-codes")
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
            .select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error",
                    F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")))


ship_by_value(__name__)
