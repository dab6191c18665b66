"""Packing tokenised documents into fixed training windows by multiway differencing.

Full windows are cut from long documents first. What is left is packed in batches: the
Karmarkar-Karp method keeps partial partitions of a batch into ``k`` windows and merges the two with
the largest imbalance, heavy windows of one with light windows of the other, until one near-equal
partition remains. ``k`` is the batch's token count over the capacity, rounded up, so it rises as soon
as the tokens exceed the windows. Since documents may be cut, what still stands over the capacity in
one window fills the room left in another.

Each task packs the documents it reads: nothing is shuffled, and at most one window of a task is
partly empty for want of tokens.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.llm.tables import read_table
from bookcurve.tasks import ship_by_value

CAPACITY = 2048
END_ID = 1
#: Windows that are balanced together.
BATCH_WINDOWS = 32
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Tokens of a byte-level BPE file of the ``tokenizers`` library, as bytes with their ids, and its added tokens.

    Such files write each byte as a printable character: printable Latin-1 bytes as themselves, the
    others as the characters from code point 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    return {bytes(of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}, added


def differencing(sizes: list[int], k: int) -> list[list[int]]:
    """Partition item numbers into ``k`` groups of near-equal total size."""
    heap = [(-size, i, [size] + [0] * (k - 1), [[i]] + [[] for _ in range(k - 1)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, loads, groups = heapq.heappop(heap)
        _, _, light, others = heapq.heappop(heap)
        merged = sorted(((a + b, g + h) for a, b, g, h in zip(loads, reversed(light), groups, reversed(others))),
                        key=lambda x: -x[0])
        least = merged[-1][0]
        heapq.heappush(heap, (least - merged[0][0], tie, [x - least for x, _ in merged], [g for _, g in merged]))
    return heap[0][3] if heap else [[] for _ in range(k)]


def pack(pieces: list[tuple], capacity: int = CAPACITY) -> list[list[tuple]]:
    """Windows of pieces ``(document, start, length)``, none over ``capacity``; pieces may be cut."""
    k = -(-sum(p[2] for p in pieces) // capacity)
    windows = [[pieces[i] for i in group] for group in differencing([p[2] for p in pieces], k)]
    over = []
    for window in windows:
        excess = sum(p[2] for p in window) - capacity
        while excess > 0:
            doc, start, length = window.pop()
            cut = min(excess, length)
            if cut < length:
                window.append((doc, start, length - cut))
            over.append((doc, start + length - cut, cut))
            excess -= cut
    for window in windows:
        room = capacity - sum(p[2] for p in window)
        while room > 0 and over:
            doc, start, length = over.pop()
            cut = min(room, length)
            window.append((doc, start, cut))
            if cut < length:
                over.append((doc, start + cut, length - cut))
            room -= cut
    return windows


def _windows(documents: Iterator[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Windows over a stream of ``(id, ids)``; holds one batch of windows at a time."""
    waiting, total = [], 0
    for document in documents:
        start, left = 0, len(document[1])
        while left >= capacity:
            yield [(document, start, capacity)]
            start, left = start + capacity, left - capacity
        while left:
            length = min(left, BATCH_WINDOWS * capacity - total)
            waiting.append((document, start, length))
            start, left, total = start + length, left - length, total + length
            if total == BATCH_WINDOWS * capacity:
                yield from pack(waiting, capacity)
                waiting, total = [], 0
    if waiting:
        yield from pack(waiting, capacity)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, placed in a window ``sequence_id`` at ``offset``.

    A document is its token ids and an end id; every id lies in exactly one piece, and the pieces of a
    window leave no gap. ``ids`` holds the piece's token ids unless ``with_ids`` is false; their CRC-32
    is over little-endian unsigned 32-bit ids. The vocabulary's added tokens, such as ``<|endoftext|>``, get
    their own ids where they stand in a text.
    A null or empty text is the end id alone. Repeated rows and null ids are packed like others.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR; only the driver reads it.
    """
    spark = docs.sparkSession
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    shared = spark.sparkContext.broadcast(read_vocabulary(path))
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, added = shared.value
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        arrow_id, rows = None, []

        def documents() -> Iterator[tuple]:
            nonlocal arrow_id
            for batch in batches:
                arrow_id = batch.schema.field(0).type
                for start in range(0, len(batch), 256):
                    part = batch.slice(start, 256)
                    for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                        yield doc_id, np.array([*encoding.encode(text or "", allowed_special="all"), END_ID], "<u4")

        def table() -> pa.RecordBatch:
            columns = list(zip(*rows))
            types = [arrow_id, *[pa.int64()] * 6] + [pa.list_(pa.int32())] * with_ids
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names[:len(types)])

        sequence = TaskContext.get().partitionId() << 32
        for window in _windows(documents(), capacity):
            offset = 0
            for (doc_id, ids), start, length in window:
                piece = ids[start:start + length]
                row = (doc_id, start, length, zlib.crc32(piece), len(ids), sequence, offset)
                rows.append((*row, piece.view("<i4")) if with_ids else row)
                offset += length
            sequence += 1
            if len(rows) >= 2000:
                yield table()
                rows.clear()
        if rows:
            yield table()

    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return narrow.mapInArrow(run, schema + ", ids array<int>" * with_ids)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in windows of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


ship_by_value(__name__)
