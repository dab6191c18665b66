"""Packed windows rebuild every document exactly and leave little padding."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from bookcurve.llm import packing as pk
from bookcurve.llm.tables import read_table


def check_windows(rows, capacity):
    windows = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
    return windows


def test_pieces_rebuild_the_documents(spark, small_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], pk.TOKENIZER_FILE))
    docs = read_table(spark, small_dir, "documents")
    rows = pk.pack_documents(docs).collect()
    windows = check_windows(rows, pk.CAPACITY)
    for doc in docs.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        assert [i for r in own for i in r.ids] == ids
        assert all(r.doc_tokens == len(ids) and ids[r.start:r.start + r.length] == r.ids for r in own)
        assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in own)
    total = sum(r.length for r in rows)
    assert len(windows) <= total // pk.CAPACITY + docs.rdd.getNumPartitions()


def test_differencing_balances():
    sizes = [8, 7, 6, 5, 4, 3, 3, 2, 2, 2]
    groups = pk.differencing(sizes, 3)
    assert sorted(i for g in groups for i in g) == list(range(10))
    assert sorted(sum(sizes[i] for i in g) for g in groups) == [14, 14, 14]


def test_overfull_windows_are_cut():
    windows = pk.pack([("a", 0, 9), ("b", 0, 9), ("c", 0, 9), ("d", 0, 3)], capacity=10)
    assert [sum(p[2] for p in w) for w in windows] == [10, 10, 10]
    covered = sorted((doc, at) for w in windows for doc, start, length in w for at in range(start, start + length))
    assert covered == sorted((d, i) for d, n in (("a", 9), ("b", 9), ("c", 9), ("d", 3)) for i in range(n))


def test_odd_rows(spark):
    rows = [(1, None, 0), (1, None, 0), (None, "", 1), (5, "word " * 30000, 2), (6, "<|endoftext|> ü\U0001f600", 3),
            (7, "a <|endoftext|> b  <|endoftext|><|endoftext|>\n <|endoftext |>", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").coalesce(1)
    packed = pk.pack_documents(docs).collect()
    check_windows(packed, pk.CAPACITY)
    assert sum(r.length for r in packed if r.doc_id == 1) == 2
    assert sum(r.length for r in packed if r.doc_id is None) == 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], pk.TOKENIZER_FILE))
    pieces = sorted((r for r in packed if r.doc_id in (6, 7)), key=lambda r: (r.doc_id, r.start))
    wanted = [[*tokenizer.encode(text, add_special_tokens=False).ids, 1] for _, text, _ in rows[4:]]
    assert [i for r in pieces for i in r.ids] == sum(wanted, [])
    assert [ids.count(50256) for ids in wanted] == [1, 3]
    assert pk.pack_documents(docs.limit(0)).count() == 0
