"""Repeated passages go, first copies and everything else stay."""

import random
import re

import numpy as np
import xxhash

from bookcurve.llm import line_dedup as ld
from bookcurve.llm.tables import read_table


def windows(text, size):
    words = (text or "").split()
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def sentences(rng, count):
    """Invented sentences of 4 to 12 words."""
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(4, 12))) + "." for _ in range(count)]


def test_planted_passages(spark):
    """Passages of 50 to 80 words in several documents; the first document by id keeps each."""
    rng = random.Random(11)
    passages = [" ".join(sentences(rng, 12)) for _ in range(8)]
    own = {i: [" ".join(sentences(rng, 6)) for _ in range(3)] for i in range(60)}
    texts = {i: f"{a} {passages[i % 8]} {b}\n{c}" for i, (a, b, c) in own.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in ld.remove_repeated_runs(docs).collect()}
    for i, text in texts.items():
        assert got[i] == (text if i < 8 else text.replace(passages[i % 8] + " ", ""))


def test_corpus_keeps_each_window_and_loses_repeats(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r.text for r in ld.documents_without_repeats(spark, small_dir).collect()}
    assert before.keys() == after.keys()
    repeats = {}
    for texts in (before, after):
        owner, repeated = {}, 0
        for i in sorted(texts):
            for w in windows(texts[i], 50):
                repeated += owner.setdefault(w, i) != i
        repeats[id(texts)] = repeated
    assert repeats[id(after)] <= 0.02 * repeats[id(before)]
    assert {w for t in before.values() for w in (t or "").split()} == {w for t in after.values() for w in (t or "").split()}


def test_odd_rows(spark):
    long = " ".join(sentences(random.Random(2), 4000))
    rows = [(1, long, "a"), (2, long, "b"), (3, None, None), (4, "", "c"), (None, long, "d"), (5, "short. text.", "e"),
            (6, "short. text.", "e"), (1, long, "a"), (7, "x " * 60 + "\n" + "x " * 60, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    cleaned = ld.remove_repeated_runs(docs, removed_col="removed")
    assert cleaned.columns == [*docs.columns, "removed"]
    got = sorted((r.doc_id or 0, r.text if r.text is None else len(r.text), r.id) for r in cleaned.collect())
    assert got == sorted([(0, len(long), "d"), (1, len(long), "a"), (1, len(long), "a"), (2, 0, "b"), (3, None, None),
                          (4, 0, "c"), (5, 12, "e"), (6, 12, "e"), (7, 121, "f")], key=lambda r: (r[0], str(r[1])))
    assert ld.remove_repeated_runs(docs.limit(0)).count() == 0


def test_texts_that_share_an_id(spark):
    """Each text loses its own repeats only, and a text that stands nowhere else stays whole."""
    rng = random.Random(4)
    passage, unique, other = (" ".join(sentences(rng, n)) for n in (12, 40, 15))
    rows = [(1, passage), (2, f"{other} {passage}"), (2, unique), (2, "Short one."), (3, unique[:30])]
    got = sorted((r.doc_id, r.text) for r in ld.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == sorted([(1, passage), (2, f"{other} "), (2, unique), (2, "Short one."), (3, unique[:30])])


def test_lines_equal_a_plain_split():
    """Line ends by a regular expression, words by bytes.split."""
    rng = random.Random(9)
    texts = ["".join(rng.choices("ab .,\n\t\r\0", k=rng.randrange(60))).encode() for _ in range(400)] + [b"", b" ", b"a. ", b"\n"]
    lines = ld.Lines(texts)
    for k, text in enumerate(texts):
        cuts = [0, *(m.end() for m in re.finditer(rb"\n+|[.!?,;:]+[ \t]+", text))]
        cuts += [len(text)] * (cuts[-1] < len(text))
        own = lines.text == k
        base = sum(len(t) + 1 for t in texts[:k])
        assert list(zip(lines.begin[own] - base, lines.finish[own] - base)) == list(zip(cuts, cuts[1:]))
        assert np.diff(lines.words)[own].tolist() == [len(text[a:b].split()) for a, b in zip(cuts, cuts[1:])]
        assert lines.hashes[own].tolist() == [xxhash.xxh3_64_intdigest(text[a:b].strip()) for a, b in zip(cuts, cuts[1:])]
