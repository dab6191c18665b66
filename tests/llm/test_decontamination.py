"""Benchmark passages in documents against a search for every window of every item."""

import hashlib
import random
import re

from bookcurve.llm import decontamination as dc
from bookcurve.llm.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def test_contamination_matches_window_search(spark, small_dir):
    items = [(r.item_id, r.text) for r in read_table(spark, small_dir, "benchmark").collect()]
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    got = {r[0]: tuple(r)[1:] for r in dc.benchmark_contamination(spark, small_dir).collect()}
    assert got == {i: plain_overlap(t, items) for i, t in texts.items()}
    assert any(r[-1] for r in got.values())


def test_few_words_in_many_orders(spark, monkeypatch):
    """Texts over three words overlap in every way: short items, nested windows, several automata."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "B", "é"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 4, 7, 9, 10, 14, 30]) + 3)) for i in range(12)] + [(90, "-"), (91, None), (92, "")]
    docs = [(i, text(rng.randint(0, 120))) for i in range(60)] + [(100, None), (101, "")]
    monkeypatch.setattr(dc, "AUTOMATON_WORDS", 40)
    found = dc.find_item_text(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r.others.doc_id: (r.n_words, sum(s.n_words for s in r.spans), r["items"]) for r in found}
    for i, t in docs:
        n_words, n_hit, n_items, digest, _ = plain_overlap(t, items)
        assert got[i][:2] == (n_words, n_hit)
        assert len(got[i][2]) == n_items
        assert hashlib.sha256(",".join(got[i][2]).encode()).hexdigest() == digest


def test_removal_leaves_the_rest(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"Äh, before. {item.upper()}! After é.", 5), (2, "Nothing here.", None), (3, None, 1), (3, "", 1)],
        "doc_id long, text string, spans int")
    cleaned = dc.remove_item_text(docs, spark.createDataFrame([("x", item)], "item_id string, text string"))
    assert cleaned.columns == docs.columns
    assert sorted(map(tuple, cleaned.collect()), key=str) == sorted(
        [(1, "Äh, before. ! After é.", 5), (2, "Nothing here.", None), (3, None, 1), (3, "", 1)], key=str)
    empty = spark.createDataFrame([], "item_id string, text string")
    assert dc.remove_item_text(docs, empty).count() == 4
    assert dc.remove_item_text(docs.limit(0), empty).count() == 0
