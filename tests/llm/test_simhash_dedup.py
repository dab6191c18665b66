"""SimHash groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash

from bookcurve.llm import simhash_dedup as sh
from bookcurve.llm.tables import read_table


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of three bits or fewer, from ``{id: fingerprint}``."""
    ids, out = sorted(prints), {}
    for first in ids:
        queue = [] if first in out else [first]
        while queue:
            at = queue.pop()
            if at not in out:
                out[at] = first
                queue += [i for i in ids if i not in out and (prints[i] ^ prints[at]).bit_count() <= 3]
    return out


def test_fingerprint_of_odd_texts():
    for text in ["", None, " \n", "One", "one two", "One two  three\tfour", "É É É é", "a b c " * 400]:
        assert sh.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_groups_match_brute_force(spark, small_dir):
    got = {r.doc_id: r for r in sh.simhash_near_duplicates(spark, small_dir).collect()}
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints)


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    """A crowd of close fingerprints, dealt over several blocks, and chains beyond three bits."""
    monkeypatch.setattr(sh, "BLOCK", 40)
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(300)}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(4):
            prints.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = sh.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    assert all((r.src ^ r.dst) & (2**64 - 1) for r in links)
    roots = {p: p for p in signed}

    def find(x):
        while roots[x] != x:
            x = roots[x]
        return x

    for r in links:
        roots[find(r.src)] = find(r.dst)
    groups, expected = {}, plain_components({p: p & (2**64 - 1) for p in signed})
    for p in signed:
        groups.setdefault(find(p), set()).add(p)
    wanted = {}
    for p, c in expected.items():
        wanted.setdefault(c, set()).add(p)
    assert {frozenset(g) for g in groups.values()} == {frozenset(g) for g in wanted.values()}


def test_odd_rows(spark):
    rows = [(3, None, "x"), (2, "", "x"), (9, " \n", None), (None, "a b c d", "y"), (7, "a b c d", "y"),
            (7, "a b c d", "y"), (8, "w1 w2 w3 w4 w5 " * 5000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = sorted((r.id if r.id is not None else -1, r.component_id) for r in sh.near_duplicate_groups(docs).collect())
    assert got == [(-1, 7), (2, 2), (3, 2), (7, 7), (7, 7), (8, 8), (9, 2)]
    kept = sh.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8]
    assert sh.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_per_group_without_unique_ids(spark):
    """Different texts all stay, also without an id or under the same one; copies leave one row."""
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("red", "green", "blue", "grey", "pink")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (4, texts[3]),
            (5, texts[4]), (4, texts[4]), (None, texts[4])]
    kept = sh.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(texts, [None, None, 4, 4, 4]))


def test_any_other_columns_stay(spark):
    rows = [(1, "a b c d", 5, "p", 0), (2, "a b c d", 6, "q", 1), (3, "e f g h", 7, "r", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int, _leader string, document int")
    assert sorted(tuple(r) for r in sh.keep_one_per_group(docs).collect()) == [rows[0], rows[2]]
