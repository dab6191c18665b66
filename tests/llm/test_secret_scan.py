"""Secret spans against Python's regular expressions; all credentials are made up for the test."""

import random
import re

from bookcurve.llm import secret_scan as sc

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_base_spans(spark):
    rng = random.Random(8)
    bits = ["password=", "Token: ", "api_key\"='", "secret", "=", " ", "é\U0001f600", "\n", "AKIA", "ABCDEF123456", "0a1b2c3d" * 4,
            "abc", "Zz9/+x_.-", "passwd"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randint(0, 40)))) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: sorted(map(tuple, r.strong)) for r in sc.find_secrets(docs).collect()}
    assert got == {i: plain_spans(t or "") for i, t in rows}


def test_weak_parts_need_a_partner(spark):
    key, access = "Ab1/" * 10, "AKIA" + "Q" * 16
    rows = [(1, f"{key} and {access}", 0), (2, key, 0), (3, f"{key}{' x' * 600} {access}", 0), (1, f"{key} and {access}", 0),
            (None, f"https://db.example.org/x password=hunter2hunter2", 0), (5, "https://db.example.org/x", 0)]
    got = sc.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, row int")).collect()
    kinds = sorted((r.id or 0, [sc.KINDS[s.place] for s in sorted(r.spans)]) for r in got)
    assert kinds == [(0, ["endpoint", "assign"]), (1, ["key", "access"]), (1, ["key", "access"]), (2, []), (3, ["access"]), (5, [])]


def test_long_secrets_complete_what_follows_them(spark):
    """The distance counts from the secret's end, wherever its start lies."""
    cases = [(length, shift, gap) for length in (400, 800, 1600, 5000) for shift in (0, 60, 130, 210) for gap in (1, 499, 501)]
    rows = [(i, f"{'. ' * shift}token={'aB3x' * (length // 4)}{' ' * gap}https://db.example.org/x")
            for i, (length, shift, gap) in enumerate(cases)]
    got = sc.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {cases[r.id]: len(r.spans) for r in got} == {case: 2 if case[2] <= 500 else 1 for case in cases}


def plain_links(text, scope=sc.SCOPE):
    """Weak spans of ``text`` that have a completing span at most ``scope`` characters away, each pair compared."""
    strong = plain_spans(text)
    weak = [(m.start(), sc.KINDS.index(kind), m.end()) for kind, pattern, group, least in sc.WEAK
            for m in re.finditer(pattern, text) if len(m[group]) >= least]
    names = lambda place: sc.COMPLETED_BY[sc.KINDS[place]]
    return [w for w in weak if any(sc.KINDS[s[1]] in names(w[1]) and s[0] <= w[2] + scope and w[0] <= s[2] + scope
                                   for s in strong)]


def test_linked_spans_equal_all_pairs(spark):
    rng = random.Random(3)
    bits = ["https://db.example.org/x ", "client_id=abc ", "token=aB3xaB3xaB3x ", "AKIA" + "Q" * 16 + " ", "Ab1/" * 10 + " ",
            " " * 170, " " * 330, "words \U0001f600 "]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    got = sc.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: sorted(map(tuple, r.spans)) for r in got} == {
        i: sorted(plain_spans(t) + plain_links(t)) for i, t in enumerate(texts)}


def test_text_with_very_many_matches(spark):
    text = "https://example.org/a " * 60_000 + "token=aB3xaB3xaB3x"
    row = sc.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.spans) == 1 + sum(len(text) - 18 - (22 * i + 21) <= sc.SCOPE for i in range(60_000))
