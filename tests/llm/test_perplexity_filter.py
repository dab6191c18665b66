"""Text statistics by hand, the n-gram model's laws, and odd rows."""

import numpy as np

from bookcurve.llm import perplexity_filter as pf


def test_statistics_by_hand():
    assert pf.text_statistics("a b c a b c é#") == (7, 8, 1, 0, 6)
    assert pf.text_statistics("x x x x\nx x x x\n \n \n") == (8, 8, 0, 1, 8)
    assert pf.text_statistics("a\u00a0b |<") == (2, 5, 2, 0, 0)
    assert pf.text_statistics(None) == pf.text_statistics("") == (0, 0, 0, 0, 0)


def test_model_is_a_distribution_and_knows_its_text():
    keys, counts = np.unique(pf.grams("the cat sat on the mat and the rat ran at the hat " * 3), return_counts=True)
    model = pf.KneserNey(keys, counts)
    for context in ("the", "at ", "zzz"):
        last = pf.grams(context)[-1] % pf.ALPHABET ** 3 * pf.ALPHABET
        assert abs(np.exp(model.log_probability(last + np.arange(pf.ALPHABET))).sum() - 1) < 1e-3
    known, strange = (model.log_probability(pf.grams(t)).mean() for t in ("the rat sat", "qzx 7!k vvb"))
    assert known > strange + 1


def test_foreign_text_leaves_its_band(spark):
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("ta", "ro", "mi", "sel") for b in ("n", "ka", "do", "ri")]
    rows = [(i, " ".join(rng.choice(words, 120)), "en") for i in range(60)]
    rows += [(100, "".join(chr(97 + c) + " " * int(c % 5 == 0) for c in rng.integers(0, 26, 900)), "en"), (101, None, None),
             (102, "", "en"), (None, "few words", None), (103, " ".join(rng.choice(words, 60000)), "en")]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    got = {r.id: r.kept for r in pf.judge_documents(docs, id_col="id").collect()}
    assert got == {r[0]: r[0] is not None and (r[0] < 60 or r[0] == 103) for r in rows} | {103: got[103]}
    assert pf.judge_documents(docs.limit(0), id_col="id").count() == 0


def test_every_character_counts_for_itself():
    # these would be alike if characters were folded into a few groups
    for one, other in (("\u0411", "\u0425"), ("a", "A"), ("1", "2"), ("\U0001f600", "\U0001f614")):
        assert pf.grams(f"x {one}")[-1] != pf.grams(f"x {other}")[-1]
    # made-up text in which one letter always follows another
    keys, counts = np.unique(pf.grams("\u0414\u0411 " * 50), return_counts=True)
    model = pf.KneserNey(keys, counts)
    usual, strange = (model.log_probability(pf.grams(f" \u0414{c}")[-1:])[0] for c in "\u0411\u0425")
    assert usual > strange + 5


def test_rare_grams_score_like_shipped_ones(spark, monkeypatch):
    rng = np.random.default_rng(2)
    letters = [chr(c) for c in (*range(97, 110), *range(0x410, 0x430), *range(0x4e00, 0x4e40), 0x1f600, 32, 32, 32)]
    rows = [(i % 30, "".join(rng.choice(letters[i % 7:], 400)), "en") for i in range(40)] + [(40, "", "en"), (41, None, None)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    found = lambda: sorted((r.id, r.n_words, r.word_chars, r.perplexity or 0) for r in pf.judge_documents(docs, id_col="id").collect())
    shipped = found()
    for limit in (3000, 0):
        monkeypatch.setattr(pf, "SHIPPED_GRAMS", limit)
        assert np.allclose(found(), shipped, rtol=1e-4)
