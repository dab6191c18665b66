"""Co-trained quality scores: held-out accuracy, use of unlabelled rows, odd rows."""

import numpy as np

from bookcurve.llm import quality_classifier as qc
from bookcurve.llm.tables import read_table


def test_held_out_accuracy(spark, mid_dir):
    docs, labels = read_table(spark, mid_dir, "documents"), read_table(spark, mid_dir, "labels").cache()
    scores = qc.quality_scores(docs, qc.fit_quality_model(docs, labels.filter("doc_id % 3 <> 0")))
    rows = docs.select("doc_id", scores["quality"].alias("p")).join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    good, bad = [r.p >= 0.5 for r in rows if r.quality == 1], [r.p >= 0.5 for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.25


def test_views_teach_each_other():
    """Few labels, two informative views: pseudo-labels must not hurt and both views must be used."""
    rng = np.random.default_rng(4)
    truth = rng.random(3000) < 0.5
    a = truth[:, None] * 1.5 + rng.normal(size=(3000, 6))
    b = truth[:, None] * 1.2 + rng.normal(size=(3000, 4))
    label = np.where(np.arange(3000) < 60, truth.astype(float), np.nan)
    text, metadata, both = (((p >= 0.5) == truth)[60:].mean() for p in qc.co_train(a, b, label).scores(a, b))
    assert both > 0.93 and both >= max(text, metadata) - 0.01


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1.0), (2, "", "en", "s", None), (2, "", "en", "s", None), (None, "x", "en", "s", 3.0),
            (4, "good text " * 20000, "en", "s", 9.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars double")
    labels = spark.createDataFrame([(1, 1), (2, None), (77, 0)], "doc_id long, quality int")
    kept = qc.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 5
    assert qc.keep_good_documents(docs, labels.limit(0)).count() == 5
    assert qc.keep_good_documents(docs.limit(0), labels).count() == 0


def test_toxic_documents_go(spark, mid_dir):
    """Held-out documents with words that only toxic ones have are dropped, others stay."""
    docs, labels = read_table(spark, mid_dir, "documents"), read_table(spark, mid_dir, "labels").cache()
    kept = {r.doc_id for r in qc.keep_good_documents(docs, labels.filter("doc_id % 3 <> 0")).select("doc_id").collect()}
    held = labels.filter("doc_id % 3 = 0 and quality = 1").collect()
    toxic, others = ([r.doc_id in kept for r in held if r.toxic == x] for x in (1, 0))
    assert np.mean(toxic) < 0.4 and np.mean(others) > 0.95
