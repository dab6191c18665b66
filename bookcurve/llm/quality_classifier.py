"""Document quality from two views that teach each other (co-training).

One classifier sees the text, as hashed frequencies of neighbouring bytes; the other sees only metadata
such as source, language and length. In each round both are fitted, and the unlabelled documents that
one is sure about become training rows of the other. In the end held-out labels calibrate both views,
and their log-odds are added to score every document.

A second pair of views learns in the same way which documents are toxic. Since single words decide that,
its text view also sees which of the words that tell toxic from other documents a text has.

The models are fitted on a bounded sample: at most ``MAX_LABELLED`` labelled and ``MAX_UNLABELLED``
unlabelled documents, taken by the order of their hashed ids. Spark computes their features and scores
the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.llm.tables import read_table
from bookcurve.tasks import ship_by_value

MAX_LABELLED = 8000
MAX_UNLABELLED = 8000
ROUNDS = 4
#: Calibrated probability from which a view's opinion becomes a label for the other view.
CONFIDENT = 0.97
TEXT_SLOTS = 256
DAMPING = 120
METADATA_SLOTS = 128
METADATA = ("source", "lang", "n_chars")
#: Words whose presence the text view of toxicity sees, and the probability from which a document is toxic.
TELLING_WORDS = 256
SURELY_TOXIC = 0.8
#: Lower-cases A-Z and turns ASCII punctuation into spaces.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SCORES = "struct<text:double,metadata:double,quality:double>"


def text_features(texts: pa.Array, telling: tuple[bytes, ...] = ()) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, and of words that repeat the word before.

    Short texts say little, so their shares are taken over ``DAMPING`` more pairs than they have. One
    more column for each of the words ``telling`` is 1 where the text has it.
    """
    out = np.zeros((len(texts), TEXT_SLOTS + 1), np.float32)
    for row, text in enumerate(texts.to_pylist()):
        if text and len(text) > 1:
            data = np.frombuffer(text, np.uint8)
            pairs = (data[:-1] * np.uint16(31) + data[1:]) % TEXT_SLOTS
            words = text.split()
            out[row, :-1] = np.bincount(pairs, minlength=TEXT_SLOTS) / (len(pairs) + DAMPING)
            out[row, -1] = sum(map(eq, words, words[1:])) / (len(words) + DAMPING / 6)
    if not telling:
        return np.sqrt(out)
    present = np.zeros((len(texts), len(telling)), np.float32)
    for row, text in enumerate(texts.to_pylist()):
        words = set((text or b"").translate(PLAIN).split())
        present[row] = [word in words for word in telling]
    return np.hstack((np.sqrt(out), present))


def metadata_features(slots: pa.Array) -> np.ndarray:
    out = np.zeros((len(slots), METADATA_SLOTS), np.float32)
    rows = np.repeat(np.arange(len(slots)), np.diff(slots.offsets.to_numpy()))
    out[rows, slots.flatten().to_numpy()] = 1
    return out


def metadata_slots(docs: DataFrame, columns: tuple[str, ...] = METADATA) -> Column:
    """Hashed slots of the metadata columns that ``docs`` has; numbers count by their magnitude."""
    kinds = dict(docs.dtypes)
    value = {c: F.col(c) if kinds[c] == "string" else F.floor(F.log2(F.abs(F.col(c).cast("double")) + 1))
             for c in columns if c in kinds}
    return F.array(*[F.pmod(F.xxhash64(F.lit(c), v), F.lit(METADATA_SLOTS)).cast("int") for c, v in value.items()],
                   ).cast("array<int>")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last one is the intercept."""
    x = np.column_stack((x, np.ones(len(x)))).astype(np.float64)
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class View:
    """A classifier of one feature set, calibrated on labels it was not fitted on."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    slope: float = 0.0
    offset: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.slope * (x @ self.weights[:-1] + self.weights[-1]) + self.offset


@dataclass
class QualityModel:
    text: View
    metadata: View
    prior: float
    telling: tuple[bytes, ...] = ()

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> list[np.ndarray]:
        """Probability of label 1 by text, by metadata and by both."""
        a, b = self.text.log_odds(text), self.metadata.log_odds(metadata)
        return [sigmoid(a), sigmoid(b), sigmoid(a + b - self.prior)]


def co_train(text: np.ndarray, metadata: np.ndarray, label: np.ndarray, aside: np.ndarray | None = None) -> QualityModel:
    """Fit both views; ``label`` is 1, 0 or NaN for unlabelled rows.

    A quarter of the labels is held out for calibration, or those of the rows marked in ``aside``.
    Without labels of both kinds nothing can be learnt: the model then gives every document the share of
    good labels, counting one of each kind more.
    """
    known = np.flatnonzero(~np.isnan(label))
    known = known[np.argsort(label[known], kind="stable")]  # so that each part gets both kinds
    held = known[::4] if aside is None else known[aside[known]]
    train = np.setdiff1d(known, held)
    free = np.flatnonzero(np.isnan(label))
    good = (np.nansum(label) + 1) / (len(known) + 2)
    prior = float(np.log(good / (1 - good)))
    features = [text, metadata]
    views = [View(np.zeros(x.shape[1] + 1), 0.0, prior) for x in features]
    if min(len(set(label[held])), len(set(label[train]))) < 2:
        return QualityModel(*views, prior)
    taught = [np.full(len(label), np.nan), np.full(len(label), np.nan)]
    for _ in range(ROUNDS + 1):
        for view, x, lesson in zip(views, features, taught):
            extra = free[~np.isnan(lesson[free])]
            rows = np.concatenate((train, extra))
            view.weights = fit_logistic(x[rows], np.concatenate((label[train], lesson[extra])))
            raw = x[held] @ view.weights[:-1] + view.weights[-1]
            slope, offset = fit_logistic(raw[:, None], label[held], ridge=1e-3)
            view.slope, view.offset = max(float(slope), 0.0), float(offset) if slope > 0 else prior
        for view, x, lesson in zip(views, features, reversed(taught)):
            p = sigmoid(view.log_odds(x[free]))
            lesson[free] = np.where(p >= CONFIDENT, 1.0, np.where(p <= 1 - CONFIDENT, 0.0, np.nan))
    return QualityModel(*views, prior)


def telling_words(rows: DataFrame) -> tuple[bytes, ...]:
    """The words whose share of documents differs most surely between both labels of ``rows(text, label)``."""
    def run(batches):
        for batch in batches:
            counts = [Counter(), Counter()]
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label > 0].update({b"", *(text or b"").translate(PLAIN).split()})  # b"" counts the documents
            words = list(counts[0] | counts[1])
            columns = [pa.array(words, pa.binary()), *[pa.array([c[w] for w in words], pa.int64()) for c in counts]]
            yield pa.RecordBatch.from_arrays(columns, ["word", "others", "ones"])

    counts = (rows.select("text", "label").mapInArrow(run, "word binary, others long, ones long")
              .groupBy("word").agg(F.sum("others").alias("others"), F.sum("ones").alias("ones")))
    totals = counts.filter("word = X''").select(F.col("others").alias("all_others"), F.col("ones").alias("all_ones")).filter(
        "all_others > 0 and all_ones > 0")
    share = (F.col("others") + F.col("ones")) / (F.col("all_others") + F.col("all_ones"))
    gap = F.abs(F.col("ones") / F.col("all_ones") - F.col("others") / F.col("all_others"))
    best = (counts.join(F.broadcast(totals)).filter(share < 1)
            .orderBy((gap / F.sqrt(share * (1 - share))).desc(), "word").limit(TELLING_WORDS))
    return tuple(bytes(row.word) for row in best.select("word").collect())


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", metadata: tuple[str, ...] = METADATA,
                      by_words: bool = False) -> QualityModel:
    """Fit the two views on a bounded sample of ``docs``; labels that are null count as missing.

    With ``by_words`` the text view also sees single words, chosen without the labels that calibrate it.
    """
    by_hash = F.xxhash64("id")
    labelled = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
                .filter("id is not null and label is not null").orderBy(by_hash, "label").limit(MAX_LABELLED))
    others = (docs.select(F.col(id_col).alias("id")).filter("id is not null").orderBy(by_hash).limit(MAX_UNLABELLED)
              .join(F.broadcast(labelled), "id", "left_anti").select("id", F.lit(None).cast("double").alias("label")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                       metadata_slots(docs, metadata).alias("slots"))

    aside = F.pmod(by_hash, F.lit(4)) == 0
    telling = telling_words(rows.join(F.broadcast(labelled.filter(~aside)), "id")) if by_words else ()
    width = TEXT_SLOTS + 1 + len(telling)

    def run(batches):
        for batch in batches:
            x = np.hstack((text_features(batch.column(1), telling), metadata_features(batch.column(2))))
            packed = pa.array([row.tobytes() for row in x], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed, batch.column(3)], ["place", "x", "label"])

    table = (rows.join(F.broadcast(labelled.unionByName(others)), "id")
             .select(F.xxhash64("id").alias("place"), "text", "slots", "label")
             .mapInArrow(run, "place long, x binary, label double").toArrow().sort_by([("place", "ascending")]))
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, width + METADATA_SLOTS)
    label = table["label"].to_numpy().astype(np.float64)
    model = co_train(x[:, :width], x[:, width:], label, table["place"].to_numpy() % 4 == 0 if by_words else None)
    return replace(model, telling=telling)


def quality_scores(docs: DataFrame, model: QualityModel, text_col: str = "text",
                   metadata: tuple[str, ...] = METADATA) -> Column:
    """Column with the probabilities of label 1 by ``text``, by ``metadata`` and by both (``quality``)."""
    @F.arrow_udf(SCORES)
    def score(text: pa.Array, slots: pa.Array) -> pa.Array:
        parts = model.scores(text_features(text, model.telling), metadata_features(slots))
        return pa.StructArray.from_arrays([pa.array(p, pa.float64()) for p in parts], ["text", "metadata", "quality"])

    return score(F.col(text_col).cast("binary"), metadata_slots(docs, metadata))


def toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """Column with the probability that a document is toxic; 0 if the labels do not teach what is."""
    if "toxic" not in labels.columns:
        return F.lit(0.0)
    model = fit_quality_model(docs, labels, label_col="toxic", by_words=True)
    return quality_scores(docs, model)["quality"] if max(model.text.slope, model.metadata.slope) > 0 else F.lit(0.0)


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose probability of good quality is at least ``threshold`` and that are not surely toxic.

    Columns stay unchanged.

    Null and empty texts are judged by their metadata and an all-zero text view. Repeated rows get equal
    scores. Without usable labels every document stays. An empty table gives an empty result.
    """
    good = quality_scores(docs, fit_quality_model(docs, labels))["quality"] >= threshold
    return docs.filter(good & (toxicity(docs, labels) < SURELY_TOXIC))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality of every document, by each view and by both, of toxicity, and whether it is kept."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_quality_model(docs, labels)
    return (docs.select("doc_id", quality_scores(docs, model).alias("p"), toxicity(docs, labels).alias("toxic_score"))
            .select("doc_id", F.col("p.text").alias("text_score"), F.col("p.metadata").alias("metadata_score"),
                    F.col("p.quality").alias("quality_score"), "toxic_score",
                    ((F.col("p.quality") >= 0.5) & (F.col("toxic_score") < SURELY_TOXIC)).alias("kept")))


ship_by_value(__name__)
