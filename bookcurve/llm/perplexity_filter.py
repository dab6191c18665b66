"""Quality rules with n-gram perplexity bands per language.

Spark counts the character 4-grams of the whole corpus, as they stand in the texts: no characters are folded together.
Characters are UTF-16 units, so that four of them make one 64-bit number; those beyond U+FFFF are two units. From the
counts a modified Kneser-Ney model is estimated.

Up to ``SHIPPED_GRAMS`` different 4-grams, the model is built at once and sent to the tasks. Beyond that, Spark estimates
it with joins between the orders; the most frequent 4-grams are sent, all others meet their probabilities in a join.

Each document gets its cross-entropy under the model. A language's band reaches ``BAND_WIDTH`` robust
deviations from its median to either side; documents outside it, or that break the plain rules, go.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.llm.tables import frequent, materialize, read_table
from bookcurve.tasks import ship_by_value

ORDER = 4
ALPHABET = 1 << 16
SHIPPED_GRAMS = 3_000_000
#: Characters that a task counts at a time.
COUNTED = 1 << 22
BAND_WIDTH = 4.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SPACE = b" \t\n\x0b\x0c\r"


def grams(text: str) -> np.ndarray:
    """The 4-gram that ends at each character, as a number; the text starts after white space."""
    units = np.frombuffer((" " * (ORDER - 1) + text).encode("utf-16-le", "replace"), "<u2").astype(np.int64)
    size = len(units) - ORDER + 1
    out = units[:size]
    for step in range(1, ORDER):
        out = out << 16 | units[step:step + size]
    return out


class KneserNey:
    """Modified Kneser-Ney model from 4-gram counts, kept in sorted arrays per order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        by_key = np.argsort(keys)
        tables = [(keys[by_key], counts[by_key])]
        for length in range(ORDER - 1, 0, -1):  # lower orders count the different characters seen before them
            tables.insert(0, np.unique(tables[0][0] % ALPHABET ** length, return_counts=True))
        self.orders = []
        for length, (seen, n) in enumerate(tables):
            discount = self.discounts(*((n == i).sum() for i in (1, 2, 3, 4)))[np.minimum(n, 3)]
            held, context = np.unique(seen // ALPHABET, return_inverse=True)
            total = np.bincount(context, n)
            weight = np.bincount(context, discount) / total
            shorter = np.exp(self.log_probability(seen % ALPHABET ** length, length))
            p = (n - discount) / total[context] + weight[context] * shorter
            self.orders.append((seen, np.log(p).astype(np.float32), held, np.log(weight).astype(np.float32)))

    @staticmethod
    def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
        """What is taken from counts of 1, 2 and 3 or more, given how many n-grams have counts 1 to 4.

        Small samples fall back to 0.5.
        """
        if not (n1 and n2 and n3 and n4):
            return np.array([0, 0.5, 0.5, 0.5])
        y = n1 / (n1 + 2 * n2)
        return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.9, 2.9])

    def log_probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log probability of each n-gram's last symbol after the others."""
        if order == 0:
            return np.full(len(keys), -np.log(ALPHABET), np.float32)
        seen, values, contexts, weights = self.orders[order - 1]
        at = np.minimum(np.searchsorted(seen, keys), len(seen) - 1)
        out = values[at]
        missed = np.flatnonzero(seen[at] != keys)
        if len(missed):
            context = keys[missed] // ALPHABET
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where(contexts[at] == context, weights[at], 0)
            out[missed] = weight + self.log_probability(keys[missed] % ALPHABET ** (order - 1), order - 1)
        return out


def count_grams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(gram, n)`` over all texts; each task adds up its own counts first."""
    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(found), return_counts=True)], ["gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [np.zeros(0, np.int64)], 0
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    found.append(grams(text.as_py()))
                    size += len(found[-1])
                    if size > COUNTED:
                        yield counted(found)
                        found, size = [np.zeros(0, np.int64)], 0
        yield counted(found)

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(run, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def log_probabilities(counts: DataFrame) -> DataFrame:
    """``(gram, n, log_p)`` for the 4-grams of ``counts``: what ``KneserNey`` gives, at any number of them."""
    n = F.col("n")
    suffix = lambda length: F.col("gram").bitwiseAND(F.lit(ALPHABET ** length - 1))
    tables = [counts]
    for length in range(ORDER - 1, 0, -1):
        tables.insert(0, materialize(tables[0].groupBy(suffix(length).alias("gram")).agg(F.count("*").alias("n")), "perplexity-counts"))
    known = None
    for length, table in enumerate(tables):
        taken = KneserNey.discounts(*table.agg(*[F.count_if(n == i) for i in (1, 2, 3, 4)]).first()).tolist()
        rows = table.select("gram", "n", F.shiftright("gram", 16).alias("context"), suffix(length).alias("suffix"),
                            F.when(n == 1, taken[1]).when(n == 2, taken[2]).otherwise(taken[3]).alias("discount"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("saved"))
        rows = rows.join(contexts, "context")
        shorter = F.lit(1 / ALPHABET)
        if known is not None:
            rows = rows.join(known.select(F.col("gram").alias("suffix"), F.col("log_p").alias("shorter")), "suffix")
            shorter = F.exp("shorter")
        p = (n - F.col("discount") + F.col("saved") * shorter) / F.col("total")
        known = materialize(rows.select("gram", "n", F.log(p).alias("log_p")), "perplexity-model")
    return known


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    bare = data.translate(None, SPACE)
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, upto = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, upto)
                upto = at + 3
    return len(words), len(bare.decode()), symbols, len(lines) - len(set(lines)), repeated


def _with_rare(scored: DataFrame, rare: DataFrame) -> DataFrame:
    """``scored`` with the log probabilities of the 4-grams in ``others`` added."""
    added = (scored.select("row", F.explode("others").alias("gram")).join(rare.select("gram", F.col("log_p").alias("p")), "gram")
             .groupBy("row").agg(F.sum("p").alias("p")))
    return scored.join(added, "row", "left").withColumn("log_p", F.col("log_p") + F.coalesce("p", F.lit(0.0)))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document with its statistics, cross-entropy, its language's band and the verdict.

    Null and empty texts have no words and a null cross-entropy; they fail the plain rules. A null
    language has a band of its own. Only documents that pass the plain rules shape the bands. Repeated
    rows stay; an empty table gives an empty result.
    """
    counts = materialize(count_grams(docs, text_col), "perplexity-grams")
    rare = None
    if counts.count() <= SHIPPED_GRAMS:
        table = counts.toArrow()
        sent = KneserNey(table["gram"].to_numpy(), table["n"].to_numpy()).orders[-1][:2]
    else:
        model = log_probabilities(counts)
        often = frequent(model, SHIPPED_GRAMS)
        table, rare = model.filter(often).select("gram", "log_p").toArrow().sort_by("gram"), model.filter(~often)
        sent = table["gram"].to_numpy(), table["log_p"].to_numpy().astype(np.float32)
    shared, whole = docs.sparkSession.sparkContext.broadcast(sent), rare is None
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        for batch in batches:
            rows, sizes, sums, others = [], [], [], []
            for text in batch.column(2):
                text = text.as_py()
                rows.append(text_statistics(text))
                keys = grams(text or "")
                at = np.searchsorted(known, keys)
                if whole:  # the model has every 4-gram of these texts
                    found = slice(None)
                    others.append(None)
                else:
                    at = np.minimum(at, len(known) - 1)
                    found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                    others.append(keys[~found])
                sizes.append(len(keys))
                sums.append(float(logs[at[found]].sum(dtype=float)))
            columns = [pa.array(np.array(rows, np.int64).reshape(-1, 5)[:, i]) for i in range(5)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns, pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()),
                 pa.array(others, pa.list_(pa.int64()))], ["id", "lang", *names, "size", "log_p", "others"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                         F.col(text_col).cast("string").alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = narrow.mapInArrow(run, f"id {id_type}, lang string, {', '.join(n + ' long' for n in names)}, "
                                    "size long, log_p double, others array<long>").withColumn("base_failed", failed)
    if rare is not None:
        scored = _with_rare(materialize(scored.withColumn("row", F.monotonically_increasing_id()), "perplexity-parts"), rare)
    entropy = F.when(F.col("size") > 0, -F.col("log_p") / F.col("size"))
    scored = materialize(scored.select("id", "lang", *names, "base_failed", entropy.alias("entropy")), "perplexity")
    passed = scored.filter("not base_failed").groupBy("lang")
    middle = passed.agg(F.percentile_approx("entropy", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000).alias("q"))
    spread = BAND_WIDTH * (F.col("q")[2] - F.col("q")[0]) / 1.349
    bands = middle.select(F.col("lang").alias("band_lang"), (F.col("q")[1] - spread).alias("low"),
                          (F.col("q")[1] + spread).alias("high"))
    inside = F.coalesce(F.col("entropy").between(F.col("low"), F.col("high")), F.lit(False))
    return (scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select("id", *names, "base_failed", (~F.col("base_failed") & inside).alias("kept"),
                    F.exp("entropy").alias("perplexity"), F.exp("low").alias("lowest"), F.exp("high").alias("highest")))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, perplexity and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


ship_by_value(__name__)
