"""Finding and removing benchmark passages in training text with a suffix automaton.

The test items are normalised to words and built into one generalised suffix automaton. Each document
streams through it word by word; the automaton tracks the longest match that ends at every word. A
match of at least ``window`` words, or one that covers a whole shorter item, is a contaminated span.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.llm.tables import other_columns, read_table, with_text
from bookcurve.tasks import ship_by_value

WINDOW = 10
#: Words per automaton. A larger benchmark becomes several automata, each passed over the documents.
AUTOMATON_WORDS = 200_000
#: Letters and digits of ASCII and everything beyond ASCII, on lower-cased UTF-8 bytes.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPANS = "array<struct<first_word:int,n_words:int,from_byte:int,to_byte:int>>"


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items ``(item_id, text)``."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.window, self.ids = window, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        sequences = []
        for item_id, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in WORD.findall(text.lower())]
            sequences.append((item_id, words))
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: Items by the state that holds their windows; for a short item its only window and length.
        self.windows, self.short = {}, {}
        for item_id, words in sequences:
            size = min(window, len(words))
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= size:
                    held = self._holding(state, size)
                    if size == window:
                        self.windows.setdefault(held, set()).add(item_id)
                    else:
                        self.short.setdefault(held, {}).setdefault(size, set()).add(item_id)
        #: States from which following suffix links leads to a short item.
        self.leads_to_short = bytearray(len(self.next))
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.leads_to_short[state] = state > 0 and (state in self.short or self.leads_to_short[self.link[state]])

    def _add(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the strings through ``state`` alone, cut out of ``target``."""
        clone = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The state and length of the longest match that ends in ``word``."""
        while word not in self.next[state]:
            if not state:
                return 0, 0
            state = self.link[state]
            length = self.length[state]
        return self.next[state][word], length + 1

    def _holding(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a match ending in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Disjoint word ranges ``[first, end)`` inside any item window, and the items concerned."""
        known, step, window, leads = self.ids.get, self.step, self.window, self.leads_to_short
        state = length = 0
        spans: list[list[int]] = []
        items: set[str] = set()
        for at, word in enumerate(words):
            number = known(word)
            if number is None:
                state = length = 0
                continue
            state, length = step(state, length, number)
            longest = 0
            if length >= window:
                longest = length
                items |= self.windows[self._holding(state, window)]
            above = state
            while leads[above]:
                for size, found in self.short.get(above, {}).items():
                    if size <= length:
                        longest = max(longest, size)
                        items |= found
                above = self.link[above]
            if longest:
                first = at - longest + 1
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, at + 1])
        return spans, items


def _automata(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[ItemAutomaton]:
    """Automata over blocks of the items, so that a task holds a bounded number of item words."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).filter(F.col(text_col).isNotNull())
    for item_id, text in rows.toLocalIterator():
        count = len(WORD.findall(text.lower()))
        if block and size + count > AUTOMATON_WORDS:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += count
    yield ItemAutomaton(block, window)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and out[-1][1] >= first:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def find_item_text(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Each document's text, its other columns as ``others``, and what it shares with the items.

    Adds ``n_words``, ``spans`` (word and byte ranges inside an item's window, disjoint, in order) and
    ``items`` (ids as strings, sorted). Null and empty texts have no words; items without words never
    match; an item id that is null marks spans but is not listed. Repeated rows stay.
    """
    spark = docs.sparkSession
    rows = docs.select(other_columns(docs, text_col).alias("others"),
                       F.col(text_col).cast("binary").alias("text"), F.lit(0).alias("n_words"),
                       F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for automaton in _automata(items, item_id_col, item_text_col, window):
        # pickled with its class, which executors don't have
        shared = spark.sparkContext.broadcast(cloudpickle.dumps(automaton))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = pickle.loads(shared.value)
            for batch in batches:
                counts, spans, items = [], [], []
                earlier = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())
                for text, (old_spans, old_items) in zip(batch.column(1).to_pylist(), earlier):
                    text = (text or b"").lower()
                    words = WORD.findall(text)
                    found, ids = automaton.scan(words)
                    counts.append(len(words))
                    if found:
                        at = [m.span() for m in WORD.finditer(text)]
                        found += [[s["first_word"], s["first_word"] + s["n_words"]] for s in old_spans]
                        old_spans = [{"first_word": a, "n_words": b - a, "from_byte": at[a][0], "to_byte": at[b - 1][1]}
                                     for a, b in _merged(found)]
                    spans.append(old_spans)
                    items.append(sorted((ids - {None}) | set(old_items)) if ids else old_items)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(counts, pa.int32()),
                     pa.array(spans, batch.schema.field(3).type), pa.array(items, batch.schema.field(4).type)],
                    ["others", "text", "n_words", "spans", "items"])

        rows = rows.mapInArrow(run, rows.schema)
    return rows


def remove_item_text(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                     item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents without their contaminated spans; all rows and columns stay, clean texts unchanged."""
    found = find_item_text(docs, items, text_col, item_id_col, item_text_col, window)
    starts = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["to_byte"]))
    ends = F.concat(F.transform("spans", lambda s: s["from_byte"]), F.array(F.octet_length("text")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(F.col("text"), a + 1, b - a).cast("string"))
    cleaned = F.when(F.size("spans") == 0, F.col("text").cast("string")).otherwise(F.array_join(pieces, ""))
    return found.select(*with_text(docs, "others", text_col, F.when(F.col("text").isNotNull(), cleaned)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie inside a passage of the benchmark, and of which items."""
    found = find_item_text(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                           read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["n_words"])
    return found.select("others.doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


ship_by_value(__name__)
