"""Removing passages that repeat across or within documents, by winnowing over line hashes.

A text is cut into short lines: at line breaks and after punctuation marks. From every line on, the next
lines with at least ``PHRASE_WORDS`` words form a phrase. Of all phrases that end within
``RUN_WORDS`` words, the one with the smallest hash is kept as a fingerprint, so any repeated run of
``RUN_WORDS`` words or more holds at least one fingerprint that all its copies share.

Every copy of a fingerprint is joined with the first position of it, by document id and line. The
match is extended line by line in both directions, and the resulting runs of ``RUN_WORDS`` words or
more are deleted from the later documents. The first copy of every line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookcurve.llm.tables import other_columns, read_table, with_text
from bookcurve.tasks import ship_by_value

PHRASE_WORDS = 12
RUN_WORDS = 24
#: Words on either side of a fingerprint within which the next one of the same run begins.
REACH = RUN_WORDS - PHRASE_WORDS
#: Kinds of bytes: line breaks, blanks, other white space and marks; a mark and the blanks after it end a line.
KINDS = np.zeros(256, np.uint8)
for number, group in enumerate((b"\n", b" \t", b"\r\x0b\x0c", b".!?,;:"), start=1):
    KINDS[list(group)] = number
BREAK, BLANK, WHITE, MARK = 1, 2, 3, 4
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Lines:
    """The lines of some texts: their hashes, running word counts and phrases."""

    def __init__(self, texts: list[bytes]):
        whole = b"\0".join([*texts, b""])
        ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        kinds = KINDS[np.frombuffer(whole, np.uint8)]
        white = (kinds > 0) & (kinds < MARK)
        white[ends] = True
        first_letters = np.flatnonzero(~white & np.concatenate(([True], white[:-1])))
        last_letters = np.flatnonzero(~white[:-1] & white[1:])
        breaks, blanks = kinds == BREAK, np.concatenate(([False], kinds == BLANK))
        runs = np.flatnonzero(blanks[1:] & ~blanks[:-1]), np.flatnonzero(blanks[1:-1] & ~blanks[2:]) + 1
        cut = np.concatenate(([False], breaks[:-1] & ~breaks[1:]))
        for places in (starts, ends, runs[1][(kinds[runs[0] - 1] == MARK) & (runs[0] > 0)]):
            cut[places] = True
        cuts = np.flatnonzero(cut)
        cut[ends] = False
        inside = np.flatnonzero(cut[cuts[:-1]])
        self.begin, self.finish = cuts[inside], cuts[inside + 1]
        word, next_word = np.searchsorted(first_letters, self.begin), np.searchsorted(first_letters, self.finish)
        filled = np.flatnonzero(next_word > word)
        self.hashes = np.full(len(inside), xxhash.xxh3_64_intdigest(b""), np.uint64)
        self.hashes[filled] = [xxhash.xxh3_64_intdigest(whole[i:j]) for i, j in zip(
            first_letters[word[filled]].tolist(), (last_letters[next_word[filled] - 1] + 1).tolist())]
        self.short = self.hashes.astype("<u4")
        self.words = np.concatenate(([0], np.cumsum(next_word - word)))
        self.text = np.searchsorted(starts, self.begin, "right") - 1
        self.start, self.end = np.searchsorted(self.text, self.text), np.searchsorted(self.text, self.text, "right")
        #: The line after the phrase that begins with each line.
        self.phrase_end = np.searchsorted(self.words, self.words[:-1] + PHRASE_WORDS)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """First lines of the chosen phrases, and the phrases' hashes."""
        at = np.flatnonzero(self.phrase_end <= self.end)
        if not len(at):
            return at, self.hashes[:0]
        ends, phrase = self.phrase_end[at], self.hashes[at]
        for step in range(1, int((ends - at).max())):
            more = at + step < ends
            phrase[more] = phrase[more] * MULTIPLIER + self.hashes[at[more] + step]
        own = np.arange(len(at))
        last = np.searchsorted(self.words[ends], self.words[at] + RUN_WORDS, "right") - 1
        last = np.maximum(np.minimum(last, np.searchsorted(at, self.end[at]) - 1), own)
        best = own.copy()
        for step in range(1, int((last - own).max()) + 1):
            more = own[own + step <= last]
            better = more[phrase[more + step] < phrase[best[more]]]
            best[better] = better + step
        chosen = np.unique(best)
        return at[chosen], phrase[chosen]

    def phrase(self, first: int) -> int | None:
        """Hash of the phrase that begins with a line, as a signed number; None where no phrase does."""
        if first >= len(self.hashes) or self.phrase_end[first] > self.end[first]:
            return None
        value = self.hashes[first:first + 1].copy()
        for other in self.hashes[first + 1:self.phrase_end[first]]:
            value = value * MULTIPLIER + other
        return int(value.view(np.int64)[0])

    def around(self, at: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Short hashes of the lines before and after phrases, as far as the next fingerprint can be."""
        ends, packed = self.phrase_end[at], self.short.tobytes()
        before = np.maximum(np.searchsorted(self.words, self.words[at] - REACH, "right") - 1, self.start[at])
        after = np.minimum(np.searchsorted(self.words, self.words[ends] + REACH), self.end[at])
        cut = lambda a, b: [packed[4 * i:4 * j] for i, j in zip(a.tolist(), b.tolist())]
        return cut(before, at), cut(ends, np.maximum(after, ends))


def without_runs(text: bytes, matches: list[dict]) -> tuple[bytes, int]:
    """The text without its repeated runs, and the number of words removed.

    Matches found in another text of the same id are left out: this text has another phrase at their line.
    """
    lines = Lines([text])
    size, short = len(lines.short), lines.short.tolist()
    repeated = np.zeros(size, bool)
    for match in matches:
        first = match["line"]
        if lines.phrase(first) != match["print"]:
            continue
        end = int(lines.phrase_end[first])
        for known in np.frombuffer(match["before"], "<u4")[::-1].tolist():
            if not first or short[first - 1] != known:
                break
            first -= 1
        for known in np.frombuffer(match["after"], "<u4").tolist():
            if end == size or short[end] != known:
                break
            end += 1
        repeated[first:end] = True
    edges = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8)))
    kept, at, removed = [], 0, 0
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        count = int(lines.words[end] - lines.words[first])
        if count >= RUN_WORDS:
            kept.append(text[at:lines.begin[first]])
            at, removed = lines.finish[end - 1], removed + count
    return b"".join([*kept, text[at:]]), removed


def _fingerprint_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(print, id, line, before, after)`` for the chosen phrases of all documents that have an id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                lines = Lines(part.column(1).to_pylist())
                at, phrase = lines.fingerprints()
                before, after = lines.around(at)
                own = lines.text[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(phrase.view(np.int64)), part.column(0).take(pa.array(own)),
                     pa.array((at - lines.start[at]).astype(np.int32)), pa.array(before, pa.binary()),
                     pa.array(after, pa.binary())], ["print", "id", "line", "before", "after"])

    narrow = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
              .filter("id is not null and text is not null"))
    id_type = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"print long, id {id_type}, line int, before binary, after binary")


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         removed_col: str | None = None) -> DataFrame:
    """All documents, without runs of ``RUN_WORDS`` words or more that stand earlier in the corpus.

    Rows and columns stay; ``removed_col`` adds the number of words removed. A document whose whole
    text stands earlier keeps its row with an empty text. Null and short texts and rows without an id
    are left as they are, and so are rows that repeat an earlier row's id and text, since both name the
    same position. An empty table gives an empty result.
    """
    prints = _fingerprint_rows(docs, id_col, text_col)
    first = prints.groupBy("print").agg(F.min(F.struct("id", "line", "before", "after")).alias("first"))
    later = (prints.select("print", "id", "line").join(first, "print")
             .filter("id <> first.id or line <> first.line")
             .groupBy("id").agg(F.collect_list(F.struct("line", "print", "first.before", "first.after")).alias("matches")))
    rows = (docs.select(other_columns(docs, text_col).alias("others"), F.col(id_col).alias("key"),
                        F.col(text_col).cast("binary").alias("text"))
            .join(later, F.col("key") == F.col("id"), "left").select("others", "text", "matches"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, matched = batch.column(1), batch.column(2).is_valid()
            cut = [without_runs(*pair) for pair in zip(texts.filter(matched).to_pylist(),
                                                       batch.column(2).filter(matched).to_pylist())]
            removed = np.zeros(len(batch), np.int64)
            removed[matched.to_numpy(zero_copy_only=False)] = [n for _, n in cut]
            texts = pc.replace_with_mask(texts, matched, pa.array([t for t, _ in cut], texts.type))
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, pa.array(removed)], ["others", "text", "removed"])

    kept = [field for field in rows.schema.fields if field.name != "matches"]
    cleaned = rows.mapInArrow(run, T.StructType([*kept, T.StructField("removed", T.LongType())]))
    columns = with_text(docs, "others", text_col, F.col("text").cast("string"))
    return cleaned.select(*columns, *([F.col("removed").alias(removed_col)] if removed_col else []))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that stand earlier in the corpus, and the words removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs, removed_col="removed_words")


ship_by_value(__name__)
