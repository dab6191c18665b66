"""Finding credentials in text, and linking the parts of credentials that stand close together.

Assignments, access identifiers and long hexadecimal strings are reported wherever they stand. Random
looking keys, service addresses and account names are weak evidence: they are reported only where a part that
completes them lies within ``SCOPE`` characters of the same text, which an interval join of the parts finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.llm.tables import materialize, read_table

SCOPE = 500
#: Kind, pattern, the group whose length counts, and its least length.
STRONG = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}+", 0, 32),
]
WEAK = [
    ("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", r"""https?://[^\s"'<>]+""", 0, 12),
    ("account", r"""(?i:client_?id|user(?:_?name)?|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 1, 3),
]
#: What completes a weak part.
COMPLETED_BY = {"key": ["access"], "endpoint": ["assign", "access"], "account": ["assign"]}
KINDS = [kind for kind, *_ in STRONG + WEAK]
SPANS = "array<struct<start:int,place:int,end:int>>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches, left to right and without overlap, in code points.

    The text between the matches and the matches themselves, measured in turn, give the positions. Appending
    copies a list, so the matches are taken in blocks of about the square root of their number.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), counted.alias("counted"))

    def state(at: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), spans.alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.alias("end"))
        long = F.length(part["counted"]) >= least
        return state(end, F.when(long, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]))

    def in_blocks(parts: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(parts))).cast("int")

        def add_block(so_far: Column, first: Column) -> Column:
            return F.aggregate(F.slice(parts, first, size), state(so_far["at"], F.array().cast(SPANS)), add,
                               lambda block: state(block["at"], F.array_append(so_far["spans"], block["spans"])))

        return F.aggregate(F.sequence(F.lit(1), F.size(parts), size), state(F.lit(0), F.array().cast(f"array<{SPANS}>")),
                           add_block, lambda blocks: F.flatten(blocks["spans"]))

    # A lambda's argument is computed once, however often its body reads it.
    spans = F.get(F.transform(F.array(parts), in_blocks), F.lit(0))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind, joined with commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["place"]], s["start"], s["end"])), ",")


def linked_weak_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak ones of ``parts(row, start, place, end)`` that have a completing part in their scope.

    Parts meet in stretches of ``scope`` characters, so a long text with many parts is spread over many keys.
    A part of any length counts in every stretch that it touches.
    """
    stretch = F.floor(F.col("start") / scope)
    needs = F.create_map(*[x for kind, others in COMPLETED_BY.items()
                           for x in (F.lit(KINDS.index(kind)), F.array(*[F.lit(KINDS.index(o)) for o in others]))])
    weak = parts.filter(F.col("place") >= len(STRONG)).withColumn(
        "stretch", F.explode(F.sequence(stretch - 1, F.floor(F.col("end") / scope) + 1)))
    strong = (parts.filter(F.col("place") < len(STRONG))
              .withColumn("stretch", F.explode(F.sequence(stretch, F.floor(F.col("end") / scope))))
              .select("row", "stretch", *[F.col(c).alias(f"other_{c}") for c in ("start", "place", "end")]))
    near = (F.col("other_start") <= F.col("end") + scope) & (F.col("start") <= F.col("other_end") + scope)
    complete = F.array_contains(needs[F.col("place")], F.col("other_place"))
    return (weak.join(strong, (weak["row"] == strong["row"]) & (weak["stretch"] == strong["stretch"]) & near & complete,
                      "left_semi").select("row", "start", "place", "end").distinct())


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``strong`` spans, and ``spans`` with the linked weak ones added.

    A span holds its start, its kind's place in ``KINDS`` and its end. Null and empty texts have none.
    Repeated rows stay and get equal spans; null ids are kept. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    both = lambda kinds: F.concat(*[_spans(text, *kind) for kind in kinds])
    found = materialize(docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row"),
                                    both(STRONG).alias("strong"), both(WEAK).alias("weak")), "secrets")
    parts = found.filter("size(weak) > 0 and size(strong) > 0").select("row", F.inline(F.concat("strong", "weak")))
    linked = linked_weak_parts(parts).groupBy("row").agg(F.collect_list(F.struct("start", "place", "end")).alias("linked"))
    return found.join(linked, "row", "left").select(
        "id", "strong", F.concat("strong", F.coalesce("linked", F.array().cast(SPANS))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda place: F.size(F.filter("strong", lambda s: s["place"] == place)).cast("long")
    return found.select(F.col("id").alias("doc_id"), *[count(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(STRONG)],
                        F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
