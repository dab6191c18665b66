"""Finding license notices in documents with MinHash bands over text windows.

Notices are compared as sets of five-word shingles. For each notice length, overlapping windows are laid
over a document so that one of them covers any place the notice can stand. Windows and notices that share
a MinHash value in some band are candidates; the number of bands follows from the smallest overlap that
still counts, so that a true match collides with probability ``COLLISION``. Exact containment decides.

Most documents share no shingle with any notice. They are found first by a word pair of every shingle, which
loses nothing: a match needs at least one whole shingle.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.llm.tables import read_table

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
COLLISION = 0.999
#: Notices by SPDX identifier: short ones, and passages of the license texts and of their usual file headers.
NOTICES = {
    "AGPL-3.0": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                "either version 3 of the License",
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "under the terms of the GNU General Public License as published by the Free Software Foundation; "
               "either version 2 of the License",
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License"],
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "LGPL-3.0": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                "either version 3 of the License",
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words; the outer transform makes Spark compute ``words`` only once."""
    def hashed(held: Column) -> Column:
        starts = F.when(F.size(held) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(held) - SHINGLE_WORDS + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                           lambda i: F.xxhash64(F.slice(held, i, SHINGLE_WORDS)))

    return F.flatten(F.transform(F.array(words), hashed))


def _bands(shingles: Column, bands: Column) -> Column:
    """``(band, value)`` of each MinHash of a shingle set."""
    return F.transform(F.sequence(F.lit(0), bands - 1), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, band))).alias("value")))


def window_plan(shingles: int) -> tuple[int, int, int]:
    """Window size and step in shingles for notices of ``shingles`` shingles, and the bands they need."""
    step = max(1, shingles // 2)
    size = shingles + step - 1
    shared = math.ceil(LEAST_CONTAINMENT * shingles)
    least = shared / (size + shingles - shared)
    return size, step, 1 if least == 1 else math.ceil(math.log(1 - COLLISION) / math.log(1 - least))


def needed_pairs(notices: list[list[str]]) -> list[tuple[str, str]]:
    """Neighbouring words of which every shingle of the notices holds a pair."""
    pairs: set[tuple[str, str]] = set()
    for words in notices:
        for start in range(len(words) - SHINGLE_WORDS + 1):
            shingle = words[start:start + SHINGLE_WORDS]
            own = list(zip(shingle, shingle[1:]))
            if not pairs.intersection(own):
                pairs.add(max(own, key=lambda pair: len(pair[0]) + len(pair[1])))
    return sorted(pairs)


def notice_texts(notices: dict[str, str | list[str]]) -> list[tuple[str, str]]:
    """``(identifier, text)`` for every notice."""
    return [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]


def find_notices(docs: DataFrame, notices: dict[str, str | list[str]] = NOTICES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, license, containment, first_word, found)`` for each notice that a document contains.

    ``first_word`` is the word number at which the first matching window begins and ``found`` counts the
    matching windows. Notices need five words at least. Null, empty and short texts contain none; rows that
    repeat an id are counted together. An empty table gives an empty result.
    """
    words = [(name, re.findall(r"[^\W_]+", text.lower())) for name, text in notice_texts(notices)]
    lengths = sorted({len(w) - SHINGLE_WORDS + 1 for _, w in words})
    if lengths[0] < 1:
        raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words")
    marks = needed_pairs([w for _, w in words])
    one = docs.sparkSession.range(1)
    known = one.select(F.inline(F.array(*[F.struct(F.lit(n).alias("license"), _shingles(F.array(*map(F.lit, w))).alias("wanted"))
                                          for n, w in words])))
    plans = {n: window_plan(n) for n in lengths}
    most = max(bands for _, _, bands in plans.values())
    signatures = known.select("license", "wanted", F.size("wanted").alias("length"), 
                              F.inline(_bands(F.col("wanted"), F.lit(most))))

    plan = F.array(*[F.struct(*map(F.lit, (n, *plans[n]))) for n in lengths])
    lower = F.lower(F.col(text_col))
    has_word = reduce(or_, [lower.contains(word) for word in sorted({max(pair, key=len) for pair in marks})])
    has_pair = lower.rlike("|".join(r"[^\p{L}\p{N}]+".join(pair) for pair in marks))
    rows = (docs.filter(has_word & has_pair)  # the cheap test comes first
            .select(F.col(id_col).alias("id"), _shingles(_words(F.col(text_col))).alias("shingles"))
            .filter(F.size("shingles") > 0)
            .select("id", "shingles", F.inline(plan).alias("length", "size", "step", "bands"))
            .select("id", "shingles", "length", "size", "bands",
                    F.explode(F.sequence(F.lit(1), F.size("shingles"), F.col("step"))).alias("start"))
            .select("id", "length", "start", "bands", F.slice("shingles", F.col("start"), F.col("size")).alias("window")))
    held = F.size(F.array_intersect("window", "wanted")) / F.size(F.array_distinct("wanted"))
    return (rows.select("id", "length", "start", "window", F.inline(_bands(F.col("window"), F.col("bands"))))
            .join(F.broadcast(signatures), ["length", "band", "value"])
            .select("id", "license", "start", held.alias("containment"))
            .filter(F.col("containment") >= LEAST_CONTAINMENT)
            .groupBy("id", "license").agg(F.max("containment").alias("containment"), F.min("start").alias("first_word"),
                                          F.count_distinct("start").alias("found")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_notices(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
