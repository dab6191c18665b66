"""License notices against exact containment at every position."""

import re

from bookcurve.llm import license_scan as ls
from bookcurve.llm.tables import read_table


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def test_matches_every_position(spark, mid_dir):
    got = {(r.doc_id, r.license) for r in ls.document_licenses(spark, mid_dir).collect()}
    wanted = set()
    for doc in read_table(spark, mid_dir, "documents").collect():
        own = shingles(doc.text)
        for name, notice in ls.notice_texts(ls.NOTICES):
            need = set(shingles(notice))
            size = len(need)
            if any(len(need & set(own[i:i + size])) >= 0.8 * size for i in range(len(own) - size + 1)):
                wanted.add((doc.doc_id, name))
    assert wanted and got == wanted


def test_file_headers_and_license_texts(spark):
    """The usual openings, as they stand in files; related licenses are told apart."""
    gnu = ("This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public "
           "License as published by\n * the Free Software Foundation, either version {} of the License, or\n * (at your option)")
    texts = {"GPL-3.0": gnu.format("", 3), "GPL-2.0": gnu.format("", 2), "LGPL-3.0": gnu.format("Lesser ", 3),
             "AGPL-3.0": gnu.format("Affero ", 3),
             "MIT": "Copyright (c) 2020\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this "
                    "software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, "
                    "including without limitation the rights"}
    docs = spark.createDataFrame([(name, text) for name, text in texts.items()], "doc_id string, text string")
    assert {(r.id, r.license) for r in ls.find_notices(docs).collect()} == {(name, name) for name in texts}


def test_changed_word_and_odd_rows(spark):
    bsd = ls.NOTICES["BSD-3-Clause"]
    rows = [(1, "é " * 5000 + bsd.upper() + " x" * 5000, 1), (2, bsd.replace("following", "above"), 1), (3, None, 1),
            (4, "", 1), (5, "Released under the", 1), (None, "released -- UNDER the mit license.", 1),
            (None, "released -- UNDER the mit license.", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license int")
    got = {(r.id, r.license): r.containment for r in ls.find_notices(docs).collect()}
    assert got.keys() == {(1, "BSD-3-Clause"), (None, "MIT")} and set(got.values()) == {1.0}
    assert ls.find_notices(docs.limit(0)).count() == 0
