"""The distributed manifest equals one that is folded level by level in plain Python."""

import zlib
from hashlib import sha256

from bookcurve.llm import merkle_manifest
from bookcurve.llm.merkle_manifest import manifest_versions, tampered_documents


def digest(text):
    return sha256(text.encode()).hexdigest()


def fold(nodes):
    """Root and, per node, its siblings on the way up."""
    proofs, groups, level = [""] * len(nodes), [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        parents, merged = [], []
        for a in range(0, len(level), 3):
            run = range(a, min(a + 3, len(level)))
            for k in run:
                for leaf in groups[k]:
                    proofs[leaf] += "".join(level[j] for j in run if j != k)
            parents.append(digest("".join(level[j] for j in run)))
            merged.append([leaf for k in run for leaf in groups[k]])
        level, groups = parents, merged
    return level[0], proofs


def expected(rows):
    """``{(source, id, leaf): (subroot, root, proof)}`` for distinct leaves."""
    by_source = {}
    for row_id, source, leaf, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2])):
        by_source.setdefault(source, []).append((row_id, leaf))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    folded = {s: fold([leaf for _, leaf in by_source[s]]) for s in order}
    root, above = fold([folded[s][0] for s in order])
    return {(s, *leaf): (folded[s][0], root, proof + above[i])
            for i, s in enumerate(order) for leaf, proof in zip(by_source[s], folded[s][1])}


def check(spark, rows):
    frame = spark.createDataFrame(rows, "id long, source string, leaf string, changed string")
    found = manifest_versions(frame.repartition(5)).collect()
    wanted = expected(rows)
    assert len(found) == len(rows)
    changed = {(s, i, leaf): new for i, s, leaf, new in rows}
    for row in found:
        proof = "".join(at.left + at.right for at in row.path)
        assert (row.subroot, row.root, proof) == wanted[row.source, row.id, row.leaf]
        assert row.version[0] == changed[row.source, row.id, row.leaf]
        assert (row.version[-1] == row.root) == (row.version[0] == row.leaf)
        assert len(row.version) == len(row.path) + 1


def test_versions_over_several_tiers(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", 1)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3)
    rows = [(i, source, digest(f"{source}{i}"), digest(f"{source}{i}" + "!" * (i % 2)))
            for source, size in (("b", 31), ("a", 9), (None, 10), ("é", 1), ("Z", 3)) for i in range(size)]
    check(spark, rows)


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a", digest("x"), digest("x")), (1, "a", digest("y"), digest("z")), (1, "a", digest("w"), digest("w")),
            (None, None, digest("v"), digest("v"))]
    check(spark, rows)
    twice = [(7, "a", digest("same"), digest("same"))] * 2
    found = manifest_versions(spark.createDataFrame(twice, "id long, source string, leaf string, changed string")).collect()
    assert [row.root for row in found] == [digest(digest("same") * 2)] * 2


def test_empty_table(spark):
    assert manifest_versions(spark.createDataFrame([], "id long, source string, leaf string, changed string")).isEmpty()


def test_tampered_documents(spark, tmp_path):
    texts = {1: "one\ntwo", 2: None, 3: "", 4: "no break", 5: "é\n\n", 6: "a\n", 7: "b\n"}
    rows = [(i, text, "en" if i % 2 else None, "s" if i < 5 else None, len(text) if text else None, "extra")
            for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, leaf string").write.parquet(
        f"{tmp_path}/documents.parquet")

    def leaf(i, text):
        fields = [i, "s" if i < 5 else None, "en" if i % 2 else None, len(texts[i]) if texts[i] else None, text]
        return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    for row in tampered_documents(spark, str(tmp_path)).collect():
        text = texts[row.doc_id]
        hit = zlib.crc32(str(row.doc_id).encode()) % 2 == 0 and "\n" in (text or "")
        assert row.leaf == leaf(row.doc_id, text)
        assert row.verified == (not hit) == (row.folded_root == row.root)
