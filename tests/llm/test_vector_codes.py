"""Vector codes equal those of a plain search over all codebook entries."""

import hashlib

import numpy as np
import pytest

from bookcurve.llm.vector_codes import EntrySearch, compress_vectors, embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_nearest(rows, book):
    gaps = ((rows[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
    return gaps.argmin(axis=1), gaps.min(axis=1)


@pytest.mark.parametrize("spread,size", [(3, 256), (100, 256), (4000, 70), (5, 1)])
def test_search_is_exact(spread, size):
    rng = np.random.default_rng(size)
    book = rng.integers(-spread, spread + 1, (size, 5))
    rows = np.concatenate((rng.integers(-2 * spread, 2 * spread + 1, (500, 5)), book, [[10 ** 6] * 5]))
    for found, wanted in zip(EntrySearch(book).nearest(rows), plain_nearest(rows, book)):
        assert (found == wanted).all()


def plain_codes(vectors):
    rows = np.floor(np.array(vectors, np.float64) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(rows, 4, axis=1):
        book = part[:256].copy()
        for _ in range(4):
            chosen, _ = plain_nearest(part, book)
            for entry in np.unique(chosen):
                own = part[chosen == entry]
                book[entry] = own.sum(axis=0) // len(own)
        chosen, error = plain_nearest(part, book)
        codes.append(chosen)
        errors = errors + error
        books.extend(book.ravel().tolist())
    text = ["".join(f"{c:02x}" for c in code) for code in zip(*codes)]
    return text, errors, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


def test_codes_equal_a_plain_fit(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (600, 12)).astype(np.float32).tolist()
    labels = [None if i % 7 == 0 else i % 5 for i in range(600)]
    odd = [(900, None, 1), (901, [1.0] * 11 + [None], 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, None), (904, [], 2)]
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels))]
    spark.createDataFrame(rows[::-1] + odd, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    text, errors, checksum = plain_codes(vectors)
    found = {row.vec_id: row for row in embedding_codes(spark, str(tmp_path)).collect()}
    assert sorted(found) == list(range(600))
    for i, row in found.items():
        assert (row.code, row.error, row.codebooks_sha256) == (text[i], errors[i], checksum)
        assert row.label_error == sum(e for e, label in zip(errors, labels) if label == labels[i])


def test_odd_tables(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA))[0].isEmpty()
    rows = [(1, [1.0] * 4, None)] * 3 + [(None, [2.0] * 4, 1), (5, [1.0] * 8, 1), (6, [3e38] * 4, 1)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert coded.count() == 5 and len(books) == 4
    assert all(row.error == 0 for row in coded.collect())
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 6, 1)], SCHEMA))
