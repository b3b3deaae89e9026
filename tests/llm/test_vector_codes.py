import math
from collections import Counter

import numpy as np

from logsieve.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string"


def plain(rows):
    """Codes, errors and codebooks by direct distances, in plain Python integers."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = [[math.floor(256 * x) for x in r[1]] for r in rows]
    width = len(whole[0]) // 16
    books, codes, errors = [], [], []
    for part in range(16):
        pieces = [v[part * width : (part + 1) * width] for v in whole]
        book = [list(p) for p in pieces[:64]]

        def nearest(book=book, pieces=pieces):
            far = [[sum((x - y) ** 2 for x, y in zip(p, e, strict=True)) for e in book] for p in pieces]
            return [min(range(len(d)), key=lambda k, d=d: (d[k], k)) for d in far], [min(d) for d in far]

        for _ in range(2):
            at = nearest()[0]
            for k in set(at):
                own = [p for p, a in zip(pieces, at, strict=True) if a == k]
                book[k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
        at, error = nearest()
        books.append(book)
        codes.append(at)
        errors.append(error)
    total = [sum(e) for e in zip(*errors, strict=True)]
    by_label = Counter()
    for r, e in zip(rows, total, strict=True):
        by_label[r[2]] += e
    return {r[0]: (bytes(c), e, by_label[r[2]]) for r, c, e in zip(rows, zip(*codes, strict=True), total, strict=True)}, books


def found(vectors):
    codes, books = vector_codes.compress_vectors(vectors)
    return {r.vec_id: (bytes(r.code), r.error, r.label_error) for r in codes.collect()}, books


def made(n, width=32, seed=3):
    numbers = np.random.default_rng(seed).normal(0, 0.2, (n, width)).round(2)
    return [(i * 7 % n, [float(np.float32(x)) for x in v], [None, "", "a"][i % 3]) for i, v in enumerate(numbers)]


def test_codes_equal_direct_distances(spark):
    rows = made(300)
    rows += [(1000, None, "a"), (1001, [None] + [0.0] * 31, "a"), (1002, [math.nan] * 32, None), (1003, [math.inf] * 32, "a"), (1004, [], "a")]
    codes, books = found(spark.createDataFrame(rows, SCHEMA).repartition(5))
    want, want_books = plain(rows)
    assert codes == want
    assert books.tolist() == want_books


def test_fewer_vectors_than_entries_are_coded_without_loss(spark):
    rows = made(5)
    vectors = spark.createDataFrame(rows, SCHEMA)
    codes, books = vector_codes.compress_vectors(vectors)
    codes = {r.vec_id: np.frombuffer(r.code, np.uint8) for r in codes.collect()}
    back = vector_codes.decode_codes(np.stack([codes[r[0]] for r in rows]), books)
    assert back.tolist() == [[math.floor(256 * x) for x in r[1]] for r in rows]


def test_no_usable_vector(spark):
    for rows in ([], [(1, None, "a")]):
        assert found(spark.createDataFrame(rows, SCHEMA)) == ({}, None)


def test_other_lengths_repeats_and_huge_numbers(spark):
    rows = [(1, [0.5] * 20, "a"), (1, [0.5] * 20, "a"), (2, [0.5] * 16, "a"), (3, [3e38] * 20, "b")]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id, r.error) for r in codes.collect()) == [(1, 0), (1, 0), (3, 0)]
    assert books.shape == (16, 3, 2)


def test_job_returns_hex_codes(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    want, books = plain([tuple(r) for r in rows])
    got = jobs.compressed_embeddings(spark, sf_small).collect()
    assert {r.vec_id: (bytes.fromhex(r.code), r.error, r.label_error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {vector_codes.books_digest(np.array(books))}
