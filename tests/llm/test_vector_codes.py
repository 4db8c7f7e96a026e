"""Vector codes against a plain search over all entries."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm.vector_codes import Codebooks, compress, decode, with_label_error


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """The same codes by comparing every part with every entry, in Python integers."""
    vectors = [(i, [math.floor(4096 * x) for x in v]) for i, v in sorted(rows)]
    width = len(vectors[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in vectors]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            mine = [nearest(v[p], p)[1] for v in cut]
            for n in range(len(books[p])):
                own = [v[p] for v, m in zip(cut, mine) if m == n]
                if own:
                    books[p][n] = [sum(c) // len(own) for c in zip(*own)]
    found = [[nearest(v[p], p) for p in range(parts)] for v in cut]
    return books, {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for (i, _), f in zip(vectors, found)}


@pytest.mark.parametrize("count", [3, 16, 300])
def test_codes_match_a_plain_search(spark, count):
    random = np.random.default_rng(count)
    rows = [(i, np.round(random.normal(size=32), 1).tolist()) for i in range(count)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("label", F.lit(1))
    codes, books = compress(df.repartition(3))
    expected_books, expected = plain_codes([(i, np.float32(v).astype(float).tolist()) for i, v in rows])
    assert books.entries.tolist() == expected_books
    got = {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()}
    assert got == expected
    vector = [math.floor(4096 * float(np.float32(x))) for x in rows[0][1]]
    assert sum((a - b) ** 2 for a, b in zip(decode(got[0][0], books), vector)) == got[0][1]


def test_the_tree_finds_the_lowest_of_equally_near_entries():
    random = np.random.default_rng(5)
    entries = random.integers(-3, 4, size=(1, 200, 2))  # far more entries than places: many ties
    points = random.integers(-4, 5, size=(500, 2))
    numbers, errors = Codebooks(entries).nearest(points)
    every = ((points[:, None] - entries[0][None]) ** 2).sum(axis=2)
    assert (numbers[:, 0] == every.argmin(axis=1)).all() and (errors[:, 0] == every.min(axis=1)).all()


def test_odd_vectors(spark):
    good = [0.5] * 8
    rows = [(1, good, 1), (1, good, 1), (2, None, 1), (3, [float("nan")] + good[1:], 1), (4, [None] + good[1:], None),
            (5, [float("inf")] + good[1:], 2), (6, [-0.5] * 8, None), (7, [], 3), (8, [1e30] * 8, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumns(
        {"code": F.lit("clash"), "error": F.lit("clash"), "vector": F.lit(0)})
    codes, _ = compress(df)
    got = sorted((r.vec_id, r.label, r.error, r.label_error) for r in with_label_error(codes).collect())
    assert got == [(1, 1, 0, 0), (1, 1, 0, 0), (6, None, 0, 0), (8, None, 0, 0)]


def test_no_vectors(spark):
    codes, books = compress(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"))
    assert books is None and with_label_error(codes).collect() == []
