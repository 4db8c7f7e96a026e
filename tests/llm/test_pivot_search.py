"""Pivot search against comparing every query with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import pivot_search
from tallyflow.llm.pivot_search import nearest, products


def every_pair(rows, k=5, every=10):
    vectors = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v in rows}
    out = []
    for q in sorted(vectors):
        if q % every == 0:
            found = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(found, start=1)]
    return out


@pytest.mark.parametrize("count, unit, step", [(3, False, 1), (600, True, 0), (600, False, 1)])
def test_finds_what_comparing_all_pairs_finds(spark, monkeypatch, count, unit, step):
    monkeypatch.setattr(pivot_search, "FIRST_VISITS", 2)
    random = np.random.default_rng(count)
    centres = random.normal(size=(6, 8))
    rows = []
    for i in range(count):
        v = centres[i % 6] + random.normal(size=8) * 0.2
        v = np.round(v, 1) if step else v  # rounded components make many equal scores
        rows.append((i, (v / np.linalg.norm(v) if unit else v).tolist()))
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4)
    got = nearest(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == every_pair(rows)


def test_bounds_hold_and_rule_out_annuli():
    random = np.random.default_rng(1)
    centres = random.normal(size=(20, 16)) * 300
    vectors = np.floor(centres[random.integers(20, size=3000)] + random.normal(size=(3000, 16)) * 20)
    pivots = pivot_search._pick_pivots(vectors[:500])
    distances = pivots.distances(vectors)
    own = distances.argmin(axis=1)
    away = distances[np.arange(3000), own]
    annulus = own * 8 + (away[:, None] >= pivots.rings[own]).sum(axis=1)
    number = np.unique(annulus)
    of = [annulus == a for a in number]
    annuli = pivot_search.Annuli(number, number // 8, *(np.array([f(x[o]) for o in of]) for f, x in (
        (np.min, away), (np.max, away), (np.max, (vectors**2).sum(axis=1)))))
    bounds, scores = annuli.bounds(vectors[:50], pivots), vectors[:50] @ vectors.T
    assert all((scores[:, o].max(axis=1) <= bounds[:, a]).all() for a, o in enumerate(of))
    fifth = np.sort(scores, axis=1)[:, -5]
    assert (bounds < fifth[:, None]).mean() > 0.3


def test_products_stay_exact_beyond_the_digits_of_a_double():
    q = np.array([[2**27, 1, 2**27]])
    assert products(q, q).tolist() == [[2**55 + 1]]


def test_odd_vectors(spark):
    good = [0.5, 0.25]
    rows = [(0, good), (0, good), (7, good), (7, good), (3, good), (4, None), (5, [None, 1.0]), (None, good),
            (6, [float("nan"), 1.0]), (10, [-1.0, float("inf")]), (20, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumns(
        {"score": F.lit("clash"), "vector": F.lit("clash"), "group": F.lit(0)})
    got = sorted(map(tuple, nearest(df, F.col("vec_id") % 10 == 0).collect()))
    same, other = 128**2 + 64**2, -256 * 128
    assert got == [(0, 1, 3, same), (0, 2, 7, same), (0, 3, 20, other),
                   (20, 1, 0, other), (20, 2, 3, other), (20, 3, 7, other)]


def test_no_vectors_and_no_queries(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert nearest(empty, F.col("vec_id") % 10 == 0).collect() == []
    one = spark.createDataFrame([(3, [1.0])], "vec_id bigint, embedding array<float>")
    assert nearest(one, F.col("vec_id") % 10 == 0).collect() == []
