"""Toxicity: exact neighbours, and held-out accuracy on texts made up for the test."""

import random

import numpy as np

from tallyflow.llm import toxicity


def test_block_search_finds_the_nearest():
    rng = np.random.default_rng(0)
    vectors = [(np.sort(rng.choice(40, k, replace=False)), rng.integers(1, 5, k)) for k in rng.integers(0, 8, 500)]
    index = toxicity.Index(vectors, rng.integers(0, 2, 500).astype(float), list(range(500)), rng.random(40) + 0.1)
    dense = np.zeros((500, 40))
    for row, (t, c) in zip(dense, vectors):
        row[t] = index.unit(t, c)
    for t, c in vectors[:100]:
        query = np.zeros(40)
        query[t] = index.unit(t, c)
        best = np.sort(dense @ query)[::-1][:toxicity.NEIGHBOURS]
        got = [cosine for cosine, _ in index.nearest(t, c)]
        assert np.allclose(got, best[best > 0])


def test_held_out_accuracy(spark):
    rng = random.Random(0)
    rows = []
    for i in range(1500):
        toxic = i % 8 == 0
        words = rng.choices(["aa", "bb", "cc", "dd", "ee", "ff", "gg"], k=rng.randint(5, 60))
        # invented insults mark the toxic texts
        words += rng.choices(["zorp", "blig", "krump"], k=3) if toxic else []
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    odd = [(2000, None, None), (2001, "", 0), (None, "zorp", 1), (3, "again", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows + odd], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, y, 0) for i, _, y in rows + odd], "doc_id bigint, toxic int, quality int")
    got = toxicity.score(docs, labels.filter("doc_id % 5 != 0")).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    truth = {i: y for i, _, y in rows if i % 5 == 0}
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in got if r.doc_id in truth]) > 0.97
    assert toxicity.score(docs.limit(0), labels).count() == 0
    assert toxicity.score(docs, labels.limit(0)).filter("score >= 0.5").count() == 0


def test_every_text_that_shares_a_word_has_neighbours(spark):
    rows = [(1, "same words here", 0), (2, "same words there", 1), (3, "HERE!", None), (4, "same", None), (4, "same", None),
            (5, "elsewhere", None), (6, None, None)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id int, toxic int")
    got = [(r.doc_id, sorted(r.neighbours)) for r in toxicity.score(docs, labels).collect()]
    assert sorted(got) == [(1, [1, 2]), (2, [1, 2]), (3, [1]), (4, [1, 2]), (4, [1, 2]), (5, []), (6, [])]
