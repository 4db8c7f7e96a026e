"""Quality counts against plain Python, and the outlier verdict on texts made for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyflow.llm import quality

SCHEMA = "doc_id int, text string, lang string, source string, distance string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    failed = len(words) < 20 or 100 * len(hit) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit), failed)


def prose(rng, n):
    # made-up words stand in for prose
    return " ".join("".join(rng.choices("abcdeiou", k=rng.randint(2, 9))) for _ in range(n))


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    odd = [None, "", " \n\t ", "one", "a b\na b\n\n \na b", "w " * 40, "é☃ x\x0by " * 9,
           "a b c d e f g h " * 2, "x" + " y z q w e r t u i o p" * 3, "a b " * 21]
    clean = [prose(rng, rng.randint(25, 300)) for _ in range(300)]
    junk = [" ".join(w + "###" for w in prose(rng, 80).split()),
            " ".join(w for w in prose(rng, 12).split() for _ in range(6))]
    texts = odd + clean + junk
    rows = [(i, t, None if i % 7 == 0 else "en", "s", "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert tuple(got[i])[1:7] == plain_counts(t), (t, got[i])
        assert not (got[i].base_failed and got[i].kept)
    first = len(odd)
    assert all(got[i].kept for i in range(first, first + len(clean)))
    assert not any(got[i].kept for i in range(first + len(clean), len(texts)))


def plain_distances(rows):
    """Distances by the same steps in NumPy; ``rows`` are (group, statistics)."""
    floor = np.diag(np.array(list(quality.STATISTICS.values())) ** 2)
    at = lambda x, p: np.sort(x, axis=0)[max(0, math.ceil(p * len(x)) - 1)]
    moments = lambda x: (x.mean(axis=0), np.cov(x.T, bias=True) * quality.CORE_FACTOR)
    away = lambda x, m, c: np.einsum("ij,jk,ik->i", x - m, np.linalg.inv(c + floor), x - m)

    def estimate(x):
        ends = []
        for m, c in ((at(x, 0.5), 0 * floor), (at(x, 0.5), np.diag(((at(x, 0.75) - at(x, 0.25)) / 1.349) ** 2)), moments(x)):
            for _ in range(quality.REFINEMENTS):
                d = away(x, m, c)
                m, c = moments(x[d <= at(d, quality.CORE_SHARE)])
            ends.append((np.linalg.det(c + floor), m, c))
        return min(ends, key=lambda e: e[0])[1:]

    every = np.array([x for _, x in rows])
    common, out = estimate(every), []
    for group, x in rows:
        own = np.array([y for g, y in rows if g == group])
        share = len(own) / (len(own) + quality.COMMON_ROWS)
        m, c = (share * a + (1 - share) * b for a, b in zip(estimate(own), common))
        out.append(away(np.array([x]), m, c)[0])
    return out


def test_distances_equal_numpy(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(20, 200)) + rng.choice(["", " # * |", "\na b\na b", " so so"]) * rng.randint(0, 9)
             for _ in range(150)]
    rows = [(i, t, "en", "large" if i % 5 else "small", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    prepared = quality._prepared(quality._counted(docs, F.col("doc_id"))).filter("not base_failed")
    usable = sorted((r.doc_id, r.group, [r[n] for n in quality.STATISTICS]) for r in prepared.collect())
    expected = dict(zip((i for i, _, _ in usable), plain_distances([(g, np.array(x)) for _, g, x in usable])))
    got = {r.doc_id: r.distance for r in quality.judge(docs).collect() if not r.base_failed}
    assert got.keys() == expected.keys() and len(got) > 100
    assert all(math.isclose(got[i], expected[i], rel_tol=1e-6) for i in got)


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0
