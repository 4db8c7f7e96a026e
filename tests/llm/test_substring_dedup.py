"""Removed passages against a brute-force version, and components against union-find."""

import random
from collections import Counter

from tallyflow.llm import components, substring_dedup


def plain(rows, window=13):
    split = lambda t: (t or "").encode().split()
    first = {}
    for i, t, *_ in rows:
        w = split(t)
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = Counter()
    for i, t, *_ in rows:
        w = split(t)
        gone = {k + j for k in range(len(w) - window + 1) for j in range(window)
                if i is not None and first[tuple(w[k:k + window])] < i}
        out[i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    return out


def test_equals_brute_force(spark):
    rng = random.Random(1)
    some = lambda n, words="abcdefghij": " ".join(rng.choices(words, k=n))
    shared = [some(n) for n in (12, 13, 14, 30, 60)]
    texts = [None, "", "a b", "é " * 30, "x " * 13, "x " * 40]
    texts += ["\n".join(rng.sample(shared, 2) + [some(20)]) for _ in range(60)]
    texts += [shared[4]] * 20 + [some(300, "ab") for _ in range(10)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [(10, texts[50], "x"), (10, texts[10], "x"), (None, texts[12], "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, starts string").repartition(6)
    got = Counter(tuple(r) for r in substring_dedup.remove_repeats(docs).collect())
    assert got == plain(rows)
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_longer_windows_pass_more_levels(spark):
    assert substring_dedup.level_lengths(50) == [7, 13, 25, 50]
    rng = random.Random(2)
    passage = " ".join(rng.choices("abcdefghij", k=70))
    rows = [(i, " ".join(rng.choices("abcdefghij", k=30)) + " " + passage[:40 + 25 * i]) for i in range(5)]
    got = Counter(tuple(r) for r in substring_dedup.remove_repeats(
        spark.createDataFrame(rows, "doc_id bigint, text string"), 25).collect())
    assert got == plain(rows, 25)


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    parent = {n: n for link in links for n in link}
    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == sorted((n, root(n)) for n in linked)
