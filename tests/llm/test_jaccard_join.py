"""Near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np

from tallyflow.llm import jaccard_join
from tallyflow.llm.repeats import passes, repeated_filter


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    sets = [shingles(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (doc, *_) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(s), least[root(i)]) for i, ((doc, *_), s) in enumerate(zip(rows, sets)))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(9999)}"
    return " ".join(words)


def test_equals_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = [None, "", " \n", "a", "A", "a b", "a b c d e", "A  b c d e", "a b c d e f"]
    common = [word() for _ in range(60)]
    for size in (6, 9, 12, 20, 33, 50, 90, 150, 400):
        base = [word() for _ in range(size)]
        texts += [edited(rng, base, rng.randint(0, 1 + size // 40)) for _ in range(14)]
        texts += [" ".join(base[:size - d]) for d in range(min(size, 6))]
        texts += [" ".join(common + [word() for _ in range(size)]) for _ in range(6)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, set_id string").repartition(5)
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect())) == plain(rows)
    kept = jaccard_join.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in plain(rows)}
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_similar_sets_always_share_a_part():
    rng = np.random.default_rng(3)
    levels = rng.integers(0, 5, jaccard_join.LEVEL_CELLS).astype(np.uint8)
    for _ in range(3000):
        size = int(rng.integers(1, 120))
        common = rng.integers(0, 2**63, size, dtype=np.uint64)
        extra = rng.integers(0, 2**63, size // 4, dtype=np.uint64)
        cut = int(rng.integers(0, len(extra) + 1))
        a, b = (np.unique(np.concatenate([common, x])) for x in (extra[:cut], extra[cut:]))
        assert len(np.intersect1d(jaccard_join.part_keys(a, levels), jaccard_join.part_keys(b, levels)))


def test_bit_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (1, 7, 90, 5000):
        a, b = (np.unique(rng.integers(0, 2 * size, size, dtype=np.uint64)) for _ in "ab")
        bits = jaccard_join.bit_sketch(a) ^ jaccard_join.bit_sketch(b)
        assert sum(int(x).bit_count() for x in bits.view(np.uint64)) <= len(np.setxor1d(a, b))


def test_a_summary_takes_one_job_however_many_partitions_it_has(spark):
    context, partitions = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    hashes = spark.range(4000).selectExpr("xxhash64(id % 3000) hash")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    context.setJobGroup("summary", "summary")
    try:
        bits = repeated_filter(hashes)
        assert len(context.statusTracker().getJobIdsForGroup("summary")) == 1
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.enabled")
    repeated = np.array([r.hash for r in hashes.limit(1000).collect()], np.int64).view(np.uint64)
    assert passes(bits, repeated).all()
    assert 990 <= np.unpackbits(bits).sum() <= 1000
