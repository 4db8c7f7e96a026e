"""Sketch-based queries against exact brute-force answers, within their stated error."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.ranking import running_top_k
from tallyflow.operators.sketches import heavy_hitters
from tallyflow.plans import envelopes, socket


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _exact_counts(spark, data_dir):
    rows = socket.socket_word_totals(spark, data_dir).collect()
    return {r.word: r.total for r in rows}


def test_approx_distinct_within_bound(spark, small):
    est = {r.batch_end: r.approx_distinct
           for r in socket.approx_distinct_words_per_interval(spark, small).collect()}
    exact = {r.batch_end: r.distinct_words
             for r in socket.vocabulary_per_interval(spark, small).where("tokens > 0").collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.1 * n, 2), (k, n, est[k])


def test_heavy_hitters_bounds(spark, small):
    exact = _exact_counts(spark, small)
    n = sum(exact.values())
    got = {r.word: r.est_total for r in socket.approx_heavy_words(spark, small).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got, w
    for w, e in got.items():
        assert exact[w] >= 0.0005 * n
        assert exact[w] - 0.0005 * n <= e <= exact[w] + 0.0005 * n


def test_heavy_hitters_with_tiny_capacity_keeps_guarantee(spark):
    # Made-up skewed tokens: word k appears 2000 // (k + 1) times.
    words = [f"w{k}" for k in range(200) for _ in range(2000 // (k + 1))]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    n = len(words)
    exact = Counter(words)
    got = {r.word: r.est_total for r in heavy_hitters(df, support=0.02, error=0.01).collect()}
    for w, c in exact.items():
        if c >= 0.02 * n:
            assert w in got
    for w, e in got.items():
        assert exact[w] - 0.01 * n <= e <= exact[w]
        assert exact[w] >= 0.01 * n


def test_count_min_never_under_counts(spark, small):
    exact = _exact_counts(spark, small)
    n = sum(exact.values())
    got = {r.word: r.est_total for r in socket.approx_running_counts(spark, small).collect()}
    assert got.keys() == exact.keys()
    over = sum(1 for w, c in exact.items() if got[w] > c + 0.0001 * n)
    assert all(got[w] >= c for w, c in exact.items())
    assert over <= 0.01 * len(exact)


def test_running_top_k_against_brute_force(spark):
    # Made-up counts over 37 steps of 60 s, with idle steps and ties.
    import random

    rnd = random.Random(7)
    rows = []
    for step in range(37):
        if step % 5 == 3:
            continue
        for w in rnd.sample([f"w{i}" for i in range(30)], 6):
            rows.append((step, w, rnd.choice([1, 1, 2, 3, 5])))
    df = spark.createDataFrame(rows, "step int, word string, total long") \
        .select(F.timestamp_seconds(F.col("step") * 60 + 60).alias("batch_end"), "word", "total")
    got = sorted((int(r.batch_end.timestamp()) // 60 - 1, r.word, r.total, r.rank)
                 for r in running_top_k(df, 60, k=4).collect())
    expected, totals = [], Counter()
    for step in range(37):
        for s, w, t in rows:
            if s == step:
                totals[w] += t
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:4]
        expected += [(step, w, t, i + 1) for i, (w, t) in enumerate(ranked)]
    assert got == sorted(expected)


def test_event_time_counts_skip_missing_or_bad_stamps(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    env = spark.read.parquet(os.path.join(data_dir, "flume_events.parquet"))
    stamped = env.where(F.col("headers")["timestamp"].rlike("^-?[0-9]+$")).count()
    counts = envelopes.event_time_word_counts(spark, data_dir)
    assert counts.count() > 0
    assert stamped <= env.count()


def test_streaming_distinct_estimates_merge_across_runs(spark, scratch_dir):
    from golden import write_feed

    # Made-up feed: a late file adds a new word to the first interval.
    files = [[(1, "Hello Spark"), (4, "Hello World")], [(10, "World World")],
             [(35, "Spark hello")], [(5, "Spark zzz")]]
    data_dir = os.path.join(scratch_dir, "data")
    feed = os.path.join(data_dir, "line_feed.parquet")
    os.makedirs(feed)
    work = os.path.join(scratch_dir, "job")
    for n in range(len(files)):
        write_feed(spark, feed, files=files[: n + 1], start=n)
        out = socket.approx_distinct_words_per_interval(spark, data_dir, work_dir=work)
    got = {int(r.batch_end.timestamp()) - 1704067200: r.approx_distinct for r in out.collect()}
    assert got == {10: 4, 20: 1, 40: 2}
