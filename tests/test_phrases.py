"""Phrases and known phrases in lines, against a plain search; all lines are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

from tallyflow.operators.phrases import known_phrases, phrase_totals, with_lift


def test_every_phrase_is_found_with_its_overlaps(spark):
    rng = random.Random(5)
    text = lambda most: " ".join(rng.choice(["a", "b", "A", "é", ""]) for _ in range(rng.randint(0, most)))
    lines = [(i, text(40)) for i in range(300)] + [(300, None), (301, "a " * 70)]
    phrases = [text(9) for _ in range(200)] + [None, "a " * 33, "b"]
    expected = []
    for phrase in {tuple((p or "").split()) for p in phrases} - {()}:
        for key, line in lines:
            words = tuple((line or "").split())
            n = sum(words[i:i + len(phrase)] == phrase for i in range(len(words)))
            if n:
                expected.append((key, " ".join(phrase), n))
    found = known_phrases(spark.createDataFrame(lines, "line_id bigint, line string"),
                          spark.createDataFrame([(p,) for p in phrases], "phrase string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_long_lines_are_not_cut_at_every_length_of_a_phrase(spark):
    """Cutting out each run of words would make ten billion words of this one line."""
    words = [f"w{i}" for i in range(20_000)]
    phrases = [(" ".join(words[n:2 * n]),) for n in range(1, 1001)]
    found = known_phrases(spark.createDataFrame([(1, " ".join(words))], "line_id bigint, line string"),
                          spark.createDataFrame(phrases, "phrase string"))
    assert found.where("occurrences = 1").count() == 1000


def test_lift_of_odd_and_repeated_lines(spark):
    lines = [None, "", "   ", "a", "a b", "a b", " a  b ", "b a b"]
    pairs = Counter(p for line in lines if line for words in [line.rstrip(" ").split(" ")] for p in pairwise(words))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    rows = with_lift(phrase_totals(spark.createDataFrame([(line,) for line in lines], "line string"))).collect()
    assert {(r.first_word, r.second_word): (r.total, r.lift) for r in rows} == {
        (a, b): (n, n * pairs.total() / (first[a] * second[b])) for (a, b), n in pairs.items()}
    assert len(rows) == len(pairs)


def test_phrases_are_counted_once_for_all_their_totals(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows beforehand what is reused
    try:
        lines = spark.createDataFrame([("a b a",)], "line string")
        plan = with_lift(phrase_totals(lines))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Generate explode") == 1
