"""Sliding-window counts against a plain count; the tokens are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from tallyflow.operators.counts import sliding_counts
from tallyflow.streaming.jobs import WINDOW_SCHEMA, read_window_counts
from tallyflow.streaming.sinks import write_batch

START = datetime(2024, 5, 6, tzinfo=timezone.utc)


def _tokens(spark, rows):
    return spark.createDataFrame(
        [(None if s is None else START + timedelta(seconds=s), sender, word) for s, sender, word in rows],
        "ts timestamp, sender string, word string")


@pytest.mark.parametrize("length, slide, offset", [(30, 10, 0), (30, 10, 3), (10, 10, 0), (25, 10, 0), (60, 5, 2),
                                                   (65, 5, 0)])
def test_sliding_counts_of_odd_rows(spark, length, slide, offset):
    rng = random.Random(length + slide)
    rows = [(rng.choice([0, 9.999999, 10, 55, 300, rng.uniform(0, 200), None]), rng.choice(["a", "b", None]),
             rng.choice(["x", "x", "X", "", None])) for _ in range(300)]
    rows += rows[:40]
    expected = Counter()
    for s, sender, word in rows:
        for end in range(-slide + offset, 600, slide) if s is not None else ():
            if end - length <= s < end:
                expected[sender, end, word] += 1
    found = sliding_counts(_tokens(spark, rows), length, slide, keys=["sender"], offset=offset)
    assert found.columns == ["sender", "window_end", "word", "total"]
    assert sorted(((r.sender, int(r.window_end.timestamp() - START.timestamp()), r.word, r.total)
                   for r in found.collect()), key=str) == sorted(((*k, n) for k, n in expected.items()), key=str)


def test_tokens_are_counted_before_they_are_copied_into_windows(spark):
    plan = sliding_counts(_tokens(spark, [(1, "a", "x")]), 30, 10)._jdf.queryExecution().executedPlan().toString()
    # the plan lists the last step first
    assert plan.rindex("Generate explode") < plan.rindex("Exchange")


def test_long_windows_keep_the_query_small(spark):
    plan = sliding_counts(_tokens(spark, [(1, "a", "x")]), "1 hour", "10 seconds")
    assert plan.count() == 360


def test_only_windows_of_several_micro_batches_are_added_up(spark, scratch_dir):
    output = os.path.join(scratch_dir, "windows")
    assert read_window_counts(spark, output).collect() == []
    part = spark.createDataFrame([(START, "x", 2), (START, None, 1)], WINDOW_SCHEMA)
    write_batch(part, 0, output)
    once = read_window_counts(spark, output)
    assert "Aggregate" not in once._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.total) for r in once.collect()} == {("x", 2), (None, 1)}
    write_batch(part, 1, output)
    assert {(r.word, r.total) for r in read_window_counts(spark, output).collect()} == {("x", 4), (None, 2)}
