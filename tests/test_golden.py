"""The golden stream: tables and streams give the results worked out by hand."""

from __future__ import annotations

import os

import pytest

from tallyflow.operators.counts import combined_counts, interval_counts, sliding_counts, word_totals
from tallyflow.operators.running import running_snapshots, running_totals
from tallyflow.operators.state import fold_keyed_state
from tallyflow.operators.tokens import tokenize
from tallyflow.sources.streams import stream_table
from tallyflow.sources.tables import LINE_FEED_SCHEMA
from tallyflow.streaming.jobs import (
    JobFolders,
    counting_job,
    joined_counting_job,
    running_job,
    sliding_job,
    sql_counting_job,
)

from golden import FILES, STATIC, as_seconds, feed_rows, write_feed

PER_BATCH = [(10, "Hello", 2), (10, "Spark", 1), (10, "World", 1), (20, "World", 2),
             (40, "Spark", 1), (40, "hello", 1)]
JOINED = [(10, "Hello", 5), (10, "World", 4), (20, "World", 5)]
SLIDING = [(10, "Hello", 2), (10, "Spark", 1), (10, "World", 1),
           (20, "Hello", 2), (20, "Spark", 1), (20, "World", 3),
           (30, "Hello", 2), (30, "Spark", 1), (30, "World", 3),
           (40, "Spark", 1), (40, "World", 2), (40, "hello", 1),
           (50, "Spark", 1), (50, "hello", 1), (60, "Spark", 1), (60, "hello", 1)]
RUNNING = [(10, "Hello", 2), (10, "Spark", 1), (10, "World", 1), (20, "World", 3),
           (40, "Spark", 2), (40, "hello", 1)]
SNAPSHOT = [(10, "Hello", 2), (10, "Spark", 1), (10, "World", 1),
            (20, "Hello", 2), (20, "Spark", 1), (20, "World", 3),
            (30, "Hello", 2), (30, "Spark", 1), (30, "World", 3),
            (40, "Hello", 2), (40, "Spark", 2), (40, "World", 3), (40, "hello", 1)]


@pytest.fixture()
def tokens(spark):
    return tokenize(spark.createDataFrame(feed_rows(), LINE_FEED_SCHEMA), "line", keep=("ts",))


@pytest.fixture()
def static(spark):
    lines = spark.createDataFrame([(s,) for s in STATIC.split("\n")], "line string")
    return word_totals(tokenize(lines, "line", keep=()))


def test_table_forms(tokens, static):
    counts = interval_counts(tokens, 10)
    assert as_seconds(counts.collect(), "batch_end") == PER_BATCH
    assert as_seconds(combined_counts(counts, static).collect(), "batch_end") == JOINED
    assert as_seconds(sliding_counts(tokens, 30, 10).collect(), "window_end") == SLIDING
    assert as_seconds(running_totals(counts).collect(), "batch_end") == RUNNING
    assert as_seconds(running_snapshots(counts, 10).collect(), "batch_end") == SNAPSHOT
    assert as_seconds(fold_keyed_state(counts).collect(), "batch_end") == RUNNING


@pytest.fixture()
def landed(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landed")
    os.makedirs(folder)
    write_feed(spark, folder)
    return folder


def _stream(spark, folder):
    return stream_table(spark, folder, "line_feed", max_files_per_trigger=1)


def test_stream_forms_over_three_micro_batches(spark, landed, scratch_dir, static):
    def run(name, fn):
        return fn(_stream(spark, landed), JobFolders.under(os.path.join(scratch_dir, name)))

    assert as_seconds(run("c", lambda s, f: counting_job(s, f, 10, preview_rows=0)).collect(),
                      "batch_end") == PER_BATCH
    assert as_seconds(run("q", lambda s, f: sql_counting_job(s, f, 10, show_rows=0)).collect(),
                      "batch_end") == PER_BATCH
    assert as_seconds(run("w", lambda s, f: sliding_job(s, f, 30, 10, preview_rows=0)).collect(),
                      "window_end") == SLIDING
    assert as_seconds(run("j", lambda s, f: joined_counting_job(s, static, f, 10, preview_rows=0))
                      .collect(), "batch_end") == JOINED
    assert as_seconds(run("r", lambda s, f: running_job(s, f, 10, preview_rows=0)).collect(),
                      "batch_end") == RUNNING


def test_running_job_starts_from_saved_totals(spark, landed, scratch_dir):
    def saved(session):
        return session.createDataFrame([("Hello", 100), ("unused", 7)], "word string, total bigint")

    out = running_job(_stream(spark, landed), JobFolders.under(os.path.join(scratch_dir, "s")),
                      10, initial=saved, preview_rows=0)
    expected = [(t, w, n + (100 if w == "Hello" else 0)) for t, w, n in RUNNING]
    assert as_seconds(out.collect(), "batch_end") == expected


def test_files_in_golden_stream_are_three():
    assert len(FILES) == 3
