"""User-defined keyed state, on tables and on streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyflow.operators.state import fold_keyed_state, running_total
from tallyflow.sources.streams import stream_table
from tallyflow.streaming.folding import folding_job
from tallyflow.streaming.jobs import JobFolders

from golden import as_seconds, write_feed
from test_golden import RUNNING


def test_custom_fold_on_table(spark):
    def capped_fold(value, state):
        """A made-up fold: running count that forgets a word once it reaches 3."""
        total = int(value) + (state or 0)
        return None if total >= 3 else total

    rows = [(10, "a", 1), (20, "a", 1), (30, "a", 2), (40, "a", 1), (10, "b", 5)]
    df = spark.createDataFrame(rows, "t int, word string, total long") \
        .select(F.timestamp_seconds(F.col("t") + 1704067200).alias("batch_end"), "word", "total")
    got = as_seconds(fold_keyed_state(df, capped_fold).collect(), "batch_end")
    # a: 1, 2, removed at 4 (>= 3), then starts again at 1; b: removed at once
    assert got == [(10, "a", 1), (20, "a", 2), (40, "a", 1)]


def test_stream_fold_matches_running_totals(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    write_feed(spark, landed)
    stream = stream_table(spark, landed, "line_feed", max_files_per_trigger=1)
    got = folding_job(stream, JobFolders.under(os.path.join(scratch_dir, "job")), 10, running_total, "running bigint")
    assert as_seconds(got.drop("total").withColumnRenamed("running", "total").collect(), "batch_end") == RUNNING


def test_a_fold_with_a_state_of_several_types_is_right_for_late_lines(spark, scratch_dir):
    def latest(value, state, end):
        """A made-up fold: the intervals seen, their text, and a reset after three of them."""
        seen, text = state or (0, "")
        return None if seen == 3 else (seen + 1, f"{text}{value}@{end % 1000};")

    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    folders = JobFolders.under(os.path.join(scratch_dir, "job"))
    # the third file is late: it fills an idle interval and adds to the first one
    files = [[(1, "a a")], [(21, "a")], [(2, "a"), (11, "a a")], [(31, "a b"), (41, "a")]]
    for n in range(len(files)):
        write_feed(spark, landed, files=files[:n + 1], start=n)
        got = folding_job(stream_table(spark, landed, "line_feed"), folders, 10, latest, "seen int, text string")
    rows = sorted((r.word, int(r.batch_end.timestamp()) - 1704067200, r.total, r.seen, r.text) for r in got.collect())
    assert rows == [("a", 10, 3, 1, "3@210;"), ("a", 20, 2, 2, "3@210;2@220;"), ("a", 30, 1, 3, "3@210;2@220;1@230;"),
                    ("a", 40, 1, None, None), ("a", 50, 1, 1, "1@250;"), ("b", 40, 1, 1, "1@240;")]
