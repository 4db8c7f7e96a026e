"""Stopping, adding input and restarting, and replaying a batch whose commit
was lost, give the same results as one unbroken run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.tokens import tokenize
from tallyflow.sources.streams import MAX_BATCH_BYTES, stream_table
from tallyflow.sources.tables import LINE_FEED_SCHEMA
from tallyflow.streaming import jobs
from tallyflow.streaming.jobs import (
    JobFolders, append_lines_job, append_table, counting_job, dedup_counting_job, running_job,
    sliding_job, token_folders_job)
from tallyflow.streaming.merge import merge_job

from golden import FILES, as_seconds, write_feed
from test_golden import PER_BATCH, RUNNING, SLIDING


def _stream(spark, folder):
    return stream_table(spark, folder, "line_feed", max_files_per_trigger=1)


def _drop_last_commit(checkpoint):
    """Make the last micro-batch look uncommitted, as after a crash inside its write."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _restart_twice(spark, scratch_dir, job, time_col):
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    folders = JobFolders.under(os.path.join(scratch_dir, "job"))
    write_feed(spark, landed, files=FILES[:1])
    job(_stream(spark, landed), folders)
    _drop_last_commit(folders.checkpoint)
    write_feed(spark, landed, start=1)
    first = as_seconds(job(_stream(spark, landed), folders).collect(), time_col)
    _drop_last_commit(folders.checkpoint)
    again = as_seconds(job(_stream(spark, landed), folders).collect(), time_col)
    return first, again


def test_counts_resume_without_loss_or_doubles(spark, scratch_dir):
    a, b = _restart_twice(spark, scratch_dir,
                          lambda s, f: counting_job(s, f, 10, preview_rows=0), "batch_end")
    assert a == PER_BATCH and b == PER_BATCH


def test_windows_resume_without_loss_or_doubles(spark, scratch_dir):
    a, b = _restart_twice(spark, scratch_dir,
                          lambda s, f: sliding_job(s, f, 30, 10, preview_rows=0), "window_end")
    assert a == SLIDING and b == SLIDING


def test_running_totals_survive_restarts(spark, scratch_dir):
    a, b = _restart_twice(spark, scratch_dir,
                          lambda s, f: running_job(s, f, 10, preview_rows=0), "batch_end")
    assert a == RUNNING and b == RUNNING


def test_merge_never_adds_a_file_twice(spark, scratch_dir):
    a, b = _restart_twice(spark, scratch_dir, lambda s, f: merge_job(s, f, 10), "batch_end")
    assert a == PER_BATCH and b == PER_BATCH


def test_new_folder_starts_from_zero(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    write_feed(spark, landed)
    one = running_job(_stream(spark, landed), JobFolders.under(os.path.join(scratch_dir, "a")), 10,
                      preview_rows=0)
    two = running_job(_stream(spark, landed), JobFolders.under(os.path.join(scratch_dir, "b")), 10,
                      preview_rows=0)
    assert as_seconds(one.collect(), "batch_end") == as_seconds(two.collect(), "batch_end") == RUNNING


@pytest.mark.parametrize("order", [["ts"], []])
def test_copies_after_a_restart_still_count_once(spark, scratch_dir, order):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)

    def land(n, rows):
        data = [(lid, base + dt.timedelta(seconds=s), "peer:1", line, f"f{n}", base)
                for lid, s, line in rows]
        tmp = os.path.join(landed, f"_tmp_{n}")
        spark.createDataFrame(data, LINE_FEED_SCHEMA).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(landed, f"feed-{n}.parquet"))

    def run():
        stream = _stream(spark, landed).select("ts", "line", "line_id")
        out = dedup_counting_job(stream, JobFolders.under(os.path.join(scratch_dir, "job")), 10,
                                 ["line_id"], order, preview_rows=0)
        return as_seconds(out.collect(), "batch_end")

    # Made-up lines: line 1 is re-sent in the same file and again after the restart.
    land(0, [(1, 1, "a b"), (1, 1, "a b"), (2, 3, "b")])
    assert run() == [(10, "a", 1), (10, "b", 2)]
    land(1, [(1, 1, "a b"), (3, 12, "a")])
    _drop_last_commit(os.path.join(scratch_dir, "job", "checkpoint"))
    assert run() == [(10, "a", 1), (10, "b", 2), (20, "a", 1)]


def test_interval_folders_replace_on_replay(spark, scratch_dir):
    from collections import Counter

    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    folders = JobFolders.under(os.path.join(scratch_dir, "job"))
    write_feed(spark, landed, files=FILES[:1])
    token_folders_job(_stream(spark, landed), folders, 10)
    _drop_last_commit(folders.checkpoint)
    write_feed(spark, landed, start=1)
    out = token_folders_job(_stream(spark, landed), folders, 10)
    got = Counter((int(r.batch_end.timestamp()) - 1704067200, r.word) for r in out.collect())
    expected = Counter()
    for t, w, n in PER_BATCH:
        expected[(t, w)] += n
    assert got == expected
    intervals = {d for d in os.listdir(folders.of_run(spark)) if d.startswith("interval=")}
    assert intervals == {f"interval={1704067200 + t}" for t in (10, 20, 40)}


def _land(spark, landed, n, rows):
    """Land made-up feed rows ``(line_id, seconds, line)`` as file ``n``."""
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i, base + dt.timedelta(seconds=s), "peer:1", line, "same-file", base) for i, s, line in rows]
    tmp = os.path.join(landed, f"_tmp_{n}")
    spark.createDataFrame(data, LINE_FEED_SCHEMA).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(landed, f"feed-{n}.parquet"))


def test_late_lines_raise_later_totals_and_merge_into_counts(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    jobs = {name: JobFolders.under(os.path.join(scratch_dir, name)) for name in ("running", "merge")}
    steps = [[(1, 1, "a"), (2, 11, "a")], [(3, 3601, "a")], [(4, 21, "a")]]
    for n, rows in enumerate(steps):
        _land(spark, landed, n, rows)
        running = running_job(_stream(spark, landed), jobs["running"], 10, preview_rows=3)
        merged = merge_job(_stream(spark, landed), jobs["merge"], 10)
    assert as_seconds(running.collect(), "batch_end") == [
        (10, "a", 1), (20, "a", 2), (30, "a", 3), (3610, "a", 4)]
    # all steps name the same landed file
    assert as_seconds(merged.collect(), "batch_end") == [(t, "a", 1) for t in (10, 20, 30, 3610)]


def test_a_new_checkpoint_over_old_output_starts_from_zero(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    write_feed(spark, landed)
    output = os.path.join(scratch_dir, "output")
    for run in ("first", "second"):
        for job, expected in ((counting_job, PER_BATCH), (running_job, RUNNING)):
            folders = JobFolders(f"{output}-{job.__name__}", os.path.join(scratch_dir, run, job.__name__))
            got = job(_stream(spark, landed), folders, 10, preview_rows=0)
            assert as_seconds(got.collect(), "batch_end") == expected


def test_sinks_of_raw_rows_start_afresh_with_a_new_checkpoint(spark, scratch_dir):
    output = os.path.join(scratch_dir, "output")
    for run, word in (("first", "old"), ("second", "new")):
        landed = os.path.join(scratch_dir, run)
        os.makedirs(landed)
        _land(spark, landed, 0, [(1, 1, word), (2, 12, word)])
        job = lambda name: JobFolders(f"{output}-{name}", os.path.join(scratch_dir, f"{run}-{name}"))
        tokens = token_folders_job(_stream(spark, landed), job("tokens"), 10)
        assert [r.word for r in tokens.collect()] == [word, word]
        lines = append_lines_job(_stream(spark, landed), job("lines"), ["line_id", "line"])
        assert sorted(map(tuple, lines.collect())) == [(1, word), (2, word)]
        counts = (tokenize(_stream(spark, landed), "line").withWatermark("ts", "1 second")
                  .groupBy(F.window("ts", "10 seconds"), "word").count().select("word", "count"))
        assert [tuple(r) for r in append_table(counts, job("windows")).collect()] == [(word, 1)]


def test_previews_of_running_totals_continue_from_stored_totals(spark, scratch_dir, capsys, monkeypatch):
    monkeypatch.setattr(jobs, "TOTALS_EVERY", 2)
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    for n in range(5):
        _land(spark, landed, n, [(n, 10 * n + 1, "a a b" if n != 3 else "b")])
    start = lambda session: session.createDataFrame([("a", 100)], "word string, total bigint")
    running_job(_stream(spark, landed), JobFolders.under(os.path.join(scratch_dir, "job")), 10, initial=start)
    rows = [x for x in capsys.readouterr().out.splitlines() if x.startswith("(")]
    assert rows == ["(a,102)", "(b,1)", "(a,104)", "(b,2)", "(a,106)", "(b,3)", "(b,4)", "(a,108)", "(b,5)"]


def test_running_totals_of_one_micro_batch_are_worked_out_once(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    folders = JobFolders.under(os.path.join(scratch_dir, "job"))
    start = lambda session: session.createDataFrame([("a", 100), ("z", 5)], "word string, total bigint")
    run = lambda **more: running_job(_stream(spark, landed), folders, 10, initial=start, **more)
    assert run().collect() == []
    _land(spark, landed, 0, [(1, 15, "a b  a"), (1, 15, "a b  a"), (2, 31, "a"), (3, 31, None), (4, 32, ""), (5, 1, " ")])
    once = run()
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan
    assert as_seconds(once.collect(), "batch_end") == [
        (20, "", 2), (20, "a", 104), (20, "b", 2), (40, "", 3), (40, "a", 105)]
    _land(spark, landed, 1, [(6, 2, "a b")])  # lands late, so it raises all later totals
    assert as_seconds(run(preview_rows=0).collect(), "batch_end") == [
        (10, "a", 101), (10, "b", 1), (20, "", 2), (20, "a", 105), (20, "b", 3), (40, "", 3), (40, "a", 106)]


def test_an_earlier_delivery_that_lands_later_wins(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    folders = JobFolders.under(os.path.join(scratch_dir, "job"))
    for n, rows in enumerate([[(7, 15, "a b"), (None, 15, "n")], [(7, 2, "a b"), (None, 15, "n")]]):
        _land(spark, landed, n, rows)
        out = dedup_counting_job(_stream(spark, landed).select("ts", "line", "line_id"), folders, 10,
                                 ["line_id"], ["ts"], preview_rows=0)
    assert as_seconds(out.collect(), "batch_end") == [(10, "a", 1), (10, "b", 1), (20, "n", 2)]


def test_previews_list_the_largest_counts_of_each_interval(spark, scratch_dir, capsys):
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    _land(spark, landed, 0, [(1, 1, "c a b a"), (2, 12, "x" * 30)])
    counting_job(_stream(spark, landed), JobFolders.under(os.path.join(scratch_dir, "job")), 10, preview_rows=2)
    rows = [x for x in capsys.readouterr().out.splitlines() if x.startswith("(")]
    assert rows == ["(a,2)", "(b,1)", f"({'x' * 17}...,1)"]


def test_a_backlog_of_some_gigabytes_takes_several_steps_by_default():
    assert MAX_BATCH_BYTES <= 4 << 30


def test_backlog_is_read_in_steps_of_bounded_size(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    os.makedirs(landed)
    write_feed(spark, landed)
    results = []
    for name, limit in (("one", {}), ("steps", {"max_bytes_per_trigger": 1})):
        folders = JobFolders.under(os.path.join(scratch_dir, name))
        stream = stream_table(spark, landed, "line_feed", **limit)
        results.append(as_seconds(counting_job(stream, folders, 10, preview_rows=0).collect(), "batch_end"))
        batches = [d for d in os.listdir(folders.of_run(spark)) if d.startswith("batch_id=")]
        assert len(batches) == (1 if name == "one" else len(FILES))
    assert results[0] == results[1]
