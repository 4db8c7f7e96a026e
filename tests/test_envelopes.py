"""Envelope queries against a plain-Python computation of the same rules."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyflow.plans import combined, envelopes


def _tokens(line):
    if line is None:
        return []
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def _decode(body, headers):
    charset = headers.get("charset")
    if charset is not None and charset.strip().lower() == "iso-8859-1":
        return body.decode("latin-1")
    return body.decode("utf-8", "replace")


def _end(us, seconds):
    step = seconds * 1_000_000
    return (us // step + 1) * step


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def rows(data_dir):
    table = pq.read_table(os.path.join(data_dir, "flume_events.parquet"))
    out = []
    for r in table.to_pylist():
        headers = dict(r["headers"]) if not isinstance(r["headers"], dict) else r["headers"]
        us = int(r["ts"].timestamp() * 1_000_000 + 0.5) if r["ts"] is not None else None
        out.append((r["event_seq"], us, headers, r["body"]))
    return out


def _spark_counts(df, time_col):
    return Counter({(r.t, r.word): r.total for r in
                    df.select(F.unix_micros(time_col).alias("t"), "word", "total").collect()})


def test_decode_bodies(spark, data_dir, rows):
    got = {r.event_seq: r.line for r in envelopes.decode_bodies(spark, data_dir).collect()}
    assert got == {seq: _decode(body, h) for seq, _, h, body in rows}


def test_envelope_word_counts_job(spark, data_dir, rows):
    expected = Counter()
    for _, us, h, body in rows:
        for w in _tokens(_decode(body, h)):
            expected[(_end(us, 2), w)] += 1
    got = _spark_counts(envelopes.envelope_word_counts_job(spark, data_dir), "batch_end")
    assert got == expected


def test_envelope_sliding_counts(spark, data_dir, rows):
    expected = Counter()
    for _, us, h, body in rows:
        first = _end(us, 10)
        for w in _tokens(_decode(body, h)):
            for k in range(3):
                expected[(first + k * 10_000_000, w)] += 1
    got = _spark_counts(envelopes.envelope_sliding_counts(spark, data_dir), "window_end")
    assert got == expected


def test_envelope_retry_dedup_counts(spark, data_dir, rows):
    firsts = {}
    kept = []
    for seq, us, h, body in rows:
        if h.get("host") is None or h.get("event_id") is None:
            kept.append((us, h, body))
            continue
        key = (h["host"], h["event_id"])
        if key not in firsts or (us, seq) < firsts[key][:2]:
            firsts[key] = (us, seq, h, body)
    kept += [(us, h, body) for us, _, h, body in firsts.values()]
    expected = Counter()
    for us, h, body in kept:
        for w in _tokens(_decode(body, h)):
            expected[(_end(us, 2), w)] += 1
    got = _spark_counts(envelopes.envelope_retry_dedup_counts(spark, data_dir), "batch_end")
    assert got == expected


def test_event_time_word_counts(spark, data_dir, rows):
    import re

    expected = Counter()
    for _, _, h, body in rows:
        stamp = h.get("timestamp")
        if stamp is None or not re.fullmatch(r"-?[0-9]+", stamp):
            continue
        us = int(stamp) * 1000
        for w in _tokens(_decode(body, h)):
            expected[(_end(us, 10), w)] += 1
    got = _spark_counts(envelopes.event_time_word_counts(spark, data_dir), "window_end")
    assert got == expected


def test_quarantine_holds_exactly_the_invalid_bodies(spark, data_dir, rows):
    def valid(body, h):
        charset = h.get("charset")
        if charset is not None and charset.strip().lower() == "iso-8859-1":
            return True
        try:
            body.decode("utf-8", "strict")
            return True
        except UnicodeDecodeError:
            return False

    expected = {seq: (h.get("host"), body) for seq, _, h, body in rows if not valid(body, h)}
    got = {r.event_seq: (r.host, bytes(r.body))
           for r in envelopes.envelope_decode_quarantine(spark, data_dir).collect()}
    assert got == expected


def test_all_sources_sum_to_single_sources(spark, data_dir):
    from tallyflow.plans import queue, socket

    by_source = combined.all_sources_batch_counts(spark, data_dir)
    socket_counts = socket.interval_counts(socket.feed_tokens(spark, data_dir), "10 seconds")
    queue_counts = queue.interval_counts(
        queue.tokenize(queue.queue_lines(spark, data_dir), "line", keep=("ts",)), "10 seconds")
    for name, single in (("socket", socket_counts), ("queue", queue_counts)):
        part = by_source.where(F.col("source") == name).drop("source")
        assert part.exceptAll(single).count() == 0
        assert single.exceptAll(part).count() == 0


def test_watermark_drops_late_envelopes_and_emits_final_windows(spark, scratch_dir):
    import datetime as dt

    from tallyflow.sources.tables import ENVELOPE_SCHEMA

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    base_ms = 1704067200000
    data_dir = os.path.join(scratch_dir, "data")
    folder = os.path.join(data_dir, "flume_events.parquet")
    os.makedirs(folder)

    def land(n, events):
        # Made-up envelopes: (seq, arrival second, event-time second, body)
        rows = [(seq, base + dt.timedelta(seconds=arr),
                 {"host": "agent-1", "event_id": f"e{seq}", "timestamp": str(base_ms + ev * 1000)},
                 body.encode()) for seq, arr, ev, body in events]
        tmp = os.path.join(folder, f"_tmp_{n}")
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"env-{n}.parquet"))

    work = os.path.join(scratch_dir, "job")
    land(0, [(1, 1, 1, "a"), (2, 3, 3, "a b")])
    envelopes.event_time_counts_with_watermark(spark, data_dir, work_dir=work)
    land(1, [(3, 300, 300, "c")])          # moves the watermark to 240 s
    envelopes.event_time_counts_with_watermark(spark, data_dir, work_dir=work)
    land(2, [(4, 301, 5, "late"), (5, 302, 302, "d")])   # event time 5 s is past the watermark
    out = envelopes.event_time_counts_with_watermark(spark, data_dir, work_dir=work)
    got = sorted((int(r.window_end.timestamp()) - 1704067200, r.word, r.total) for r in out.collect())
    assert got == [(10, "a", 2), (10, "b", 1)]
