"""Tokenizer, decoder and file-line splitting on hand-made edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyflow.functions.text import body_is_valid, decode_body, file_lines, split_tokens
from tallyflow.functions.time import interval_end, window_ends


def _java_split(line):
    """String.split(" ") of the JDK: all pieces, then trailing empty ones dropped."""
    if line is None:
        return None
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_split_matches_java_rule_on_all_short_strings(spark):
    import itertools

    alphabet = ["a", " ", "\t", "\n"]
    strings = [""] + ["".join(p) for n in range(1, 5) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(s,) for s in strings], "line string")
    got = {r.line: list(r.t) for r in df.select("line", split_tokens("line").alias("t")).collect()}
    for s in strings:
        assert got[s] == _java_split(s), repr(s)


def test_split_edge_cases(spark):
    cases = {
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "": [""],
        "   ": [],
        "a\tb": ["a\tb"],
        "a\nb": ["a\nb"],
        "x  y": ["x ", "y"],   # no-break space stays inside the token
        "z​w": ["z​w"],        # zero-width space does not split
        "Brus, brus\r": ["Brus,", "brus\r"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "line string")
    rows = df.select("line", split_tokens("line").alias("t")).collect()
    for r in rows:
        if r.line is None:
            assert r.t is None
        else:
            assert list(r.t) == cases[r.line], repr(r.line)


def test_decode_replaces_bad_bytes_and_reads_latin1(spark):
    rows = [
        (bytes([0x61, 0xFF, 0x62]), None, "a�b", False),
        (bytes([0x63, 0x61, 0x66, 0xE9]), " ISO-8859-1 ", "café", True),
        (bytes([0x63, 0x61, 0x66, 0xE9]), "utf-8", "caf�", False),
        ("café".encode(), "UTF-8", "café", True),
        (b"", None, "", True),
        (bytes([0xED, 0xA0, 0x80]), None, "���", False),  # a surrogate
        (bytes([0xE2, 0x82]), None, "�", False),  # truncated sequence: one U+FFFD
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "body binary, cs string")
    got = df.select(decode_body("body", "cs").alias("s"), body_is_valid("body", "cs").alias("v")).collect()
    for (_, _, text, valid), g in zip(rows, got):
        assert g.s == text
        assert g.v == valid
    for body, cs, text, _ in rows:
        if cs is None or cs.strip().lower() != "iso-8859-1":
            assert body.decode("utf-8", "replace") == text


def test_file_lines(spark):
    cases = {
        "a b\r\nc\rd\n\ne": ["a b", "c", "d", "", "e"],
        "x\n": ["x"],
        "x": ["x"],
        "": [],
        "\n": [""],
        "﻿head\r\n": ["head"],
        " a \n\n": [" a ", ""],
    }
    df = spark.createDataFrame([(k,) for k in cases], "content string")
    for r in df.select("content", file_lines("content").alias("ls")).collect():
        assert list(r.ls) == cases[r.content], repr(r.content)


def test_interval_end_and_window_ends(spark):
    df = spark.sql("SELECT timestamp'2024-01-01 00:00:09.999999' AS ts UNION ALL "
                   "SELECT timestamp'2024-01-01 00:00:10' UNION ALL "
                   "SELECT timestamp'1969-12-31 23:59:55'")
    rows = df.select(F.unix_seconds(interval_end("ts", 10)).alias("e"),
                     F.transform(window_ends("ts", 30, 10), lambda x: F.unix_seconds(x)).alias("w")
                     ).collect()
    base = 1704067200
    assert rows[0].e == base + 10 and list(rows[0].w) == [base + 10, base + 20, base + 30]
    assert rows[1].e == base + 20 and list(rows[1].w) == [base + 20, base + 30, base + 40]
    assert rows[2].e == 0 and list(rows[2].w) == [0, 10, 20]


def test_text_files_split_like_a_text_reader(spark, scratch_dir):
    import os

    from tallyflow.sources import read_text_lines

    path = os.path.join(scratch_dir, "file.txt")
    with open(path, "wb") as f:
        f.write(b"a b\r\nc\rd\n\ne")
    lines = [r.line for r in read_text_lines(spark, path).collect()]
    assert lines == ["a b", "c", "d", "", "e"]


def test_offsets_match_spark_window_start_time(spark):
    import datetime as dt

    # Made-up timestamps around interval edges, compared with F.window's startTime.
    base = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    times = [base + dt.timedelta(seconds=s, microseconds=u)
             for s in (0, 2, 3, 9, 10, 12, 13, 29, 33) for u in (0, 999_999)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = df.select(
        F.unix_micros(interval_end("ts", 10, offset=3)).alias("mine"),
        F.unix_micros(F.window("ts", "10 seconds", startTime="3 seconds").end).alias("spark"),
        F.transform(window_ends("ts", 30, 10, offset=3), lambda x: F.unix_micros(x)).alias("ends"),
    ).collect()
    slides = df.select(F.unix_micros(F.window("ts", "30 seconds", "10 seconds", "3 seconds").end)
                       .alias("e"), F.unix_micros("ts").alias("t")).collect()
    by_ts = {}
    for r in slides:
        by_ts.setdefault(r.t, set()).add(r.e)
    for r, t in zip(got, df.select(F.unix_micros("ts").alias("t")).collect()):
        assert r.mine == r.spark
        assert set(r.ends) == by_ts[t.t]
