"""The four-line golden stream used by several tests (times in seconds after
2024-01-01 00:00:00 UTC, one landed file per group).  Made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASE_S = 1704067200

FILES = [
    [(1, "Hello Spark"), (4, "Hello World")],
    [(10, "World World")],
    [(35, "Spark hello")],
]
STATIC = "Hello World\nHello World\nHello World"


def feed_rows(files=FILES):
    rows, line_id = [], 0
    for n, group in enumerate(files):
        for sec, line in group:
            ts = BASE + dt.timedelta(seconds=sec)
            rows.append((line_id, ts, "peer:1", line, f"feed/{n:04d}", ts))
            line_id += 1
    return rows


def write_feed(spark, folder, files=FILES, start=0):
    """Land each group as its own Parquet file in ``folder``, in order."""
    from tallyflow.sources.tables import LINE_FEED_SCHEMA

    line_id = sum(len(g) for g in files[:start])
    for n, group in enumerate(files[start:], start=start):
        rows = []
        for sec, line in group:
            ts = BASE + dt.timedelta(seconds=sec)
            rows.append((line_id, ts, "peer:1", line, f"feed/{n:04d}", ts))
            line_id += 1
        tmp = os.path.join(folder, f"_tmp_{n}")
        spark.createDataFrame(rows, LINE_FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"feed-{n:04d}.parquet"))


def as_seconds(rows, time_field):
    return sorted((int(r[time_field].timestamp()) - BASE_S, r["word"], r["total"]) for r in rows)
