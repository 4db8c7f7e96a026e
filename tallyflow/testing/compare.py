"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables.

Both sides are reduced to sorted lists of plain tuples: timestamps become
epoch microseconds (so no time zone is involved), binaries become bytes, and
fractions keep nine digits, as sums of them depend on the order.
"""

from __future__ import annotations

import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("line_feed", "flume_events", "amqp_deliveries", "static_files", "word_state")


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_plain(v) for v in r) for r in df.select(*cols).collect()]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        if t.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{n}") AS "{n}"')
        else:
            exprs.append(f'"{n}"')
    out = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) q").fetchall()
    return names, [tuple(_plain(v) for v in r) for r in out]


def _plain(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return float(f"{v:.9g}") if isinstance(v, float) else v


def diff(spark_df: DataFrame, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (columns matched by name), else a summary."""
    names, expected = duckdb_rows(sql, data_dir)
    got = spark_rows(spark_df.select(*names))
    ce, cg = Counter(expected), Counter(got)
    if ce == cg:
        return None
    missing = list((ce - cg).elements())[:limit]
    extra = list((cg - ce).elements())[:limit]
    return (f"rows expected={len(expected)} got={len(got)}; "
            f"missing={missing}; unexpected={extra}")
