"""End-to-end Structured Streaming jobs.

Each job reads landed input as a stream, does its per-micro-batch work with
DataFrame operators inside ``foreachBatch`` and writes with an idempotent sink
(see :mod:`tallyflow.streaming.sinks`).  Progress lives in the query's
checkpoint folder, so a restart with the same folder resumes after the last
committed micro-batch; a new folder starts from scratch.

Results are kept as per-micro-batch partial rows and combined when read back
(counts are summed, and running totals are sums over them), so an interval
whose rows arrive in several micro-batches still gets one exact row.

``trigger`` is passed straight to ``DataStreamWriter.trigger``: ``{"availableNow":
True}`` processes everything landed and stops (used for replays and tests),
``{"processingTime": "10 seconds"}`` runs live at the interval's cadence.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.time import interval_end
from tallyflow.operators.counts import combined_counts, interval_counts, sliding_counts
from tallyflow.operators.dedup import first_per_key
from tallyflow.operators.running import running_totals
from tallyflow.operators.tokens import tokenize
from tallyflow.session import path_exists, run_of
from tallyflow.streaming.sinks import (
    count_batches,
    print_preview,
    read_batches,
    read_some_batches,
    write_batch,
    write_slices,
)

COUNT_SCHEMA = T.StructType([
    T.StructField("batch_end", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
])
WINDOW_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
])
JOINED_SCHEMA = T.StructType([
    T.StructField("batch_end", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("stream_total", T.LongType()),
    T.StructField("static_total", T.LongType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
])

DEFAULT_TRIGGER = {"availableNow": True}


@dataclass
class JobFolders:
    """Output table and checkpoint folders of one job."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> JobFolders:
        return cls(os.path.join(root, "output"), os.path.join(root, "checkpoint"))

    def of_run(self, spark: SparkSession) -> str:
        """Where the run of this checkpoint keeps its output; a new checkpoint starts afresh."""
        return os.path.join(self.output, f"run={run_of(spark, self.checkpoint)}")


def run_foreach_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    wait: bool = True,
    output_mode: str = "append",
):
    """Start ``stream`` with ``handle`` as its micro-batch sink and (by default)
    wait for it to finish; returns the streaming query.  Use ``output_mode``
    ``"update"`` for streams with stateful operators that emit changed rows."""
    writer = (stream.writeStream.foreachBatch(handle)
              .outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def _cached(df: DataFrame) -> DataFrame:
    return df.persist()


# ---------------------------------------------------------------- interval counts

def counting_job(
    lines: DataFrame,
    folders: JobFolders,
    interval: int | str,
    line_col: str = "line",
    preview_rows: int = 10,
    label: str = "counts",
    trigger: dict | None = None,
) -> DataFrame:
    """Count words per interval of a stream of ``(ts, line)`` rows.

    Each micro-batch's counts are written to its own folder and a preview of
    the ``preview_rows`` largest counts of each of its intervals is printed.
    Returns the combined counts ``(batch_end, word, total)``.
    """
    output = folders.of_run(lines.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = _cached(interval_counts(tokenize(batch, line_col, keep=("ts",)), interval))
        write_batch(counts, batch_id, output)
        if preview_rows:
            print_preview(counts, "batch_end", preview_rows, label=label)
        counts.unpersist()

    run_foreach_batch(lines, handle, folders.checkpoint, trigger)
    return read_interval_counts(lines.sparkSession, output)


def read_interval_counts(spark: SparkSession, output: str) -> DataFrame:
    """Combined per-interval counts written by :func:`counting_job`."""
    parts = read_batches(spark, output, COUNT_SCHEMA)
    return parts.groupBy("batch_end", "word").agg(F.sum("total").cast("long").alias("total"))


# ---------------------------------------------------------------- SQL per batch

WORD_COUNT_SQL = "select word, count(*) as total from words group by word"


def sql_per_interval(tokens: DataFrame, statement: str) -> DataFrame:
    """The rows of ``statement`` for every interval of ``tokens`` (``batch_end``, ``word``).

    The statement runs as written on a table ``words`` with the one column ``word``, which holds
    the tokens of one interval at a time.  Spark answers it for all intervals in one query.  A
    subquery over ``words`` inside the statement can't be answered so;
    :func:`tallyflow.streaming.reports.reports_job` takes any statement.
    """
    tokens.createOrReplaceTempView("interval_tokens")
    return tokens.sparkSession.sql(f"""
        SELECT i.batch_end, answer.*
        FROM (SELECT DISTINCT batch_end FROM interval_tokens) AS i,
        LATERAL (WITH words AS (SELECT t.word FROM interval_tokens AS t WHERE t.batch_end = i.batch_end)
                 SELECT * FROM ({statement})) AS answer""")


def sql_counting_job(
    lines: DataFrame,
    folders: JobFolders,
    interval: int | str,
    statement: str = WORD_COUNT_SQL,
    show_rows: int = 20,
    trigger: dict | None = None,
) -> DataFrame:
    """Count each interval's words by an SQL ``statement`` over a table named ``words``.

    The statement returns ``word`` and ``total``; see :func:`sql_per_interval`.  At most
    ``show_rows`` result rows of each interval are shown, cells cut to twenty characters.
    Totals of an interval whose lines arrive in several micro-batches are added up.
    """
    output = folders.of_run(lines.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tokens = tokenize(batch, "line", keep=("ts",)).select(
            interval_end(F.col("ts"), interval).alias("batch_end"), "word")
        result = _cached(sql_per_interval(tokens, statement))
        write_batch(result, batch_id, output)
        if show_rows:
            print_preview(result, "batch_end", show_rows, truncate=20, label="words")
        result.unpersist()

    run_foreach_batch(lines, handle, folders.checkpoint, trigger)
    return read_interval_counts(lines.sparkSession, output)


# ---------------------------------------------------------------- sliding windows

def sliding_job(
    lines: DataFrame,
    folders: JobFolders,
    length: int | str,
    slide: int | str,
    preview_rows: int = 10,
    trigger: dict | None = None,
) -> DataFrame:
    """Count words per sliding window of a stream of ``(ts, line)`` rows.

    A window whose rows arrive over several micro-batches has one partial row
    per batch, summed when read back; a replayed batch overwrites its folder,
    so no window is lost or doubled across stops and restarts.
    """
    output = folders.of_run(lines.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(sliding_counts(tokenize(batch, "line", keep=("ts",)), length, slide), batch_id, output)
        if preview_rows:
            counts = read_some_batches(lines.sparkSession, output, WINDOW_SCHEMA, range(batch_id, batch_id + 1))
            print_preview(counts, "window_end", preview_rows, label="window")

    run_foreach_batch(lines, handle, folders.checkpoint, trigger)
    return read_window_counts(lines.sparkSession, output)


def read_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Combined window counts written by :func:`sliding_job`."""
    parts = read_batches(spark, output, WINDOW_SCHEMA)
    if count_batches(spark, output) == 1:  # as when landed input is replayed: nothing to add up
        return parts
    return parts.groupBy("window_end", "word").agg(F.sum("total").cast("long").alias("total"))


# ---------------------------------------------------------------- stream-static join

def joined_counting_job(
    lines: DataFrame,
    static_counts: DataFrame,
    folders: JobFolders,
    interval: int | str,
    preview_rows: int = 10,
    trigger: dict | None = None,
) -> DataFrame:
    """Add each word's static count to its interval count, for words on both sides.

    ``static_counts`` (``word, total``) is evaluated once and kept in memory
    for the life of the query.  Stream and static totals are stored apart, so
    an interval split over micro-batches sums its stream parts before the static
    count is added once.
    """
    static = static_counts.persist()

    output = folders.of_run(lines.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = interval_counts(tokenize(batch, "line", keep=("ts",)), interval)
        joined = _cached(combined_counts(counts, static, keep_parts=True))
        write_batch(joined.drop("total"), batch_id, output)
        if preview_rows:
            print_preview(joined, "batch_end", preview_rows, label="joined")
        joined.unpersist()

    run_foreach_batch(lines, handle, folders.checkpoint, trigger)
    static.unpersist()
    parts = read_batches(lines.sparkSession, output, JOINED_SCHEMA)
    return (parts.groupBy("batch_end", "word")
            .agg(F.sum("stream_total").alias("c"), F.max("static_total").alias("s"))
            .select("batch_end", "word", (F.col("c") + F.col("s")).cast("long").alias("total")))


# ---------------------------------------------------------------- running totals

#: Micro-batches between two tables of the totals so far.
TOTALS_EVERY = 16


def running_job(
    lines: DataFrame,
    folders: JobFolders,
    interval: int | str,
    initial: Callable[[SparkSession], DataFrame] | None = None,
    preview_rows: int = 10,
    trigger: dict | None = None,
) -> DataFrame:
    """Running total per word, given for every interval in which the word occurs.

    Each micro-batch stores its interval counts, which add up in any order; totals are sums
    over them, so a late line raises its own interval and all later ones.  ``initial``
    optionally loads saved totals, which are copied beside the counts by the first micro-batch
    and never loaded again.  A new checkpoint folder starts from ``initial`` (or zero).

    Previews show the totals as known by then, which are stored beside the counts and are the
    result as long as no other micro-batch follows.  The total of each word is stored every
    ``TOTALS_EVERY`` micro-batches, so that a preview reads no more counts than that.
    """
    spark = lines.sparkSession
    output = folders.of_run(spark)
    counts_folder, totals_folder = os.path.join(output, "counts"), os.path.join(output, "totals")

    def totals_before(batch_id: int, stored: int) -> DataFrame:
        """Total per word before ``batch_id``, from those stored by micro-batch ``stored``."""
        return (read_some_batches(spark, totals_folder, STATE_SCHEMA, range(stored, stored + 1))
                .union(read_some_batches(spark, counts_folder, COUNT_SCHEMA, range(stored, batch_id))
                       .select("word", "total"))
                .groupBy("word").agg(F.sum("total").alias("total")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            saved = initial(spark).select("word", "total") if initial else spark.createDataFrame([], STATE_SCHEMA)
            write_batch(saved, batch_id, totals_folder)
        elif batch_id % TOTALS_EVERY == 0:
            write_batch(totals_before(batch_id, batch_id - TOTALS_EVERY), batch_id, totals_folder)
        counts = interval_counts(tokenize(batch, "line", keep=("ts",)), interval)
        if not preview_rows:
            write_batch(counts, batch_id, counts_folder)
            return
        before = totals_before(batch_id, batch_id - batch_id % TOTALS_EVERY)
        counts = _cached(running_totals(counts, initial=before, total_col="running"))
        write_batch(counts, batch_id, counts_folder)
        print_preview(counts.select("batch_end", "word", F.col("running").alias("total")), "batch_end",
                      preview_rows, label="running")
        counts.unpersist()

    run_foreach_batch(lines, handle, folders.checkpoint, trigger)
    if count_batches(spark, counts_folder) == 1:
        stored = spark.read.parquet(counts_folder)
        if "running" in stored.columns:  # only a job with previews stores them
            return stored.select("batch_end", "word", F.col("running").alias("total"))
    counts = read_interval_counts(spark, counts_folder)
    if initial is None or not path_exists(spark, totals_folder):
        return running_totals(counts)
    return running_totals(counts, initial=read_some_batches(spark, totals_folder, STATE_SCHEMA, range(1)))


# ---------------------------------------------------------------- token sink

def token_folders_job(
    lines: DataFrame,
    folders: JobFolders,
    interval: int | str,
    trigger: dict | None = None,
) -> DataFrame:
    """Write each interval's tokens ``(batch_end, word)`` to a folder of its own.

    Folders are named ``interval=<epoch seconds of batch_end>``.  Inside, every micro-batch that
    brings tokens of the interval has a part of its own, which a replay overwrites.  Rows are
    brought together by interval before the write, so that a part gets one file
    unless a surge is worth splitting.  Returns all tokens read back from every folder.
    """
    spark = lines.sparkSession
    output = folders.of_run(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tokens = tokenize(batch, "line", keep=("ts",)).select(
            interval_end(F.col("ts"), interval).alias("batch_end"), "word")
        write_slices(tokens.withColumn("interval", F.unix_seconds("batch_end")).hint("rebalance", "interval"),
                     batch_id, output, "interval")

    run_foreach_batch(lines, handle, folders.checkpoint, trigger)
    schema = T.StructType([
        T.StructField("batch_end", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("interval", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ])
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema).select("batch_end", "word")
    return spark.read.schema(schema).parquet(output).select("batch_end", "word")


# ---------------------------------------------------------------- raw line sink

def append_lines_job(
    lines: DataFrame,
    folders: JobFolders,
    columns: list[str],
    trigger: dict | None = None,
) -> DataFrame:
    """Append every received row, projected to ``columns``, to a Parquet table.

    The file sink records committed files in its own log, so it is
    exactly-once with the checkpoint and readers never see a half-written batch.
    """
    return append_table(lines.select(*columns), folders, trigger)


def append_table(rows: DataFrame, folders: JobFolders, trigger: dict | None = None) -> DataFrame:
    """Append a stream to the Parquet table of its run and return that table."""
    output = folders.of_run(rows.sparkSession)
    query = (rows.writeStream.format("parquet")
             .option("path", output)
             .option("checkpointLocation", folders.checkpoint)
             .outputMode("append")
             .trigger(**(trigger or DEFAULT_TRIGGER))
             .start())
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(output)


# ---------------------------------------------------------------- rows that later input may change

def kept_rows_job(
    rows: DataFrame,
    folders: JobFolders,
    keep: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    trigger: dict | None = None,
) -> DataFrame:
    """Store ``keep`` of each micro-batch and return all that is stored so far.

    For results that depend on rows in whatever order they land: a micro-batch keeps what the
    result needs, summed up or thinned out as far as later rows can't change it, and the result
    is worked out from the returned table.
    """
    output = folders.of_run(rows.sparkSession)
    run_foreach_batch(rows, lambda batch, batch_id: write_batch(keep(batch), batch_id, output),
                      folders.checkpoint, trigger)
    return read_batches(rows.sparkSession, output, keep(rows).schema)


# ---------------------------------------------------------------- first deliveries only

def dedup_counting_job(
    rows: DataFrame,
    folders: JobFolders,
    interval: int | str,
    key_cols: list[str],
    order_cols: list[str],
    preview_rows: int = 10,
    trigger: dict | None = None,
) -> DataFrame:
    """Count words per interval, each key counted only at its first row.

    ``rows`` is a stream with ``ts``, ``line``, the ``key_cols`` and the ``order_cols``.  Rows
    with a null key are all counted.

    With no ``order_cols`` the rows of a key are exact copies, and the stream's own state drops
    all but one.  Otherwise each micro-batch stores its first row per key, and the first of
    those, in whatever order they landed, is settled when the counts are read.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
    if not order_cols:
        once = rows.where(~any_null).dropDuplicates(key_cols)
        return counting_job(once.select("ts", "line").unionByName(rows.where(any_null).select("ts", "line")),
                            folders, interval, preview_rows=preview_rows,
                            label="first deliveries", trigger=trigger)
    output = folders.of_run(rows.sparkSession)
    columns = list(dict.fromkeys(["ts", "line", *key_cols, *order_cols]))

    def firsts(table: DataFrame) -> DataFrame:
        return first_per_key(table.where(~any_null), key_cols, order_cols).select(*columns).unionByName(
            table.where(any_null).select(*columns))

    def counts(table: DataFrame) -> DataFrame:
        return interval_counts(tokenize(table.select("ts", "line"), "line", keep=("ts",)), interval)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = _cached(firsts(batch.select(*columns)))
        write_batch(first, batch_id, output)
        if preview_rows:
            print_preview(counts(first), "batch_end", preview_rows, label="first deliveries")
        first.unpersist()

    run_foreach_batch(rows, handle, folders.checkpoint, trigger)
    return counts(firsts(read_batches(rows.sparkSession, output, rows.select(*columns).schema)))
