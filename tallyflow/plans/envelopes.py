"""Queries over the pushed event envelopes (``flume_events``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import body_is_valid, decode_body
from tallyflow.operators.counts import interval_counts
from tallyflow.operators.dedup import first_per_key
from tallyflow.operators.ordered import largest_before
from tallyflow.operators.tokens import tokenize
from tallyflow.plans.common import (
    decoded_envelopes,
    envelope_lines,
    envelope_stream,
    job_folders,
)
from tallyflow.sources.streams import stream_table
from tallyflow.sources.tables import read_envelopes, table_path
from tallyflow.streaming.jobs import append_table, counting_job, sliding_job

ENVELOPE_INTERVAL = "2 seconds"


def decode_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(event_seq, ts, line)``: every envelope's body decoded, headers dropped."""
    return envelope_lines(spark, data_dir)


def split_valid(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded lines of all envelopes, and the envelopes whose body is not valid text.

    The first frame is ``(event_seq, ts, line)`` for every envelope, bad bytes
    replaced by U+FFFD; the second is ``(event_seq, ts, host, body)`` for the
    invalid ones, body byte for byte.
    """
    charset = F.col("headers")["charset"]
    bad = envelopes.where(~body_is_valid(F.col("body"), charset)).select(
        "event_seq", "ts", F.col("headers")["host"].alias("host"), "body")
    return decoded_envelopes(envelopes), bad


def decode_with_quarantine(envelopes: DataFrame, decoded_path: str, quarantine_path: str) -> None:
    """Write every decoded envelope to ``decoded_path`` and the invalid ones,
    unchanged, to their own table at ``quarantine_path``."""
    decoded, bad = split_valid(envelopes)
    decoded.write.mode("overwrite").parquet(decoded_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def envelope_decode_quarantine(spark, data_dir, work_dir=None) -> DataFrame:
    """Quarantine envelopes whose body is not valid text; decode all of them."""
    folders = job_folders(spark, "envelope_decode_quarantine", work_dir)
    decoded_path = os.path.join(folders.output, "decoded")
    quarantine_path = os.path.join(folders.output, "quarantine")
    decode_with_quarantine(read_envelopes(spark, data_dir), decoded_path, quarantine_path)
    return spark.read.parquet(quarantine_path)


def first_deliveries(envelopes: DataFrame) -> DataFrame:
    """Keep the first arrival of each (host, event_id) pair; envelopes missing
    either header are all kept."""
    keyed = envelopes.select(
        "event_seq", "ts", "headers", "body",
        F.col("headers")["host"].alias("_host"), F.col("headers")["event_id"].alias("_event_id"))
    return first_per_key(keyed, ["_host", "_event_id"], ["ts", "event_seq"]) \
        .drop("_host", "_event_id")


def envelope_retry_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-second word counts in which an agent's retried envelope counts once."""
    lines = decoded_envelopes(first_deliveries(read_envelopes(spark, data_dir)))
    return interval_counts(tokenize(lines, "line", keep=("ts",)), ENVELOPE_INTERVAL)


#: 0001-01-01 and 9999-12-31 23:59:59.999 UTC in epoch milliseconds.
FIRST_MILLIS, LAST_MILLIS = -62135596800000, 253402300799999


def event_time(headers: str = "headers"):
    """Event time from the ``timestamp`` header (epoch milliseconds, base 10);
    null when missing, not an integer or outside the years 1 to 9999."""
    raw = F.col(headers)["timestamp"]
    millis = F.when(raw.rlike("^-?[0-9]+$"), raw.try_cast("bigint"))
    return F.timestamp_millis(F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), millis))


def event_time_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per ten-second window of the agent-stamped event time."""
    env = read_envelopes(spark, data_dir).select(
        event_time().alias("event_ts"),
        decode_body(F.col("body"), F.col("headers")["charset"]).alias("line"))
    tokens = tokenize(env.where(F.col("event_ts").isNotNull()), "line", keep=("event_ts",))
    return interval_counts(tokens, "10 seconds", ts_col="event_ts", out_col="window_end")


def watermark_loss_report(spark: SparkSession, data_dir: str,
                          allowances: tuple[int, ...] = (1, 10, 60, 180)) -> DataFrame:
    """How many envelopes of each agent a lateness allowance of so many minutes would drop.

    An envelope is dropped when its event time lies further than that behind the largest event
    time that arrived before it.  Envelopes without a proper event time are left out.
    """
    raw = F.col("headers")["timestamp"]
    events = read_envelopes(spark, data_dir).where(raw.rlike(r"\A[0-9]{1,15}\z")).select(
        "ts", "event_seq", F.col("headers")["host"].alias("host"), raw.cast("bigint").alias("event_ms"))
    behind = F.col("largest_before") - F.col("event_ms")
    per_host = largest_before(events, "event_ms", ["ts", "event_seq"]).groupBy("host").agg(
        F.count("*").alias("envelopes"),
        *(F.count_if(behind > m * 60_000).alias(f"over_{m}") for m in allowances))
    rows = F.array(*(F.struct(F.lit(m).alias("allowance_minutes"), F.col("envelopes"), F.col(f"over_{m}").alias("dropped"))
                     for m in allowances))
    return per_host.select("host", F.explode(rows).alias("r")).select("host", "r.*")


def event_time_counts_with_watermark(spark, data_dir, work_dir=None, trigger=None,
                                     lateness: str = "1 minute") -> DataFrame:
    """Event-time ten-second counts of a stream, each window emitted once final.

    A watermark trails the largest event time seen by ``lateness``; a window
    is written (append mode, native file sink) once the watermark passes its
    end, and envelopes arriving after that are dropped.  Windows the watermark
    has not yet passed when the input ends stay pending in the checkpoint.
    """
    folders = job_folders(spark, "event_time_counts_with_watermark", work_dir)
    env = stream_table(spark, table_path(data_dir, "flume_events"), "flume_events")
    lines = env.select(
        event_time().alias("event_ts"),
        decode_body(F.col("body"), F.col("headers")["charset"]).alias("line"),
    ).where(F.col("event_ts").isNotNull())
    counts = (tokenize(lines, "line", keep=("event_ts",))
              .withWatermark("event_ts", lateness)
              .groupBy(F.window("event_ts", "10 seconds"), "word")
              .agg(F.count(F.lit(1)).alias("total"))
              .select(F.col("window.end").alias("window_end"), "word", "total"))
    return append_table(counts, folders, trigger)


def envelope_word_counts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Decode envelope bodies and count each word per two-second interval of arrival."""
    folders = job_folders(spark, "envelope_word_counts", work_dir)
    return counting_job(envelope_stream(spark, data_dir), folders, ENVELOPE_INTERVAL,
                        label="envelope counts", trigger=trigger)


def envelope_sliding_counts(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Count each decoded envelope word over the last 30 seconds, every 10 seconds."""
    folders = job_folders(spark, "envelope_sliding_counts", work_dir)
    return sliding_job(envelope_stream(spark, data_dir), folders, "30 seconds", "10 seconds",
                       preview_rows=0, trigger=trigger)

