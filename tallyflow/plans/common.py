"""Shared building blocks of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import decode_body
from tallyflow.session import new_job_dir
from tallyflow.sources.streams import stream_table
from tallyflow.sources.tables import (
    read_deliveries,
    read_envelopes,
    read_line_feed,
    table_path,
)
from tallyflow.streaming.jobs import JobFolders

# The broker queue the request-counting jobs consume: virtual host and queue name.
REQUEST_VHOST = "/"
REQUEST_QUEUE = "request_q"


def job_folders(spark: SparkSession, job: str, work_dir: str | None) -> JobFolders:
    """Folders of a streaming job: under ``work_dir`` when given (resume by
    passing the same one again), else a fresh run folder under the session's
    shared checkpoint folder."""
    return JobFolders.under(work_dir or new_job_dir(spark, job))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_feed(spark, data_dir)


def feed_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "line_feed"), "line_feed", max_files)


def decoded_envelopes(envelopes: DataFrame) -> DataFrame:
    """``(event_seq, ts, line)``: each envelope's body decoded, headers dropped."""
    return envelopes.select(
        "event_seq", "ts",
        decode_body(F.col("body"), F.col("headers")["charset"]).alias("line"))


def envelope_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_envelopes(read_envelopes(spark, data_dir))


def envelope_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return decoded_envelopes(
        stream_table(spark, table_path(data_dir, "flume_events"), "flume_events", max_files))


def select_queue(deliveries: DataFrame, vhost: str = REQUEST_VHOST,
                 queue: str = REQUEST_QUEUE) -> DataFrame:
    """Deliveries of one queue of one virtual host, matched exactly, as
    ``(delivery_id, ts, line)``; exchange and routing key do not matter.
    The equality filters reach the Parquet scan as pushed filters."""
    return deliveries.where((F.col("vhost") == vhost) & (F.col("queue") == queue)) \
        .select("delivery_id", "ts", F.col("body").alias("line"))


def queue_lines(spark: SparkSession, data_dir: str, vhost: str = REQUEST_VHOST,
                queue: str = REQUEST_QUEUE) -> DataFrame:
    return select_queue(read_deliveries(spark, data_dir), vhost, queue)


def queue_stream(spark: SparkSession, data_dir: str, vhost: str = REQUEST_VHOST,
                 queue: str = REQUEST_QUEUE, max_files: int | None = None) -> DataFrame:
    return select_queue(
        stream_table(spark, table_path(data_dir, "amqp_deliveries"), "amqp_deliveries", max_files),
        vhost, queue)


def queue_stream_with(spark: SparkSession, data_dir: str, extra: list[str],
                      vhost: str = REQUEST_VHOST, queue: str = REQUEST_QUEUE,
                      max_files: int | None = None) -> DataFrame:
    """Request-queue stream as ``(delivery_id, ts, line, extra...)``."""
    deliveries = stream_table(spark, table_path(data_dir, "amqp_deliveries"), "amqp_deliveries",
                              max_files)
    return deliveries.where((F.col("vhost") == vhost) & (F.col("queue") == queue)) \
        .select("delivery_id", "ts", F.col("body").alias("line"), *extra)
