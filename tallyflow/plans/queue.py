"""Queries over the landed broker message log (``amqp_deliveries``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.counts import interval_counts
from tallyflow.operators.dedup import first_per_key
from tallyflow.operators.tokens import tokenize
from tallyflow.plans.common import (
    REQUEST_QUEUE,
    REQUEST_VHOST,
    job_folders,
    queue_lines,
    queue_stream,
    queue_stream_with,
)
from tallyflow.sources.tables import read_deliveries
from tallyflow.streaming.jobs import counting_job, dedup_counting_job, running_job

QUEUE_INTERVAL = "10 seconds"


def queue_messages(spark: SparkSession, data_dir: str, vhost: str = REQUEST_VHOST,
                   queue: str = REQUEST_QUEUE) -> DataFrame:
    """``(delivery_id, ts, line)`` for every delivery of one queue of one virtual host."""
    return queue_lines(spark, data_dir, vhost, queue)


def queue_counts_by_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second word counts for every (virtual host, queue) of the broker log."""
    tokens = tokenize(read_deliveries(spark, data_dir), "body", keep=("ts", "vhost", "queue"))
    return interval_counts(tokens, QUEUE_INTERVAL, keys=["vhost", "queue"])


def first_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second word counts of the request queue, each message id counted at
    its first delivery (earliest ts, then smallest delivery_id); deliveries
    without a message id are all counted."""
    deliveries = read_deliveries(spark, data_dir).where(
        (F.col("vhost") == REQUEST_VHOST) & (F.col("queue") == REQUEST_QUEUE)
    ).select("delivery_id", "ts", "message_id", F.col("body").alias("line"))
    firsts = first_per_key(deliveries, ["message_id"], ["ts", "delivery_id"])
    return interval_counts(tokenize(firsts, "line", keep=("ts",)), QUEUE_INTERVAL)


def queue_word_counts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Consume the request queue of the root virtual host; count words per ten seconds."""
    folders = job_folders(spark, "queue_word_counts", work_dir)
    return counting_job(queue_stream(spark, data_dir), folders, QUEUE_INTERVAL,
                        label="queue counts", trigger=trigger)


def queue_recoverable_word_counts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Per-interval counts of the request queue that resume from their checkpoint.

    Pass the same ``work_dir`` to resume after a stop or crash: no interval is
    lost or repeated.
    """
    folders = job_folders(spark, "queue_recoverable_word_counts", work_dir)
    return counting_job(queue_stream(spark, data_dir), folders, QUEUE_INTERVAL,
                        label="queue counts", trigger=trigger)


def queue_recoverable_running_counts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Running totals of the request queue, every second, surviving restarts."""
    folders = job_folders(spark, "queue_recoverable_running_counts", work_dir)
    return running_job(queue_stream(spark, data_dir), folders, "1 second",
                       trigger=trigger)


def queue_dedup_word_counts(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Streaming ten-second word counts of the request queue, each message id
    counted at its first delivery; seen ids are kept in the checkpoint folder so
    a restart still recognizes redeliveries of messages counted before it."""
    folders = job_folders(spark, "queue_dedup_word_counts", work_dir)
    stream = queue_stream_with(spark, data_dir, ["message_id"])
    return dedup_counting_job(stream, folders, QUEUE_INTERVAL, ["message_id"],
                              ["ts", "delivery_id"], trigger=trigger)
