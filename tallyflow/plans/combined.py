"""Queries that combine several inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import decode_body
from tallyflow.operators.counts import interval_counts
from tallyflow.operators.ordered import numbered
from tallyflow.operators.tokens import tokenize
from tallyflow.plans.common import envelope_lines, feed_lines, job_folders, queue_lines
from tallyflow.session import new_job_dir
from tallyflow.sources.streams import stream_table
from tallyflow.sources.tables import read_deliveries, read_envelopes, table_path
from tallyflow.streaming.jobs import kept_rows_job


def all_sources_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second word counts of the socket feed, envelopes and request queue, by source.

    The three line sources are unioned before tokenizing, so one aggregate (one
    shuffle) counts them all with ``source`` as an extra key.
    """
    lines = (
        feed_lines(spark, data_dir).select(F.lit("socket").alias("source"), "ts", "line")
        .unionByName(envelope_lines(spark, data_dir)
                     .select(F.lit("envelope").alias("source"), "ts", "line"))
        .unionByName(queue_lines(spark, data_dir)
                     .select(F.lit("queue").alias("source"), "ts", "line"))
    )
    return interval_counts(tokenize(lines, "line", keep=("source", "ts")), "10 seconds",
                           keys=["source"])


def surge_alerts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """One alert per surge of each source's arrival rate, with its length and size.

    A minute surges with more than ``10 + 3 * usual`` rows, where ``usual`` is the mean of the 60
    minutes before.  Micro-batches keep rows per minute, which add up however late rows land; the
    alerts are then written to the table ``alerts`` of the run.
    """
    folders = job_folders(spark, "surge_alerts", work_dir)
    sources = {"socket": "line_feed", "envelope": "flume_events", "queue": "amqp_deliveries"}
    arrivals = reduce(DataFrame.union, (
        stream_table(spark, table_path(data_dir, table), table).select(F.lit(source).alias("source"), "ts")
        for source, table in sources.items()))
    minute = F.floor(F.unix_seconds("ts") / 60).alias("minute")
    counts = kept_rows_job(arrivals, folders, lambda batch: batch.groupBy("source", minute).agg(
        F.count("*").alias("n")), trigger).groupBy("source", "minute").agg(F.sum("n").alias("n"))

    # windows over one row per source and minute
    source = Window.partitionBy("source")
    in_order = source.orderBy("minute")
    usual = F.coalesce(F.sum("n").over(in_order.rangeBetween(-60, -1)), F.lit(0)) / 60
    surging = (counts.select("*", usual.alias("usual"), F.min("minute").over(source).alias("first"))
               .where("minute >= first + 60 and n > 10 + 3 * usual")
               .withColumn("run", F.col("minute") - F.row_number().over(in_order)))
    at = lambda minutes: F.timestamp_seconds(minutes * 60)
    alerts = surging.groupBy("source", "run").agg(
        at(F.min("minute")).alias("surge_start"), at(F.max("minute") + 1).alias("surge_end"),
        F.sum("n").alias("messages"), F.max("n").alias("peak"), F.min_by("usual", "minute").alias("usual_per_minute"))
    table = f"{folders.of_run(spark)}-alerts"
    alerts.drop("run").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


#: Positions in one folder of the replay log.
LOG_BLOCK = 1_000_000
LOG_COLUMNS = ("position", "source", "source_id", "ts", "origin", "text")


def replay_log_job(spark, data_dir, log_path: str | None = None) -> DataFrame:
    """Merge all three inputs into one log in order of arrival, numbered from 1 without gaps.

    The log is written in folders of ``LOG_BLOCK`` positions, so that :func:`read_log` opens only
    those that hold the wanted stretch.
    """
    columns = lambda source, key, origin, text: [
        F.lit(source).alias("source"), F.col(key).alias("source_id"), "ts", origin.alias("origin"), text.alias("text")]
    headers = F.col("headers")
    rows = (
        feed_lines(spark, data_dir).select(*columns("socket", "line_id", F.col("sender"), F.col("line")))
        .union(read_envelopes(spark, data_dir).select(*columns(
            "envelope", "event_seq", headers["host"], decode_body("body", headers["charset"]))))
        .union(read_deliveries(spark, data_dir).select(*columns(
            "queue", "delivery_id", F.concat_ws(" ", "vhost", "queue"), F.col("body")))))
    log = log_path or new_job_dir(spark, "replay_log")
    (numbered(rows, ["ts", "source", "source_id"]).withColumn("block", F.floor((F.col("position") - 1) / LOG_BLOCK))
     .write.partitionBy("block").parquet(log))
    return spark.read.parquet(log).select(*LOG_COLUMNS)


def read_log(spark: SparkSession, log_path: str, first: int, last: int) -> DataFrame:
    """The positions ``first`` to ``last`` of a replay log, in order."""
    return spark.read.parquet(log_path).where(
        F.col("block").between((first - 1) // LOG_BLOCK, (last - 1) // LOG_BLOCK)
        & F.col("position").between(first, last)).select(*LOG_COLUMNS).orderBy("position")
