"""Batch readers for the landed tables, each with a declared schema.

Nothing is inferred from the data: a reader that finds a different layout
fails early instead of silently changing column types.  Parquet scans prune
columns and push filters down, so callers select and filter right after reading.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text lines received from socket senders and landed into per-minute files.
LINE_FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Event envelopes pushed by collection agents: headers and a binary body.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.BinaryType()),
])

# Messages consumed from a message broker.
DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("vhost", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("routing_key", T.StringType()),
    T.StructField("queue", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("redelivered", T.BooleanType()),
    T.StructField("body", T.StringType()),
])

# Whole static text files that the stream is joined to.
STATIC_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

# Saved running totals of an earlier run.
WORD_STATE_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("as_of", T.TimestampType()),
])

SCHEMAS = {
    "line_feed": LINE_FEED_SCHEMA,
    "flume_events": ENVELOPE_SCHEMA,
    "amqp_deliveries": DELIVERY_SCHEMA,
    "static_files": STATIC_FILE_SCHEMA,
    "word_state": WORD_STATE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_feed")


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flume_events")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "amqp_deliveries")


def read_static_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "static_files")


def read_word_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_state")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text files, one row per line: ``(path, line)``.

    ``spark.read.text`` splits at LF, CRLF and lone CR and keeps empty lines;
    files are split across tasks, so large files are read in parallel.
    """
    return spark.read.text(path).select(F.input_file_name().alias("path"),
                                        F.col("value").alias("line"))
