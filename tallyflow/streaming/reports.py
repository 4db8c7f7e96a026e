"""SQL reports over the words of each interval, any statement as its author wrote it."""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.time import interval_end
from tallyflow.operators.tokens import tokenize
from tallyflow.session import list_names, path_exists
from tallyflow.streaming.jobs import JobFolders, run_foreach_batch
from tallyflow.streaming.sinks import slice_batches, write_slices

WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])
REPORT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("batch_end", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
])
#: Intervals whose reports are worked out in one Spark job.
INTERVALS_AT_ONCE = 12


def reports_of(words: DataFrame, statements: Mapping[str, str], end: int, view: str = "words") -> DataFrame:
    """The rows of every named statement over ``words``, registered as the one-column table
    ``view``, as ``(report, batch_end, word, total)``; ``end`` is in epoch seconds."""
    words.select("word").createOrReplaceTempView(view)
    # a statement is bound to the view when it is analysed, so the next interval may replace it
    answers = (words.sparkSession.sql(statement).select(
        F.lit(name).alias("report"), F.timestamp_seconds(F.lit(end)).alias("batch_end"), "word",
        F.col("total").cast("long").alias("total")) for name, statement in statements.items())
    return reduce(DataFrame.union, answers)


def reports_job(lines: DataFrame, folders: JobFolders, statements: Mapping[str, str],
                interval: int | str = "1 hour", trigger: dict | None = None) -> DataFrame:
    """Run ``statements`` (by report name) on each interval's table ``words`` of a line stream.

    Tokens are kept by interval.  When lines of an interval arrive, its reports are worked out
    anew over all its tokens so far and replace the earlier ones, so late lines count and a
    statement needn't be a sum.  A statement returns ``word`` and ``total``.  Use intervals that
    are worth a Spark job, such as hours.
    """
    spark = lines.sparkSession
    output = folders.of_run(spark)
    words_folder, reports_folder = os.path.join(output, "words"), os.path.join(output, "reports")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tokens = tokenize(batch, "line", keep=("ts",)).select(
            F.unix_seconds(interval_end(F.col("ts"), interval)).alias("interval"), "word").persist()
        write_slices(tokens, batch_id, words_folder, "interval")
        ends = sorted(r.interval for r in tokens.select("interval").distinct().collect())
        tokens.unpersist()
        for at in range(0, len(ends), INTERVALS_AT_ONCE):
            found = []
            for end in ends[at:at + INTERVALS_AT_ONCE]:
                parts = slice_batches(batch.sparkSession, words_folder, "interval", end)
                words = batch.sparkSession.read.schema(WORD_SCHEMA).parquet(
                    *(path for written_by, path in parts.items() if written_by <= batch_id))
                found.append(reports_of(words, statements, end).withColumn("interval", F.lit(end)))
            write_slices(reduce(DataFrame.union, found), batch_id, reports_folder, "interval")

    run_foreach_batch(lines, handle, folders.checkpoint, trigger)
    return read_reports(spark, words_folder, reports_folder)


def _intervals(spark: SparkSession, folder: str) -> list[int]:
    names = list_names(spark, folder) if path_exists(spark, folder) else []
    return [int(n.split("=")[1]) for n in names if n.startswith("interval=")]


def read_reports(spark: SparkSession, words_folder: str, reports_folder: str) -> DataFrame:
    """The latest reports of every interval; a statement may find nothing where it once did."""
    paths = []
    for end in _intervals(spark, words_folder):
        latest = max(slice_batches(spark, words_folder, "interval", end))
        path = slice_batches(spark, reports_folder, "interval", end).get(latest)
        paths += [path] if path else []
    return spark.read.schema(REPORT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], REPORT_SCHEMA)
