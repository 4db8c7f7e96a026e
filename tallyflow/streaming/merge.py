"""Keeping a table of interval word counts up to date as landed files arrive.

The table is kept by the hour.  A micro-batch adds its counts to the latest version of the hours
it touches and writes these hours anew, so the table has one row per interval and word, and late
lines correct intervals written long ago.  Which files are merged already is known to the stream's
checkpoint.  A replayed micro-batch starts from the versions before its own and replaces what it
wrote, so nothing is merged twice or left out, however files are cut or grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.counts import interval_counts
from tallyflow.operators.tokens import tokenize
from tallyflow.session import list_names, path_exists
from tallyflow.streaming.jobs import COUNT_SCHEMA, JobFolders, run_foreach_batch
from tallyflow.streaming.sinks import slice_batches, write_slices

HOUR = "floor(unix_seconds(batch_end) / 3600)"


def _latest(spark: SparkSession, table: str, hours: list[int], before: int | None = None) -> DataFrame:
    """The latest version of some hours of the table, or the one ``before`` a micro-batch."""
    paths = []
    for hour in hours:
        versions = [path for batch, path in slice_batches(spark, table, "hour", hour).items()
                    if before is None or batch < before]
        paths += versions[-1:]
    return spark.read.schema(COUNT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], COUNT_SCHEMA)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The merged counts: ``(batch_end, word, total)``, one row per interval and word."""
    names = list_names(spark, table) if path_exists(spark, table) else []
    return _latest(spark, table, [int(n.split("=")[1]) for n in names if n.startswith("hour=")])


def merge_job(lines: DataFrame, folders: JobFolders, interval: int | str = "10 seconds",
              trigger: dict | None = None) -> DataFrame:
    """Merge a stream of landed ``(ts, line)`` rows into the counts table and return it."""
    spark = lines.sparkSession
    table = folders.of_run(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = interval_counts(tokenize(batch, "line", keep=("ts",)), interval).persist()
        hours = [r.hour for r in counts.select(F.expr(HOUR).alias("hour")).distinct().collect()]
        merged = (counts.unionByName(_latest(spark, table, hours, before=batch_id))
                  .groupBy("batch_end", "word").agg(F.sum("total").alias("total")))
        write_slices(merged.withColumn("hour", F.expr(HOUR)).hint("rebalance", "hour"), batch_id, table, "hour")
        counts.unpersist()

    run_foreach_batch(lines, handle, folders.checkpoint, trigger)
    return read_merged(spark, table)
