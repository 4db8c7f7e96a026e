"""Idempotent micro-batch sinks, and console previews.

A Structured Streaming sink is at-least-once: after a failure the last
micro-batch runs again with the same ``batch_id``.  Every writer here therefore
overwrites exactly the folder of its ``batch_id`` (or of its interval and
``batch_id``), so a replay replaces its own output and never duplicates it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators.ranking import top_k_per_group
from tallyflow.session import list_names, path_exists

BATCH_COL = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COL}={int(batch_id)}")


def write_batch(df: DataFrame, batch_id: int, root: str) -> None:
    """Overwrite the folder of this ``batch_id`` under ``root`` with ``df``."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 with_batch_id: bool = False) -> DataFrame:
    """Read back everything written by :func:`write_batch` under ``root``."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    if path_exists(spark, root):
        df = spark.read.schema(full).parquet(root)
    else:  # no micro-batch has written yet
        df = spark.createDataFrame([], full)
    return df if with_batch_id else df.drop(BATCH_COL)


def count_batches(spark: SparkSession, root: str) -> int:
    """How many micro-batches :func:`write_batch` has written under ``root``."""
    names = list_names(spark, root) if path_exists(spark, root) else []
    return sum(name.startswith(f"{BATCH_COL}=") for name in names)


def read_some_batches(spark: SparkSession, root: str, schema: T.StructType, batches: range) -> DataFrame:
    """What :func:`write_batch` wrote for ``batches``; no other folder is listed or read."""
    folders = [batch_folder(root, b) for b in batches]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_slices(df: DataFrame, batch_id: int, root: str, slice_col: str) -> None:
    """Write each slice of ``df`` to ``<slice_col>=<value>/batch_id=<batch_id>`` under ``root``.

    A replayed micro-batch brings the same slices and so replaces exactly what it wrote before.
    """
    (df.withColumn(BATCH_COL, F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(slice_col, BATCH_COL).parquet(root))


def slice_batches(spark: SparkSession, root: str, slice_col: str, value: int) -> dict[int, str]:
    """The folders of one slice by the micro-batch that wrote them, oldest first."""
    folder = os.path.join(root, f"{slice_col}={value}")
    if not path_exists(spark, folder):
        return {}
    found = (n for n in list_names(spark, folder) if n.startswith(f"{BATCH_COL}="))
    return dict(sorted((int(n.split("=")[1]), os.path.join(folder, n)) for n in found))


def print_preview(
    counts: DataFrame,
    time_col: str,
    rows: int = 10,
    value_col: str = "total",
    truncate: int = 20,
    label: str | None = None,
) -> None:
    """Print the ``rows`` largest counts of every interval in ``counts``.

    Rows are ordered by count descending, then word, and cells are cut to
    ``truncate`` characters.  Each interval's preview is picked and formatted
    as one text on the executors (the data is already partitioned by interval
    after the top-k), then streamed to the driver one partition at a time, so
    no global sort runs and the driver holds one partition's previews at most.
    """
    head = top_k_per_group(counts, [time_col], rows, value_col=value_col, rank_col="_rank")
    cells = [_cut(F.col(c).cast("string"), truncate)
             for c in counts.columns if c != time_col]
    line = F.concat(F.lit("("), F.concat_ws(",", *cells), F.lit(")"))
    rule = F.lit("-" * 43)
    per_interval = (
        head.groupBy(time_col)
        .agg(F.sort_array(F.collect_list(F.struct("_rank", line.alias("text")))).alias("rows"))
        .select(time_col, F.concat_ws(
            "\n", rule,
            F.concat(F.lit(f"{label or 'Time'}: "), F.col(time_col).cast("string")),
            rule, F.array_join(F.col("rows.text"), "\n")).alias("preview"))
        .sortWithinPartitions(time_col)
    )
    for row in per_interval.toLocalIterator():
        print(row.preview)


def _cut(text, width: int):
    """Cut a string column to ``width`` characters the way ``show()`` does."""
    if not width:
        return text
    if width < 4:
        return F.substring(text, 1, width)
    return F.when(F.length(text) > width,
                  F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(text)
