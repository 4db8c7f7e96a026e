"""Running totals: per interval in which a word occurs, and full snapshots.

A running total is a windowed ``sum`` per word ordered by time, over counts
that were already aggregated per interval.  The window partitions by word, so a
very frequent word holds at most one row per interval of the time span, never
one row per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.time import seconds_of


def running_totals(
    counts: DataFrame,
    initial: DataFrame | None = None,
    time_col: str = "batch_end",
    word_col: str = "word",
    total_col: str = "total",
) -> DataFrame:
    """Running total of each word at every interval in which it occurs.

    ``counts`` holds ``(time_col, word, total)`` per interval.  The result has
    the same rows with ``total`` replaced by the word's count over all intervals
    up to and including this one.  ``initial`` optionally holds saved totals
    ``(word, total)`` from an earlier run; they are added to every row of their
    word, and saved words that never occur give no row.  Under another ``total_col``
    the running total stands beside the interval's own ``total``.

    The saved totals are unioned in as rows ordered before every interval, so
    one shuffle by word serves both inputs and no join is needed.
    """
    rows = counts.select(F.col(time_col), word_col, F.col("total").cast("long"),
                         F.lit(False).alias("_saved"))
    if initial is not None:
        seed = initial.select(F.lit(None).cast(rows.schema[time_col].dataType).alias(time_col),
                              word_col, F.col("total").cast("long"), F.lit(True).alias("_saved"))
        rows = rows.unionByName(seed)
    w = (Window.partitionBy(word_col)
         .orderBy(F.col(time_col).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.withColumn(total_col, F.sum("total").over(w))
        .where(~F.col("_saved"))
        .drop("_saved")
    )


def running_snapshots(
    counts: DataFrame,
    step: int | str,
    time_col: str = "batch_end",
    word_col: str = "word",
) -> DataFrame:
    """Running total of every word seen so far, at every step end.

    Snapshot ends run every ``step`` from the first to the last step end present
    in ``counts`` (which must be counted with the same step), idle steps
    included.  A word's row repeats its latest total until it changes.  The
    output is vocabulary times steps by definition; it is generated by
    ``explode`` of each total's validity range, so no step is joined to all
    words and nothing passes through the driver.
    """
    step_us = seconds_of(step) * 1_000_000
    t = F.unix_micros(F.col(time_col))
    last_us = counts.select(F.max(t)).scalar()
    w_sum = (Window.partitionBy(word_col).orderBy(time_col)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_next = Window.partitionBy(word_col).orderBy(time_col)
    ranged = counts.select(
        t.alias("t"), word_col,
        F.sum("total").over(w_sum).alias("total"),
        F.lead(t).over(w_next).alias("t_next"),
    )
    until = F.coalesce(F.col("t_next") - F.lit(step_us), last_us)
    return ranged.select(
        F.explode(F.sequence(F.col("t"), until, F.lit(step_us))).alias("t"),
        word_col, F.col("total").cast("long").alias("total"),
    ).select(F.timestamp_micros("t").alias(time_col), word_col, "total")
