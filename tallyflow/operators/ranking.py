"""Top-k words per group, and top-k of running totals at every step of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.time import seconds_of


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int = 10,
    value_col: str = "total",
    tie_col: str = "word",
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``k`` rows of each group with the largest ``value_col``.

    Ties are broken by ``tie_col`` ascending (byte order of UTF-8, which is
    code-point order).  ``rank_col`` is the 1-based position as INT.  The filter
    on ``row_number`` lets Spark insert a per-task group limit before the
    shuffle, so at most ``k`` rows per group and task cross the network even
    for a group with millions of words.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc(), F.col(tie_col).asc())
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def running_top_k(
    counts: DataFrame,
    step: int | str,
    k: int = 10,
    time_col: str = "batch_end",
    word_col: str = "word",
    radix: int = 8,
    times: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` words by running total at every step from the first to the last.

    ``counts`` holds ``(time_col, word, total)`` per step end, e.g. the output of
    :func:`tallyflow.operators.counts.interval_counts` with the same step.  The
    result has one row per kept ``(time_col, word)`` with the running total and
    its rank, for every step end from the first to the last, idle steps included.
    ``times`` optionally holds the step ends in ``time_col`` where they are cheaper to read
    than from ``counts``, which would otherwise be computed twice.

    The full snapshot (every word at every step) is never built.  Running totals
    only grow, so a word's best row is its latest, and "top-k distinct words by
    best row" is a mergeable summary: the top-k of a union is contained in the
    union of the parts' top-k.  Each step's summary is the top-k of the words
    that changed in it; the summary of all steps up to ``t`` is then built by a
    prefix scan in base ``radix``: after round ``r`` a row at ``t`` summarizes the
    ``radix**r`` steps ending at ``t``, so ``ceil(log_radix(steps))`` small
    shuffles of at most ``radix * k`` rows per step cover the whole span.
    """
    step_us = seconds_of(step) * 1_000_000
    by_word = Window.partitionBy(word_col).orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    changes = counts.select(
        F.unix_micros(F.col(time_col)).alias("t"), word_col,
        F.sum("total").over(by_word).alias("v"),
    )
    summary = top_k_per_group(changes, ["t"], k, value_col="v", tie_col=word_col, rank_col="r")

    # Span of the steps: one row, so bounded whatever the data size.
    span = (counts if times is None else times).agg(F.min(F.unix_micros(time_col)).alias("lo"),
                                                    F.max(F.unix_micros(time_col)).alias("hi")).first()
    if span is None or span["lo"] is None:
        return counts.sparkSession.createDataFrame(
            [], f"{time_col} timestamp, {word_col} string, total bigint, rank int")
    lo_us, hi_us = int(span["lo"]), int(span["hi"])
    n_steps = (hi_us - lo_us) // step_us + 1
    rounds = 0
    while radix ** rounds < n_steps:
        rounds += 1

    state = summary.select("t", word_col, "v")
    for r in range(rounds):
        shift = radix ** r * step_us
        copies = [F.col("t") + F.lit(j * shift) for j in range(radix)]
        spread = state.select(
            F.explode(F.array(*copies)).alias("t"), word_col, "v",
        ).where(F.col("t") <= F.lit(hi_us))
        best = spread.repartition("t").groupBy("t", word_col).agg(F.max("v").alias("v"))
        state = top_k_per_group(best, ["t"], k, value_col="v", tie_col=word_col, rank_col="r") \
            .select("t", word_col, "v")

    final = top_k_per_group(state, ["t"], k, value_col="v", tie_col=word_col, rank_col="rank")
    return final.select(
        F.timestamp_micros("t").alias(time_col), word_col,
        F.col("v").cast("long").alias("total"), "rank",
    )

