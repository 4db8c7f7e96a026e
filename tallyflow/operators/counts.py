"""Keyed counts: per interval, per sliding window, over a whole table, and the
stream-static join that adds static counts to interval counts.

Every count is a ``groupBy().count()``: Spark plans a partial aggregate before
the shuffle, so a hot word is summed inside each task and the exchange carries
one row per task and key, never one row per token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.time import interval_end, seconds_of, window_ends


#: Slides up to which windows are summed from the counts per slide; the query grows with the square
#: of their number, and windows of hundreds of slides would not fit into Spark's driver.
MOST_SLIDES = 12


def word_totals(tokens: DataFrame, keys: Sequence[str] = (), word_col: str = "word") -> DataFrame:
    """Count tokens per word (and optional extra keys): ``(keys..., word, total)``."""
    return (
        tokens.groupBy(*keys, word_col)
        .agg(F.count(F.lit(1)).alias("total"))
    )


def assign_batches(df: DataFrame, interval: int | str, ts_col: str = "ts",
                   out_col: str = "batch_end", offset: int | str = 0) -> DataFrame:
    """Add the end of the epoch-aligned interval holding each row's timestamp."""
    return df.withColumn(out_col, interval_end(F.col(ts_col), interval, offset))


def interval_counts(
    tokens: DataFrame,
    interval: int | str,
    keys: Sequence[str] = (),
    ts_col: str = "ts",
    word_col: str = "word",
    out_col: str = "batch_end",
    offset: int | str = 0,
) -> DataFrame:
    """Count tokens per (keys, interval end, word): ``(keys..., batch_end, word, total)``.

    Intervals are epoch-aligned (shifted by ``offset``) and end-labelled: a
    token at ``ts`` counts in the interval ``[batch_end - interval, batch_end)``.
    Only pairs that occur give rows.
    """
    return (
        tokens.groupBy(*keys, interval_end(F.col(ts_col), interval, offset).alias(out_col),
                       word_col)
        .agg(F.count(F.lit(1)).alias("total"))
    )


def sliding_counts(
    tokens: DataFrame,
    length: int | str,
    slide: int | str,
    keys: Sequence[str] = (),
    ts_col: str = "ts",
    word_col: str = "word",
    out_col: str = "window_end",
    offset: int | str = 0,
) -> DataFrame:
    """Count tokens per sliding window: ``(keys..., window_end, word, total)``.

    Windows are ``length`` long and end every ``slide``; partial windows at the
    start and the windows running past the last row are included.

    Windows made of a few whole slides are summed from the counts per slide, in the
    order of time for each word, so that no task holds a row for every window of
    a token.  A very frequent word has at most one row per slide there.  Other
    windows get a copy of each token.
    """
    length_us, slide_us = seconds_of(length) * 1_000_000, seconds_of(slide) * 1_000_000
    if length_us % slide_us or length_us // slide_us > MOST_SLIDES:
        ends = window_ends(F.col(ts_col), length, slide, offset)
        return (
            tokens.select(*keys, word_col, F.explode(ends).alias(out_col))
            .where(F.col(out_col).isNotNull())
            .groupBy(*keys, out_col, word_col)
            .agg(F.count(F.lit(1)).alias("total"))
        )
    slides = interval_counts(tokens, slide, keys, ts_col, word_col, "_end", offset).where(F.col("_end").isNotNull())
    end_us = F.unix_micros("_end")
    by_word = Window.partitionBy(*keys, word_col).orderBy(end_us)
    # The windows that hold a slide end with it or up to length - slide later; the later one ends, the
    # fewer earlier slides it holds.  Those from the word's next slide on are left to that slide.
    ends = window_ends(F.timestamp_micros(end_us - slide_us), length, slide, offset)
    windows = [
        F.struct(ends[i].alias("end"),
                 F.sum("total").over(by_word.rangeBetween((i + 1) * slide_us - length_us, 0)).alias("total"))
        for i in range(length_us // slide_us)]
    return (
        slides.select(*keys, word_col, F.lead("_end").over(by_word).alias("_next"), F.array(*windows).alias("_windows"))
        .select(*keys, word_col, "_next", F.explode("_windows").alias("_window"))
        .where(F.col("_next").isNull() | (F.col("_window.end") < F.col("_next")))
        .select(*keys, F.col("_window.end").alias(out_col), word_col, "_window.total")
    )


def join_static(
    counts: DataFrame,
    static_counts: DataFrame,
    stream_total: str = "stream_total",
    static_total: str = "static_total",
    word_col: str = "word",
) -> DataFrame:
    """Inner-join interval counts to static word counts on the word.

    Both sides are already aggregated, so the join is one-to-one per interval
    and cannot multiply counts.  No broadcast is forced: adaptive execution
    turns the join into a broadcast at run time only when the static side's
    measured size is under the broadcast threshold, and otherwise keeps a
    sort-merge join.  Words missing from either side give no row.
    """
    left = counts.withColumnRenamed("total", stream_total)
    right = static_counts.select(word_col, F.col("total").alias(static_total))
    return left.join(right, on=word_col, how="inner")


def combined_counts(
    counts: DataFrame,
    static_counts: DataFrame,
    time_col: str = "batch_end",
    keep_parts: bool = False,
    stream_total: str = "stream_total",
    static_total: str = "static_total",
) -> DataFrame:
    """Join interval counts to static counts and add the two into ``total``."""
    joined = join_static(counts, static_counts, stream_total, static_total)
    parts = [stream_total, static_total] if keep_parts else []
    return joined.select(
        time_col, "word", *parts,
        (F.col(stream_total) + F.col(static_total)).alias("total"),
    )
