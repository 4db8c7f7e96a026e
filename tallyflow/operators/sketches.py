"""Approximate counting with bounded memory.

* distinct words per group: HyperLogLog++ (``approx_count_distinct``), a fixed
  few kilobytes per group;
* heavy hitters: a frequent-items sketch (``approx_top_k``);
* running totals for huge vocabularies: a count-min sketch kept as a small
  table of ``(row, column, count)`` cells, which is exactly the bounded state a
  streaming aggregation can hold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    tokens: DataFrame,
    group_cols: Sequence[str],
    word_col: str = "word",
    rsd: float = 0.02,
    out_col: str = "approx_distinct",
) -> DataFrame:
    """Estimate the number of distinct words per group with HyperLogLog++.

    The relative standard deviation ``rsd`` fixes the sketch size (2% uses
    4096 registers, about 3 KB per group), independent of the data.  The
    aggregate is partial before the shuffle, so tasks exchange sketches, not
    words; repeated words never raise an estimate.
    """
    return tokens.groupBy(*group_cols).agg(
        F.approx_count_distinct(word_col, rsd).cast("long").alias(out_col))


def heavy_hitters(
    tokens: DataFrame,
    support: float = 0.001,
    error: float = 0.00025,
    word_col: str = "word",
) -> DataFrame:
    """Words holding at least ``support`` of all tokens, with estimated counts.

    The tokens are summed up in a frequent-items sketch whose size depends on ``error`` alone,
    in one pass beside their number N.  An estimate is off by at most ``error * N``, and a word
    is reported when its estimate reaches ``(support - error) * N``, so every word with a count
    of at least ``support * N`` is reported.

    The result is ``(word, est_total)``.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    most = int(math.ceil(1.0 / (support - error)))
    tracked = max(most, int(math.ceil(3.0 / error)))
    summary = tokens.agg(F.expr(f"approx_top_k({word_col}, {most}, {tracked})").alias("top"),
                         F.count(F.lit(1)).alias("n"))
    return (summary.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.lit(support - error) * F.col("n"))
            .select(F.col("t.item").alias(word_col), F.col("t.count").cast("long").alias("est_total")))


def count_min_cells(
    tokens: DataFrame,
    width: int,
    depth: int,
    word_col: str = "word",
) -> DataFrame:
    """Count-min sketch of the words as a table of ``(cm_row, cm_col, cells)``.

    Row ``i`` hashes each word with ``xxhash64(i, word)`` into ``width``
    columns.  The table has at most ``width * depth`` rows whatever the data
    size, so as the state of a streaming aggregation it stays bounded.
    """
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("cm_row")
    return (
        tokens.select(word_col, rows)
        .select("cm_row", F.pmod(F.xxhash64(F.col("cm_row"), F.col(word_col)), F.lit(width)).alias("cm_col"))
        .groupBy("cm_row", "cm_col").agg(F.count(F.lit(1)).alias("cells"))
    )


def count_min_estimates(
    words: DataFrame,
    cells: DataFrame,
    width: int,
    depth: int,
    word_col: str = "word",
) -> DataFrame:
    """Estimate each word's count from count-min cells: ``(word, est_total)``.

    The estimate is the smallest of the word's ``depth`` cells, which is never
    below the true count.  ``words`` lists the words to report, one per row.
    The cells table is small and bounded (``width * depth`` rows), so the join
    against it is cheap.
    """
    probes = words.select(word_col, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("cm_row")) \
        .select(word_col, "cm_row",
                F.pmod(F.xxhash64(F.col("cm_row"), F.col(word_col)), F.lit(width)).alias("cm_col"))
    # The cells table has at most width * depth rows, a bound fixed by the
    # sketch shape and not by the data, so broadcasting it is safe.
    return (
        probes.join(F.broadcast(cells), ["cm_row", "cm_col"], "left")
        .groupBy(word_col)
        .agg(F.min(F.coalesce(F.col("cells"), F.lit(0))).cast("long").alias("est_total"))
    )


def count_min_shape(error: float, failure: float) -> tuple[int, int]:
    """Width and depth so that an estimate exceeds the count by more than
    ``error * N`` with probability at most ``failure`` (Cormode and Muthukrishnan)."""
    width = int(math.ceil(math.e / error))
    depth = max(1, int(math.ceil(math.log(1.0 / failure))))
    return width, depth
