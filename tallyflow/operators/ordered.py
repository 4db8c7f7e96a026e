"""What depends on the order of all rows, without bringing them into one task.

Rows are dealt to ranges of the order, one task each, and stored.  What a range needs to know of
all rows before it (how many there are, their largest value) is one small number per range, which
is carried on from range to range; the rest happens inside each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.session import written


#: Columns that only the work in ranges needs.
ADDED = ("range", "place", "carried")
#: Rows of one range, which one task sorts at a time; more rows make more ranges.
RANGE_ROWS = 250_000


def in_ranges(df: DataFrame, order_cols: Sequence[str], name: str) -> DataFrame:
    """``df`` stored in ranges of ``order_cols``, numbered in the column ``range``; ``place`` numbers
    the rows of each range in order, from 1."""
    ranges = df.repartitionByRange(df.count() // RANGE_ROWS + 1, *order_cols).sortWithinPartitions(*order_cols)
    # the lower 33 bits of this id count the rows of a task
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1
    return written(ranges.select("*", F.spark_partition_id().alias("range"), place.alias("place")), name)


def _with_carried(ranged: DataFrame, summary: Column, carry: Column) -> DataFrame:
    """``ranged`` with ``carried``: ``carry`` over the ``summary`` of all ranges before.

    Every range is a task of its own, however many there are.
    """
    # one row per range: this window never sees the data itself
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(summary.alias("summary")).select("range", carry.over(before).alias("carried"))
    last = ranged.agg(F.max("range")).first()[0] or 0
    return ranged.join(F.broadcast(ranges), "range").repartitionById(last + 1, F.col("range"))


def largest_before(df: DataFrame, value_col: str, order_cols: Sequence[str], out_col: str = "largest_before") -> DataFrame:
    """Add the largest ``value_col`` among all rows ahead in the order; null for the first row.

    ``order_cols`` must tell all rows apart.
    """
    carried = _with_carried(in_ranges(df, order_cols, "ordered-rows"), F.max(value_col), F.max("summary"))
    ahead = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return carried.withColumn(out_col, F.greatest("carried", F.max(value_col).over(ahead))).drop(*ADDED)


def total_before(df: DataFrame, value_col: str, order_cols: Sequence[str], out_col: str = "total_before") -> DataFrame:
    """Add the sum of ``value_col`` over all rows ahead in the order; 0 for the first row.

    ``order_cols`` must tell all rows apart.
    """
    carried = _with_carried(in_ranges(df, order_cols, "ordered-rows"), F.sum(value_col), F.sum("summary"))
    ahead = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    total = F.coalesce("carried", zero) + F.coalesce(F.sum(value_col).over(ahead), zero)
    return carried.withColumn(out_col, total).drop(*ADDED)


def numbered(df: DataFrame, order_cols: Sequence[str], out_col: str = "position") -> DataFrame:
    """Number all rows from 1 without gaps in the order of ``order_cols``; rows that are equal in
    them take neighbouring numbers."""
    carried = _with_carried(in_ranges(df, order_cols, "ordered-rows"), F.count("*"), F.sum("summary"))
    return carried.withColumn(out_col, F.coalesce("carried", F.lit(0)) + F.col("place")).drop(*ADDED)
