"""Exact percentiles from counted values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def counted_percentiles(counts: DataFrame, keys: Sequence[str], percents: Mapping[str, int],
                        value_col: str = "value", count_col: str = "n", **sums: Column) -> DataFrame:
    """Percentiles of ``value_col`` per group, each value occurring ``count_col`` times.

    ``percents`` maps an output column to a percentage: the smallest value that at least so many
    percent of the group's values do not exceed.  ``counts`` has one row per group and value, so
    a group is as large as its number of different values.  ``sums`` are further aggregates.
    """
    group = Window.partitionBy(*keys)
    up_to = group.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.select("*", F.sum(count_col).over(up_to).alias("_up_to"), F.sum(count_col).over(group).alias("_all"))
    return placed.groupBy(*keys).agg(
        *(column.alias(name) for name, column in sums.items()),
        *(F.min(F.when(100 * F.col("_up_to") >= percent * F.col("_all"), F.col(value_col))).alias(name)
          for name, percent in percents.items()))
