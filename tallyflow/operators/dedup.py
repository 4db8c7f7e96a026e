"""Keeping only the first delivery of a repeated message."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Keep, per key, the first row by ``order_cols`` ascending.

    Rows with a null in any key column are not grouped at all and are all
    kept, so a missing id (often a large share of rows) never forms one huge
    group in a single task.  The ``row_number() == 1`` filter lets Spark keep
    one row per key and task before the shuffle.
    """
    has_key = F.lit(True)
    for c in key_cols:
        has_key = has_key & F.col(c).isNotNull()
    keyed = df.where(has_key)
    unkeyed = df.where(~has_key)
    w = Window.partitionBy(*key_cols).orderBy(*[F.col(c).asc() for c in order_cols])
    firsts = keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
    return firsts.unionByName(unkeyed)


def distinct_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key when rows sharing a key are exact copies.

    ``dropDuplicates`` is planned as a partial aggregate, so copies inside a
    task collapse before the shuffle on the key.
    """
    return df.dropDuplicates(list(key_cols))
