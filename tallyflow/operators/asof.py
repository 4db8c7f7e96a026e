"""For each row, the latest earlier row of another table with the same keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.time import seconds_of


def latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], ts_col: str = "ts",
                  tie_col: str = "delivery_id", out_col: str = "latest", slot: int | str = "1 hour") -> DataFrame:
    """``left`` with ``out_col``: the row of ``right`` with equal ``keys`` and the latest ``ts_col``
    not after that of ``left``, then the largest ``tie_col``; null if there is none.

    Rows are sorted by key and slot of time, and the latest row of earlier slots is carried into
    each, so no pair of rows is ever joined and a busy key is spread over its slots.  Rows with a
    null key match nothing.
    """
    known = reduce(and_, (F.col(k).isNotNull() for k in keys))
    slot_of = F.floor(F.unix_seconds(ts_col) / seconds_of(slot)).alias("_slot")
    # ordered by time, then tie_col, so the largest struct is the latest row
    whole = F.struct(ts_col, tie_col, *(c for c in right.columns if c not in (ts_col, tie_col, *keys)))
    rights = right.where(known).select(*keys, slot_of, F.col(ts_col).alias("_at"), whole.alias(out_col))
    nothing = F.lit(None).cast(rights.schema[out_col].dataType)
    lefts = left.where(known).select(
        *keys, slot_of, F.col(ts_col).alias("_at"), nothing.alias(out_col), F.struct(*left.columns).alias("_row"))

    slots = (rights.select(*keys, "_slot", out_col).unionByName(lefts.select(*keys, "_slot", out_col))
             .groupBy(*keys, "_slot").agg(F.max(out_col).alias(out_col)))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(*keys, "_slot", F.lit(None).cast("timestamp").alias("_at"),
                           F.last(out_col, ignorenulls=True).over(earlier).alias(out_col)).where(
        F.col(out_col).isNotNull())

    so_far = (Window.partitionBy(*keys, "_slot")
              .orderBy(F.col("_at").asc_nulls_first(), F.col("_row").isNotNull(), F.col(f"{out_col}.{tie_col}"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    no_row = F.lit(None).cast(lefts.schema["_row"].dataType).alias("_row")
    matched = (rights.unionByName(carried).select("*", no_row).unionByName(lefts)
               .select("_row", F.last(out_col, ignorenulls=True).over(so_far).alias(out_col))
               .where(F.col("_row").isNotNull()).select("_row.*", out_col))
    return matched.unionByName(left.where(~known).select("*", nothing.alias(out_col)))
