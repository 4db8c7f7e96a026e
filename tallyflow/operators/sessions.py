"""Runs of a user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.time import seconds_of


def sessions(events: DataFrame, pause: int | str, key_col: str = "user_id", ts_col: str = "ts",
             tie_col: str = "delivery_id", last_col: str = "path") -> DataFrame:
    """Sessions of each key: ``(key_col, session_start, session_end, events, last_<last_col>)``.

    An event that comes ``pause`` or more after the one before opens a new session.  ``last_col``
    is taken from the latest event, by ``ts_col`` and then ``tie_col``.

    Events that lie in the same slot of the length ``pause`` always share a session, so they are
    summed up first, before any shuffle; what is then put in order per key is one row per slot,
    however busy the key is.
    """
    us = seconds_of(pause) * 1_000_000
    slots = events.groupBy(key_col, F.floor(F.unix_micros(ts_col) / us).alias("_slot")).agg(
        F.min(ts_col).alias("_start"), F.max(ts_col).alias("_end"), F.count("*").alias("_n"),
        F.max(F.struct(ts_col, tie_col, last_col)).alias("_last"))
    in_order = Window.partitionBy(key_col).orderBy("_slot")
    idle = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(in_order))
    opened = slots.withColumn("_opens", F.coalesce(idle >= us, F.lit(True)).cast("int"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (opened.withColumn("_session", F.sum("_opens").over(so_far)).groupBy(key_col, "_session")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("_n").alias("events"), F.max("_last").alias("_last"))
            .select(key_col, "session_start", "session_end", "events",
                    F.col(f"_last.{last_col}").alias(f"last_{last_col}")))
