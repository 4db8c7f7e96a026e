"""User-defined keyed state: fold each key's new values into its previous state.

This is the general form of a running count: for every interval in which a key
has new values, a user function receives those values and the key's previous
state (``None`` before the first) and returns the new state, or ``None`` to
drop it.  The updated state of each changed key is emitted per interval.

Values are aggregated per (key, interval) by Spark before any Python runs, so
the function sees one row per interval in which the key occurs, never one row
per token; a very frequent key costs as many rows as the time span has
intervals.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from tallyflow.functions.python import ship_by_value

ship_by_value(sys.modules[__name__])


# fold(count of one interval, previous state or None) -> new state or None
Fold = Callable[[int, object], object]


def sum_fold(value: int, state: object) -> object:
    """Running count: add this interval's count to the previous total."""
    return int(value) + (int(state) if state is not None else 0)


def fold_keyed_state(
    counts: DataFrame,
    fold: Fold = sum_fold,
    state_type: str = "bigint",
    key_col: str = "word",
    time_col: str = "batch_end",
    value_col: str = "total",
    out_col: str = "total",
) -> DataFrame:
    """Apply ``fold`` per key over its intervals in time order.

    ``counts`` holds ``(time_col, key_col, value_col)`` rows, one per key and
    interval.  Returns ``(time_col, key_col, out_col)`` with the state after
    each interval in which the key had a value; intervals after which ``fold``
    returned ``None`` (state removed) give no row.

    Rows are hash-partitioned by key and sorted by (key, time) inside each
    partition; one Python pass per partition then folds key after key, with
    the state carried across Arrow batches.  No group is ever materialized as
    a whole, so a key's history costs only its own rows streaming past.
    """
    time_type = counts.schema[time_col].dataType.simpleString()
    key_type = counts.schema[key_col].dataType.simpleString()
    schema = f"{time_col} {time_type}, {key_col} {key_type}, {out_col} {state_type}"

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            times, keys, outs = [], [], []
            for t, k, v in zip(pdf[time_col], pdf[key_col], pdf[value_col]):
                if k != current:
                    current, state = k, None
                state = fold(v, state)
                if state is not None:
                    times.append(t)
                    keys.append(k)
                    outs.append(state)
            yield pd.DataFrame({time_col: times, key_col: keys, out_col: outs})

    ordered = (counts.select(time_col, key_col, value_col)
               .repartition(key_col)
               .sortWithinPartitions(key_col, time_col))
    return ordered.mapInPandas(apply, schema)


#: fold(count of one interval, previous state or None, end of the interval in epoch seconds)
#: -> new state as a tuple of its fields, or None
StreamFold = Callable[[int, object, int], object]


def running_total(value: int, state: object, end: int) -> object:
    """Running count as a streaming fold."""
    return ((state[0] if state else 0) + value,)


def partial_counts(tokens: DataFrame, key_col: str = "word", end_col: str = "interval") -> DataFrame:
    """Count a stream's tokens per key and interval inside each Arrow batch, before any shuffle.

    Returns ``(key_col, end_col, n)``; a very frequent key moves as one row per interval and
    batch instead of one per token.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).group_by([key_col, end_col]).aggregate([([], "count_all")])
            yield from table.rename_columns([key_col, end_col, "n"]).to_batches()

    key_type = tokens.schema[key_col].dataType.simpleString()
    return tokens.select(key_col, end_col).mapInArrow(counted, f"{key_col} {key_type}, {end_col} bigint, n bigint")


def fold_stream_state(counts: DataFrame, fold: StreamFold = running_total, state_type: str = "total bigint",
                      key_col: str = "word", end_col: str = "interval") -> DataFrame:
    """Fold a stream's interval counts into a state per key, of any type, right for late rows.

    ``counts`` is a stream of ``(key_col, end_col, n)`` rows that add up, with ``end_col`` in epoch
    seconds (see :func:`partial_counts`).  ``state_type`` lists the fields of the state.  Emits
    ``(key_col, end_col, n, <state fields>)`` for each interval whose state is new or changed, in
    output mode ``update``: the latest row of a key and interval is the valid one.  Intervals after
    which ``fold`` returns None have null state fields, and the next one starts afresh.

    Spark's state store keeps the state of each key and its count per interval (16 bytes each).
    New intervals continue from the state; rows that arrive for an earlier interval, however late,
    make the key's counts be folded again, and all states from there on are emitted anew.
    """
    names = [field.split()[0] for field in state_type.split(",")]
    key_type = counts.schema[key_col].dataType.simpleString()

    def apply(key, frames: Iterator[pd.DataFrame], kept):
        ends, values, state = kept.get if kept.exists else ([], [], None)
        new: dict[int, int] = {}
        for frame in frames:
            for end, n in zip(frame[end_col].tolist(), frame["n"].tolist()):
                new[end] = new.get(end, 0) + n
        first = min(new)
        if ends and first <= ends[-1]:
            for end, n in zip(ends, values):
                new[end] = new.get(end, 0) + n
            ends, values, state = [], [], None
        rows = []
        for end in sorted(new):
            state = fold(new[end], state, end)
            if end >= first:
                rows.append((key[0], end, new[end], *(state or [None] * len(names))))
        ordered = sorted(new)
        kept.update((list(ends) + ordered, list(values) + [new[end] for end in ordered], state))
        yield pd.DataFrame(rows, columns=[key_col, end_col, "n", *names])

    return counts.groupBy(key_col).applyInPandasWithState(
        apply,
        outputStructType=f"{key_col} {key_type}, {end_col} bigint, n bigint, {state_type}",
        stateStructType=f"ends array<bigint>, counts array<bigint>, state struct<{_struct_fields(state_type)}>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def _struct_fields(fields: str) -> str:
    return ", ".join(":".join(field.split(None, 1)) for field in fields.split(","))
