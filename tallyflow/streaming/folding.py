"""A job that folds each word's counts into a state by a user's own function."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.time import interval_end
from tallyflow.operators.state import StreamFold, fold_stream_state, partial_counts
from tallyflow.operators.tokens import tokenize
from tallyflow.streaming.jobs import JobFolders, run_foreach_batch
from tallyflow.streaming.sinks import read_batches, write_batch


def folding_job(lines: DataFrame, folders: JobFolders, interval: int | str, fold: StreamFold, state_type: str,
                trigger: dict | None = None) -> DataFrame:
    """Fold the interval counts of each word of a line stream into its state.

    Returns ``(batch_end, word, total, <state fields>)`` for every interval in which the word
    occurs, as if all lines had arrived in order.  State and progress live in the job's checkpoint
    folder; see :func:`tallyflow.operators.state.fold_stream_state` for ``fold`` and ``state_type``.
    """
    spark = lines.sparkSession
    output = folders.of_run(spark)
    tokens = tokenize(lines, "line", keep=("ts",)).select(
        "word", F.unix_seconds(interval_end(F.col("ts"), interval)).alias("interval"))
    states = fold_stream_state(partial_counts(tokens), fold, state_type)
    run_foreach_batch(states, lambda batch, batch_id: write_batch(batch, batch_id, output),
                      folders.checkpoint, trigger, output_mode="update")
    row = F.struct(*(c for c in states.columns if c not in ("word", "interval")))
    latest = (read_batches(spark, output, states.schema, with_batch_id=True)
              .groupBy("interval", "word").agg(F.max_by(row, "batch_id").alias("row")))
    return latest.select(F.timestamp_seconds("interval").alias("batch_end"), "word", "row.*") \
        .withColumnRenamed("n", "total")
