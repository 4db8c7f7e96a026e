"""Queries over the socket line feed (``line_feed``)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.text import split_tokens
from tallyflow.functions.time import interval_end
from tallyflow.operators.counts import (
    assign_batches as stamp_batches,
    combined_counts,
    interval_counts,
    join_static,
    sliding_counts,
    word_totals,
)
from tallyflow.operators.dedup import distinct_by_key
from tallyflow.operators.ranking import running_top_k, top_k_per_group
from tallyflow.operators.running import running_snapshots, running_totals
from tallyflow.operators.sketches import (
    approx_distinct,
    count_min_cells,
    count_min_estimates,
    count_min_shape,
    heavy_hitters,
)
from tallyflow.operators.state import fold_keyed_state, sum_fold
from tallyflow.operators.tokens import tokenize
from tallyflow.plans.common import feed_lines, feed_stream, job_folders
from tallyflow.plans.static import static_word_counts
from tallyflow.sources.tables import read_static_files, read_word_state
from tallyflow.streaming.jobs import (
    append_lines_job,
    counting_job,
    dedup_counting_job,
    joined_counting_job,
    run_foreach_batch,
    running_job,
    sliding_job,
    sql_counting_job,
    token_folders_job,
)
from tallyflow.streaming.merge import merge_job
from tallyflow.streaming.sinks import read_batches, write_batch

INTERVAL = "10 seconds"
WINDOW = "30 seconds"
SLIDE = "10 seconds"


def feed_tokens(spark: SparkSession, data_dir: str, keep=("ts",)) -> DataFrame:
    return tokenize(feed_lines(spark, data_dir), "line", keep=keep)


# ------------------------------------------------------------------ table queries

def tokenize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line: ``(line_id, ts, pos, word)``."""
    return tokenize(feed_lines(spark, data_dir), "line", keep=("line_id", "ts"), pos_col="pos") \
        .select("line_id", "ts", F.col("pos").cast("int"), "word")


def batch_preview(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each ten-second interval, with rank."""
    counts = interval_counts(feed_tokens(spark, data_dir), INTERVAL)
    return top_k_per_group(counts, ["batch_end"], k)


def vocabulary_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ten-second interval: lines (null lines included), tokens and distinct words.

    One scan: ``posexplode_outer`` keeps a row (with a null word) for lines
    without tokens, and the first row of each line marks it for the line count.
    A first aggregate per (interval, word) collapses repeats; the second per
    interval counts the distinct words.
    """
    rows = feed_lines(spark, data_dir).select(
        interval_end(F.col("ts"), INTERVAL).alias("batch_end"),
        F.posexplode_outer(split_tokens(F.col("line"))).alias("pos", "word"))
    per_word = rows.groupBy("batch_end", "word").agg(
        F.count("word").alias("tokens"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"))
    return per_word.groupBy("batch_end").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("tokens").cast("long").alias("tokens"),
        F.count("word").cast("long").alias("distinct_words"))


def sender_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per sender and ten-second interval."""
    tokens = feed_tokens(spark, data_dir, keep=("ts", "sender"))
    return interval_counts(tokens, INTERVAL, keys=["sender"])


def top_words_per_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every 30-second window ending every 10 seconds."""
    counts = sliding_counts(feed_tokens(spark, data_dir), WINDOW, SLIDE)
    return top_k_per_group(counts, ["window_end"], k)


def new_words_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every word and the end of the minute holding it."""
    first = feed_tokens(spark, data_dir).groupBy("word").agg(F.min("ts").alias("first_ts"))
    return first.select("word", "first_ts", interval_end(F.col("first_ts"), 60).alias("batch_end"))


def running_counts_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every hour, the running total of every word seen so far, idle hours included."""
    counts = interval_counts(feed_tokens(spark, data_dir), "1 hour")
    return running_snapshots(counts, "1 hour")


def running_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """After every minute, the ``k`` words with the highest running totals."""
    tokens = feed_tokens(spark, data_dir)
    times = tokens.select(interval_end(F.col("ts"), 60).alias("batch_end"))
    return running_top_k(interval_counts(tokens, 60), 60, k, times=times)


def distinct_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second word counts in which copies of a line (same line_id) count once."""
    lines = distinct_by_key(feed_lines(spark, data_dir).select("line_id", "ts", "line"), ["line_id"])
    return interval_counts(tokenize(lines, "line", keep=("ts",)), INTERVAL)


def approx_distinct_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct words of each ten-second interval (table form)."""
    tokens = feed_tokens(spark, data_dir).select(
        interval_end(F.col("ts"), INTERVAL).alias("batch_end"), "word")
    return approx_distinct(tokens, ["batch_end"])


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words holding at least a thousandth of all tokens, from Misra-Gries summaries."""
    return heavy_hitters(feed_tokens(spark, data_dir, keep=()), support=0.001, error=0.00025)


def keyed_state_update(spark: SparkSession, data_dir: str, fold=sum_fold) -> DataFrame:
    """Fold each word's per-interval counts into its state with ``fold``.

    With the default fold the state is the running count, emitted as
    ``(batch_end, word, total)`` for each ten-second interval in which the
    word changed.
    """
    counts = interval_counts(feed_tokens(spark, data_dir), INTERVAL)
    return running_totals(counts) if fold is sum_fold else fold_keyed_state(counts, fold)


def sliding_joined_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second sliding counts joined to, and added to, the static word counts."""
    windows = sliding_counts(feed_tokens(spark, data_dir), WINDOW, SLIDE)
    static = static_word_counts(read_static_files(spark, data_dir))
    return combined_counts(windows, static, time_col="window_end", keep_parts=True,
                           stream_total="window_total", static_total="static_total")


# ------------------------------------------------------------------ streaming jobs

def stream_lines(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Append every landed line, unchanged, to a table: ``(line_id, ts, sender, line)``."""
    folders = job_folders(spark, "stream_lines", work_dir)
    return append_lines_job(feed_stream(spark, data_dir), folders,
                            ["line_id", "ts", "sender", "line"], trigger)


def socket_word_counts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Count each word per one-second interval, writing counts and printing previews."""
    folders = job_folders(spark, "socket_word_counts", work_dir)
    return counting_job(feed_stream(spark, data_dir), folders, "1 second",
                        label="socket counts", trigger=trigger)


def socket_sql_word_counts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Per ten-second interval, count the words of table ``words`` with SQL."""
    folders = job_folders(spark, "socket_sql_word_counts", work_dir)
    return sql_counting_job(feed_stream(spark, data_dir), folders, INTERVAL, trigger=trigger)


def socket_windowed_word_counts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Count each word over the last 30 seconds, every 10 seconds."""
    folders = job_folders(spark, "socket_windowed_word_counts", work_dir)
    return sliding_job(feed_stream(spark, data_dir), folders, WINDOW, SLIDE, trigger=trigger)


def restart_sliding_counts(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Sliding 30-second counts that resume from their checkpoint folder.

    Pass the same ``work_dir`` to resume: files already read are skipped and a
    micro-batch that failed while writing is replayed into its own folder.
    """
    folders = job_folders(spark, "restart_sliding_counts", work_dir)
    return sliding_job(feed_stream(spark, data_dir), folders, WINDOW, SLIDE,
                       preview_rows=0, trigger=trigger)


def socket_joined_word_counts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Add each word's ten-second count to its count in the static files."""
    folders = job_folders(spark, "socket_joined_word_counts", work_dir)
    static = static_word_counts(read_static_files(spark, data_dir))
    return joined_counting_job(feed_stream(spark, data_dir), static, folders, INTERVAL,
                               trigger=trigger)


def socket_running_word_counts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Running total per word, every second; every launch begins from zero.

    Each launch gets its own run folder (under ``work_dir`` when given), so no
    state of an earlier launch is ever restored.
    """

    run = os.path.join(work_dir, f"run-{uuid.uuid4().hex}") if work_dir else None
    folders = job_folders(spark, "socket_running_word_counts", run)
    return running_job(feed_stream(spark, data_dir), folders, "1 second", trigger=trigger)


def resume_running_counts_from_state(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Running totals per ten-second interval that continue from saved totals."""
    folders = job_folders(spark, "resume_running_counts", work_dir)

    def saved(session):
        return read_word_state(session, data_dir).select("word", "total")

    return running_job(feed_stream(spark, data_dir), folders, INTERVAL, initial=saved,
                       preview_rows=0, trigger=trigger)


def foreach_batch_sink(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Write each ten-second interval's tokens to its own folder; read them all back."""
    folders = job_folders(spark, "foreach_batch_sink", work_dir)
    return token_folders_job(feed_stream(spark, data_dir), folders, INTERVAL, trigger)


def approx_running_counts(spark, data_dir, work_dir=None, trigger=None,
                          error: float = 0.0001, failure: float = 0.001) -> DataFrame:
    """Count-min running totals of the feed, never under-counting.

    Each micro-batch adds its count-min cells (at most width x depth rows) and
    its distinct words to the job folder; after the stream, every word is
    estimated from the summed cells.  Memory per micro-batch is bounded by the
    sketch, not by the vocabulary.
    """
    folders = job_folders(spark, "approx_running_counts", work_dir)
    width, depth = count_min_shape(error, failure)
    cells_root = folders.of_run(spark) + "/cells"
    words_root = folders.of_run(spark) + "/words"

    def handle(batch, batch_id):
        tokens = tokenize(batch, "line", keep=())
        write_batch(count_min_cells(tokens, width, depth), batch_id, cells_root)
        write_batch(tokens.select("word").distinct(), batch_id, words_root)

    run_foreach_batch(feed_stream(spark, data_dir), handle, folders.checkpoint, trigger)
    cell_schema = T.StructType([T.StructField("cm_row", T.IntegerType()),
                                T.StructField("cm_col", T.LongType()),
                                T.StructField("cells", T.LongType())])
    cells = read_batches(spark, cells_root, cell_schema) \
        .groupBy("cm_row", "cm_col").agg(F.sum("cells").alias("cells"))
    words = read_batches(spark, words_root, T.StructType([T.StructField("word", T.StringType())])) \
        .distinct()
    return count_min_estimates(words, cells, width, depth)


def socket_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every word over the whole feed (used to check the sketches)."""
    return word_totals(feed_tokens(spark, data_dir, keep=()))


def merge_interval_counts(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Ten-second word counts kept up to date by merging in each landed file."""
    folders = job_folders(spark, "merge_interval_counts", work_dir)
    return merge_job(feed_stream(spark, data_dir), folders, INTERVAL, trigger)


def stream_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second socket-feed counts joined to the static-file counts, both totals kept:
    ``(batch_end, word, stream_total, static_total)``, words on both sides only."""
    counts = interval_counts(feed_tokens(spark, data_dir), INTERVAL)
    static = static_word_counts(read_static_files(spark, data_dir))
    return join_static(counts, static).select("batch_end", "word", "stream_total", "static_total")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with the end of its ten-second interval: ``(batch_end, line_id, line)``."""
    return stamp_batches(feed_lines(spark, data_dir), INTERVAL).select("batch_end", "line_id", "line")


def socket_dedup_word_counts(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Streaming ten-second word counts in which a re-sent line counts once.

    The stream's own state remembers the line ids, so copies that land after a restart are
    still recognized.
    """
    folders = job_folders(spark, "socket_dedup_word_counts", work_dir)
    stream = feed_stream(spark, data_dir).select("ts", "line", "line_id")
    return dedup_counting_job(stream, folders, INTERVAL, ["line_id"], [], trigger=trigger)


def approx_distinct_words_per_interval(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Streaming HyperLogLog estimate of the distinct words per ten-second interval.

    Each micro-batch stores one fixed-size sketch per interval it touches; sketches of an
    interval are merged when read, so lines count however late they land.
    """
    folders = job_folders(spark, "approx_distinct_words_per_interval", work_dir)
    output = folders.of_run(spark)

    def handle(batch, batch_id):
        tokens = tokenize(batch, "line", keep=("ts",)).select(
            interval_end(F.col("ts"), INTERVAL).alias("batch_end"), "word")
        write_batch(tokens.groupBy("batch_end").agg(F.hll_sketch_agg("word", 13).alias("sketch")),
                    batch_id, output)

    run_foreach_batch(feed_stream(spark, data_dir), handle, folders.checkpoint, trigger)
    schema = T.StructType([T.StructField("batch_end", T.TimestampType()),
                           T.StructField("sketch", T.BinaryType())])
    return read_batches(spark, output, schema).groupBy("batch_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"))
