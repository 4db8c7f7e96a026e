"""Reports about the socket line feed: its senders, late lines, phrases, bursts and SQL reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import split_tokens
from tallyflow.functions.time import interval_end
from tallyflow.operators import spelling
from tallyflow.operators.phrases import known_phrases, phrase_totals, spaced_words, with_lift
from tallyflow.plans.common import feed_lines, feed_stream, job_folders
from tallyflow.plans.static import text_scan
from tallyflow.session import new_job_dir
from tallyflow.streaming.folding import folding_job
from tallyflow.streaming.jobs import kept_rows_job
from tallyflow.streaming.reports import reports_job

HALF_LIFE_S = 3600
REPORTS = {
    "counts": "select word, count(*) as total from words group by word",
    "heavy": "select word, count(*) as total from words group by word "
             "having count(*) * 1000 >= (select count(*) from words)",
}


def fading_score(value: int, state: tuple[float, int] | None, end: int) -> tuple[float, int]:
    """A word's score and when it was last worked out: it halves every hour."""
    score, last = state or (0.0, end)
    return value + score * 0.5 ** ((end - last) / HALF_LIFE_S), end


def fading_word_scores_job(spark, data_dir, work_dir=None, trigger=None, fold=fading_score,
                           state_type: str = "score double, scored_at bigint") -> DataFrame:
    """A score per word that halves every hour, so that bursts stand out, second by second."""
    states = folding_job(feed_stream(spark, data_dir), job_folders(spark, "fading_word_scores", work_dir),
                         "1 second", fold, state_type, trigger)
    return states.drop("scored_at")


def sql_reports_job(spark, data_dir, work_dir=None, trigger=None,
                    statements: Mapping[str, str] | None = None) -> DataFrame:
    """Run SQL ``statements`` (by report name) on each hour's table ``words`` of feed words."""
    return reports_job(feed_stream(spark, data_dir), job_folders(spark, "sql_reports", work_dir),
                       statements or REPORTS, "1 hour", trigger)


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two-word phrase of the feed, and how much more often it occurs than by chance."""
    return with_lift(phrase_totals(feed_lines(spark, data_dir)))


def sender_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, tokens and share of the feed per sender and hour, to watch for dominant senders."""
    tokens = F.coalesce(F.size(F.when(F.col("line").isNotNull(), split_tokens("line"))), F.lit(0))
    per_sender = feed_lines(spark, data_dir).groupBy("sender", interval_end("ts", "1 hour").alias("batch_end")).agg(
        F.count("*").alias("lines"), F.sum(F.greatest(tokens, F.lit(0))).alias("tokens"))
    return per_sender.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("batch_end")))


def late_line_report(spark: SparkSession, data_dir: str, late_lines_path: str | None = None) -> DataFrame:
    """Lines per landed file that are older than the minute in which the file before it landed.

    Tells how far back merges have to rewrite.  The late lines themselves go to a table at
    ``late_lines_path`` (by default a new one in the shared folder), each with its file's
    ``file_landed_at`` and ``lateness_s``.
    """
    lines = feed_lines(spark, data_dir)
    files = lines.groupBy("landed_file").agg(F.max("landed_at").alias("file_landed_at"), F.count("*").alias("lines"))
    # one row per time at which files landed, so this window grows with time and not with the feed
    times = files.select("file_landed_at").distinct().select(
        "file_landed_at", F.lag("file_landed_at").over(Window.orderBy("file_landed_at")).alias("before"))
    files = files.join(times, "file_landed_at")
    lateness = (F.unix_micros("file_landed_at") - F.unix_micros("ts")) / 1_000_000
    late = lines.join(files.select("landed_file", "file_landed_at", "before"), "landed_file").where(
        F.unix_micros("ts") < F.unix_micros("before") - 60_000_000)
    path = late_lines_path or new_job_dir(spark, "late_lines")
    late.drop("before").withColumn("lateness_s", lateness).write.parquet(path)
    per_file = spark.read.parquet(path).groupBy("landed_file").agg(
        F.count("*").alias("late_lines"), F.avg("lateness_s").alias("mean_lateness_s"),
        F.max("lateness_s").alias("max_lateness_s"))
    return files.join(per_file, "landed_file", "left").select(
        "landed_file", F.col("file_landed_at").alias("landed_at"), "lines",
        F.coalesce("late_lines", F.lit(0)).alias("late_lines"), "mean_lateness_s", "max_lateness_s")


def known_phrase_alerts_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Every feed line that contains a phrase from the static files; a re-sent line counts once."""
    stream = feed_stream(spark, data_dir).select("line_id", "ts", "sender", "line")
    lines = kept_rows_job(stream, job_folders(spark, "known_phrase_alerts", work_dir), trigger=trigger)
    # few lines hold a phrase, so copies are dropped among the alerts rather than among all lines
    return known_phrases(lines, text_scan(spark, data_dir).select(F.col("line").alias("phrase"))).dropDuplicates(
        ["line_id", "phrase"]).select("line_id", "ts", "sender", "phrase", "occurrences")


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rare word of the feed, the far more frequent word it probably stands for."""
    words = feed_lines(spark, data_dir).select(F.explode(spaced_words("line")).alias("word"))
    return spelling.spelling_suggestions(words.groupBy("word").agg(F.count("*").alias("total")))
