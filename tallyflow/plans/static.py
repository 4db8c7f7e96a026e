"""Queries over the static text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import file_lines
from tallyflow.operators.counts import word_totals
from tallyflow.operators.tokens import tokenize, with_weight
from tallyflow.sources.tables import read_static_files


def lines_of_files(files: DataFrame) -> DataFrame:
    """``(path, line_no, line)``: every line of every file, 1-based line numbers."""
    return files.select(
        "path", F.posexplode(file_lines(F.col("content"))).alias("pos", "line")
    ).select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the static text files as lines, split at LF, CRLF and lone CR."""
    return lines_of_files(read_static_files(spark, data_dir))


def static_word_counts(files: DataFrame) -> DataFrame:
    """``(word, total)``: tokens of every line of every static file."""
    return word_totals(tokenize(lines_of_files(files), "line", keep=()))


def static_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word over all static text files."""
    return static_word_counts(read_static_files(spark, data_dir))


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of the static files keyed with a unit weight: ``(word, weight)``."""
    tokens = tokenize(lines_of_files(read_static_files(spark, data_dir)), "line", keep=())
    return with_weight(tokens)
