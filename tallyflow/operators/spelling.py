"""Likely misspellings: rare words one edit away from far more frequent ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shortened(words: DataFrame) -> DataFrame:
    """Each word as it is (``cut`` 0) and without each of its characters (``cut`` from 1)."""
    cuts = words.select("word", "total", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("cut"))
    rest = F.concat(F.substring("word", F.lit(1), F.col("cut") - 1), F.substring("word", F.col("cut") + 1, F.char_length("word")))
    return cuts.select(
        "word", "total", "cut", F.when(F.col("cut") == 0, F.col("word")).otherwise(rest).alias("rest"),
        F.when(F.col("cut") > 0, F.substring("word", F.col("cut"), F.lit(1))).alias("removed"))


def spelling_suggestions(totals: DataFrame, times: int = 10) -> DataFrame:
    """``(word, total, suggestion, suggestion_total)`` for the words of ``totals`` (``word``, ``total``).

    A suggestion occurs at least ``times`` as often and is one inserted, removed or replaced
    character or one swap of neighbours away; the most frequent one wins, ties go to the smallest.
    Two such words are equal once a character is taken out of one or both, so they meet in a join
    on what is left.  How many words share a remainder depends on the alphabet, not on the text.
    """
    rare = _shortened(totals).alias("a")
    frequent = _shortened(totals.where(F.col("total") >= times)).alias("b")
    a, b = F.col("a.cut"), F.col("b.cut")
    one_edit = (a == 0) | (b == 0) | (a == b) | (F.abs(a - b) == 1) & (F.col("a.removed") == F.col("b.removed"))
    pairs = rare.join(frequent, (F.col("a.rest") == F.col("b.rest")) & (F.col("b.total") >= F.col("a.total") * times) & one_edit)
    best = F.min(F.struct((-F.col("b.total")).alias("n"), F.col("b.word").alias("word")))
    return pairs.groupBy("a.word", "a.total").agg(best.alias("best")).select(
        "word", "total", F.col("best.word").alias("suggestion"), (-F.col("best.n")).alias("suggestion_total"))
