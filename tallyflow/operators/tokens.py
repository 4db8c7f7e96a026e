"""Turning lines into one row per token."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import split_tokens


def tokenize(
    df: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("ts",),
    word_col: str = "word",
    pos_col: str | None = None,
) -> DataFrame:
    """One row per token of ``line_col``, carrying the ``keep`` columns.

    Tokens follow :func:`tallyflow.functions.split_tokens`; a null line gives
    no row.  With ``pos_col`` the 0-based position of the token in its line is
    added as an INT column.  The explode is a generator inside the scan's
    codegen stage, so tokens are never materialized before the next operator.
    """
    tokens = split_tokens(F.col(line_col))
    cols = [F.col(c) for c in keep]
    if pos_col:
        return df.select(*cols, F.posexplode(tokens).alias(pos_col, word_col))
    return df.select(*cols, F.explode(tokens).alias(word_col))


def with_weight(df: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Key each token with a unit BIGINT weight, the ``(word, 1)`` pair form."""
    return df.withColumn(weight_col, F.lit(1).cast("long"))
