"""Whole-number vectors: what vector operators compute with, so that results are exact."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.python import ship_by_value

ship_by_value(sys.modules[__name__])

#: Components are cut to this size after scaling; products of two then fit 64 bits.
LARGEST = 1 << 27


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: (
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def whole_numbers(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vectors`` with ``column`` as integers ``floor(scale * x)``, without rows whose vector is
    null or empty or holds a null or non-finite component.  Components beyond LARGEST are cut
    to it."""
    scaled = F.transform(column, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return vectors.filter(_usable(F.col(column))).withColumn(column, scaled)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long integer vectors as the rows of a matrix."""
    values = vectors.flatten().to_numpy()
    if len(vectors) and len(values) % len(vectors):
        raise ValueError("vectors differ in length")
    return values.reshape(len(vectors), -1)
