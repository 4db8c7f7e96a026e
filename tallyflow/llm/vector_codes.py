"""Short codes for vectors: each part of a vector becomes the number of its nearest entry.

Vectors are cut into equal parts, and every part position has a codebook of a few entries, moved
to the means of what they stand for in some passes over all vectors.  The nearest entry is
searched in a geometric near-neighbour access tree: a node's split points store how near and how
far the entries below each child lie from them.  Once a part's distances to the split points are
known, a child whose range can't hold anything as near as the best entry so far is passed over
with all below it.  Ranges are rounded outwards and only what is strictly further is passed over;
the entries left are compared by whole squared distances, so codes are exact, ties included.
"""

from __future__ import annotations

import hashlib
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.python import ship_by_value
from tallyflow.llm.columns import written
from tallyflow.llm.vectors import matrix, whole_numbers

ship_by_value(sys.modules[__name__])

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Split points of a tree node, and entries that need no further splitting.
SPLITS = 4
#: Relative error that square roots and their differences stay far below.
ROUNDING = 1e-12


def squared(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Squared distances of ``points`` from one entry, as integers."""
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


class SplitTree:
    """A search tree over some entries of a codebook."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray):
        self.entries = entries
        self.splits, rest = numbers[:SPLITS], numbers[SPLITS:]
        apart = np.sqrt([squared(entries[rest], entries[s]) for s in self.splits])
        nearest = apart.argmin(axis=0) if len(rest) else rest
        #: Subtrees with the least and largest distance of their entries from each split point.
        self.children: list[tuple[SplitTree, np.ndarray, np.ndarray]] = []
        for child in np.unique(nearest):
            own = nearest == child
            self.children.append((SplitTree(entries, rest[own]), apart[:, own].min(axis=1) * (1 - ROUNDING),
                                  apart[:, own].max(axis=1) * (1 + ROUNDING)))

    def search(self, points: np.ndarray, best: np.ndarray, number: np.ndarray, rows: np.ndarray) -> None:
        """Lower ``best`` and ``number``, the squared distance and number of each row's nearest
        entry, by the entries of this tree."""
        own = points[rows]
        distances = np.empty((len(rows), len(self.splits)))
        for i, entry in enumerate(self.splits):
            found = squared(own, self.entries[entry])
            distances[:, i] = np.sqrt(found)
            nearer = (found < best[rows]) | (found == best[rows]) & (entry < number[rows])
            best[rows[nearer]], number[rows[nearer]] = found[nearer], entry
        for child, least, most in self.children:
            reach = np.sqrt(best[rows])[:, None] * (1 + ROUNDING)
            beyond = (distances * (1 - ROUNDING) - most > reach) | (least - distances * (1 + ROUNDING) > reach)
            left = rows[~beyond.any(axis=1)]
            if len(left):
                child.search(points, best, number, left)


class Codebooks:
    """A codebook and its search tree for each part position."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.trees = [SplitTree(book, np.arange(len(book))) for book in entries]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances of each vector's parts."""
        numbers = np.zeros((len(vectors), len(self.entries)), dtype=np.int64)
        errors = np.full(numbers.shape, np.iinfo(np.int64).max)
        width, rows = self.entries.shape[2], np.arange(len(vectors))
        for part, tree in enumerate(self.trees):
            best, number = errors[:, part].copy(), numbers[:, part].copy()
            tree.search(vectors[:, part * width:(part + 1) * width].astype(np.int64), best, number, rows)
            errors[:, part], numbers[:, part] = best, number
        return numbers, errors

    def digest(self) -> str:
        """SHA-256 of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _totals(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """Per part and entry: the sums of the components it stands for, and their count."""
    parts, entries, width = books.entries.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            rows = matrix(batch["vector"])
            numbers, _ = books.nearest(rows)
            for part in range(parts):
                own = np.ones((len(rows), width + 1), dtype=np.int64)
                own[:, :width] = rows[:, part * width:(part + 1) * width]
                np.add.at(totals[part], numbers[:, part], own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(totals.size), pa.int32()), pa.array(totals.ravel())], ["place", "total"])

    # the result has a fixed number of rows, one for each component of each entry
    found = vectors.mapInArrow(summed, "place int, total bigint").groupBy("place").agg(F.sum("total")).collect()
    totals = np.zeros((parts, entries, width + 1), dtype=np.int64)
    for place, total in found:
        totals.ravel()[place] = total
    return totals


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for ``vectors`` (``vec_id``, integer ``vector``), or None without any row.

    Entries start as the parts of the rows with the smallest ids; each round moves them to the
    means, rounded down, of the parts nearest to them.  All vectors have one length, which
    ``parts`` divides.
    """
    first = [r.vector for r in vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    if not first:
        return None
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    start = np.array(first, dtype=np.int64).reshape(len(first), parts, -1)
    books = Codebooks(start.transpose(1, 0, 2).copy())
    for _ in range(rounds):
        totals = _totals(vectors.select("vector"), books)
        sums, count = totals[:, :, :-1], totals[:, :, -1:]
        books = Codebooks(np.where(count > 0, sums // np.maximum(count, 1), books.entries))
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` (``vec_id``, integer ``vector``, ``label``) as ``vec_id``, ``label``, ``code``
    (one byte a part) and ``error``, the squared distance from what the code stands for."""
    types = [vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, errors = books.nearest(matrix(batch["vector"]))
            codes = [row.tobytes() for row in numbers.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(codes, pa.binary()), pa.array(errors.sum(axis=1))],
                ["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(
        encoded, f"vec_id {types[0]}, label {types[1]}, code binary, error bigint")


def decode(code: bytes, books: Codebooks) -> list[int]:
    """The integer vector that ``code`` stands for."""
    return np.concatenate([book[n] for book, n in zip(books.entries, code)]).tolist()


def compress(embeddings: DataFrame) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all rows of ``embeddings`` (``vec_id``, ``embedding``, ``label``), and the codebooks.

    The codes are ``vec_id``, ``label``, ``code`` and ``error`` in units of 1 / SCALE, squared.
    Vectors that are null or hold a null or non-finite component have no code.  Repeated rows
    are coded alike and weigh as often as they occur.  Other columns are ignored.
    """
    vectors = written(whole_numbers(embeddings.select("vec_id", "embedding", "label"), "embedding", SCALE)
                      .withColumnRenamed("embedding", "vector"), "whole-vectors")
    books = fit(vectors)
    return encode(vectors, books or Codebooks(np.zeros((PARTS, 1, 1), np.int64))), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error of all rows with the same label, nulls together."""
    codes = written(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    # written, so that Spark knows the size of the totals and broadcasts them only when small
    return codes.join(written(totals, "label-errors"), F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, with a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
    return with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books.digest() if books else "").alias("codebooks_sha256"))
