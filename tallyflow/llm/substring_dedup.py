"""Remove passages that already occur in an earlier document.

A passage counts from a given number of words on.  Windows of about half that length are
looked at first: those that occur only once in the corpus cannot be part of a repeated
passage.  Only where a half-length window repeats is it extended to the full length, and the
few windows that survive are compared by 64-bit hashes.  Long texts share a rule for which half-length
window stands for a full one (the one with the smallest hash), so equal passages choose equal
windows and a quarter of all windows suffices.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.python import ship_by_value
from tallyflow.llm.columns import written
from tallyflow.llm.repeats import passes, repeated_filter
from tallyflow.llm.text_batches import WordHasher, slices, window_hashes

ship_by_value(sys.modules[__name__])

WINDOW = 13


def level_lengths(window: int) -> list[int]:
    """Window lengths from the first level on; each is at most twice the one before."""
    lengths = [window]
    while lengths[0] > 8:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _chosen(words: np.ndarray, length: int, longer: int) -> np.ndarray:
    """For each window of ``longer`` words, where the window of ``length`` words inside it with
    the smallest hash starts."""
    small = window_hashes(words, length)
    inside = np.lib.stride_tricks.sliding_window_view(small, longer - length + 1)
    return np.argmin(inside, axis=1) + np.arange(len(inside))


def _survivors(words: np.ndarray, lengths: list[int], filters: list[np.ndarray]) -> np.ndarray:
    """Starts of windows of the next length whose chosen shorter windows all repeat."""
    longer = lengths[len(filters)] if filters else lengths[0]
    alive = np.ones(max(0, len(words) - longer + 1), dtype=bool)
    for length, bits in zip(lengths, filters):
        if not len(alive):
            break
        alive &= passes(bits, window_hashes(words, length)[_chosen(words, length, longer)])
    return np.flatnonzero(alive)


def _windows(docs: DataFrame, lengths: list[int], filters: list[np.ndarray]) -> DataFrame:
    """Surviving windows of the next length.  Before the last level only those that stand for
    a longer window, once per document, and only their hashes."""
    level, last = len(filters), len(filters) == len(lengths) - 1
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for texts in slices(batch["text"]):
                words = hasher.index(texts)
                rows, starts, hashes = [], [], []
                for r, (a, b) in enumerate(zip(words.first, words.first[1:])):
                    if b - a < lengths[-1]:
                        continue
                    own = words.hashes[a:b]
                    at = _survivors(own, lengths, filters)
                    if not last:
                        at = np.intersect1d(at, _chosen(own, lengths[level], lengths[level + 1]))
                    h = window_hashes(own, lengths[level])[at]
                    h = h if last else np.unique(h)
                    hashes.append(h)
                    if last:
                        starts.append(at)
                        rows.append(np.full(len(at), r + texts.first_row))
                hashed = pa.array(np.concatenate(hashes or [np.zeros(0, np.uint64)]).view(np.int64))
                if not last:
                    yield pa.RecordBatch.from_arrays([hashed], ["hash"])
                elif len(hashed):
                    of_row = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays(
                        [hashed, batch["doc_id"].take(of_row), batch["text_key"].take(of_row),
                         pa.array(np.concatenate(starts).astype(np.int32))],
                        ["hash", "doc_id", "text_key", "at"])

    return docs.mapInArrow(found, "hash bigint" + (
        f", doc_id {id_type}, text_key int, at int" if last else ""))


def repeated_starts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text_key, starts)``: where windows start that also start in a document with
    a smaller id.  ``text_key`` tells rows with the same id but other texts apart."""
    lengths = level_lengths(window)
    filters: list[np.ndarray] = []
    while len(filters) < len(lengths) - 1:
        filters.append(repeated_filter(_windows(docs, lengths, filters)))
    windows = written(_windows(docs, lengths, filters), "repeated-windows")
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first"))
    # one number for both keeps the rows that move to the join short
    place = F.shiftleft(F.col("text_key").cast("bigint"), 32) + F.col("at")
    return (windows.select("hash", "doc_id", place.alias("place")).join(first, "hash")
            .filter("doc_id > first")
            .groupBy("doc_id", F.shiftright("place", 32).cast("int").alias("text_key"))
            .agg(F.collect_set(F.col("place").bitwiseAND(2**32 - 1).cast("int")).alias("starts")))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text_key")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without the words of repeated windows.

    Returns ``(doc_id, n_words, n_removed, kept)``; ``kept`` joins the remaining words by one
    space.  Null texts have no words.  Rows with the same id don't count as earlier than each
    other; rows without an id lose nothing.  Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.hash("text").alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    # only the texts that lose something have to move to a join
    starts = written(repeated_starts(keyed, window), "repeated-starts")
    keys = starts.select(_row_key().alias("key"))
    marked = repeated_filter(keys.unionAll(keys))

    def rows(batches: Iterator[pa.RecordBatch], lose: bool) -> Iterator[pa.RecordBatch]:
        """The rows that may lose words, or all others."""
        for batch in batches:
            own = passes(marked, batch["key"].to_numpy().view(np.uint64)) == lose
            yield batch.filter(pa.array(own)).select(["doc_id", "text", "text_key"])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            all_starts = batch["starts"] if "starts" in batch.schema.names else [None] * batch.num_rows
            for text, starts in zip(batch["text"], all_starts):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if starts is not None and starts.is_valid:
                    edge = np.zeros(len(words) + 1, dtype=np.int32)
                    at = starts.values.to_numpy()
                    edge[at] += 1
                    edge[at + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    result = f"doc_id {id_type}, n_words bigint, n_removed bigint, kept string"
    named = keyed.withColumn("key", _row_key())
    losing = named.mapInArrow(lambda batches: rows(batches, True), keyed.schema)
    # one Python worker a task: what stays whole is told apart and worked out in one go
    whole = named.mapInArrow(lambda batches: kept(rows(batches, False)), result)
    return losing.join(starts, ["doc_id", "text_key"], "left").select("doc_id", "text", "starts").mapInArrow(
        kept, result).unionAll(whole)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 13 words or more that an earlier document has."""
    return remove_repeats(spark.read.parquet(os.path.join(data_dir, "documents.parquet"))).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
