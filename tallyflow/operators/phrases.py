"""Phrases: neighbouring words, how far they occur together beyond chance, and known ones in lines."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.python import ship_by_value
from tallyflow.functions.text import split_tokens
from tallyflow.session import written

ship_by_value(sys.modules[__name__])

#: Size of the filter that tells runs of words that may be known phrases; a fuller one only lets
#: more of the others through to the comparison.
FILTER_BITS = 1 << 24


def phrase_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every two neighbouring tokens of a line: ``(first_word, second_word, total)``."""
    tokens = lines.select(split_tokens(line_col).alias("t")).where(F.size("t") > 1)
    rest = F.greatest(F.size("t") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("t", F.lit(1), rest), F.slice("t", F.lit(2), rest),
                       lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    # No word is null, but Spark can't tell.  A join on either word would filter its own copy of the
    # pairs, which are then counted anew for each copy; with both filters here, one count serves all.
    return (tokens.select(F.explode(pairs).alias("p")).select("p.first_word", "p.second_word")
            .where(F.col("first_word").isNotNull() & F.col("second_word").isNotNull())
            .groupBy("first_word", "second_word").agg(F.count("*").alias("total")))


def with_lift(phrases: DataFrame) -> DataFrame:
    """Add ``lift``: a phrase's total over what chance would give its two words.

    The totals of each side are sums over distinct phrases, one row per word, joined back without
    a forced broadcast; adaptive execution splits the rows of a very common word.
    """
    first = phrases.groupBy("first_word").agg(F.sum("total").alias("_first"))
    second = phrases.groupBy("second_word").agg(F.sum("total").alias("_second"))
    every = first.select(F.sum("_first")).scalar()
    return phrases.join(first, "first_word").join(second, "second_word").select(
        "first_word", "second_word", "total",
        (F.col("total") * every.cast("double") / (F.col("_first").cast("double") * F.col("_second"))).alias("lift"))


def spaced_words(line: str | Column) -> Column:
    """The non-empty pieces between spaces."""
    return F.filter(F.split(line, " ", -1), lambda word: word != "")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Words:
    """The words of a column of lines, and hashes of runs of them."""

    def __init__(self, lines: pa.Array):
        pieces = pc.split_pattern(lines, " ")
        words, row = pieces.flatten(), pc.list_parent_indices(pieces)
        filled = pc.not_equal(words, "")
        self.words, self.row = words.filter(filled), row.filter(filled).to_numpy()
        #: how many words of its line each word has from itself on
        self.left = np.searchsorted(self.row, self.row, side="right") - np.arange(len(self.row))

    def runs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Sizes 1, 2, 4 and so on, each with the hash of that many words from every word on.

        Only words with so many left have a hash that means anything.
        """
        coded = self.words.dictionary_encode()
        names = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        size, hashes = 1, names[coded.indices.to_numpy()]
        while size <= self.left.max(initial=0):
            yield size, hashes
            hashes = _mix(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
            size *= 2


def _bits(size: int, hashes: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """The filter's bit for the run of ``length`` words from each ``start``: ``size`` words at either
    end tell it, which overlap or meet."""
    both = hashes[start] * np.uint64(0xD1342543DE82EF95) + hashes[start + (length - size)]
    return _mix(both + np.uint64(length)) & np.uint64(FILTER_BITS - 1)


def _phrase_filter(known: DataFrame) -> np.ndarray:
    """Bits for every phrase and for its longest beginning whose length is a power of two."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = _Words(batch["phrase"])
            first = np.flatnonzero(np.diff(phrases.row, prepend=-1))
            for size, hashes in phrases.runs():
                of_size = first[(phrases.left[first] >= size) & (phrases.left[first] < 2 * size)]
                bits = [_bits(size, hashes, of_size, size)]
                for length in np.unique(phrases.left[of_size]):
                    bits.append(_bits(size, hashes, of_size[phrases.left[of_size] == length], int(length)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(bits).astype(np.int64))], ["bit"])

    # at most FILTER_BITS / 64 rows, however many phrases there are
    cells = (known.mapInArrow(marked, "bit bigint").groupBy(F.shiftright("bit", 6).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS INT))")).alias("bits")).toArrow())
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out.view(np.uint64)


def known_phrases(lines: DataFrame, phrases: DataFrame, line_col: str = "line") -> DataFrame:
    """Where ``phrases`` (a column ``phrase``, in any spacing) stand in ``lines``.

    Returns a row for every line and phrase in it: the other columns of ``lines``, ``phrase`` and
    ``occurrences``, overlapping ones included.

    Every task looks up the runs of words of its lines in a filter of fixed size, so that only
    those that are phrases, and very few others, leave it to be compared with the phrases.
    """
    known = written(phrases.select(spaced_words("phrase").alias("words")).where(F.size("words") > 0).select(
        F.array_join("words", " ").alias("phrase"), F.size("words").alias("length")).distinct(), "known-phrases")
    # one number per length of a phrase
    lengths = sorted(row.length for row in known.select("length").distinct().collect())
    phrase_filter = _phrase_filter(known.select("phrase"))
    keys = [c for c in lines.columns if c != line_col]

    def listed(hashes: np.ndarray, size: int, start: np.ndarray, length: int) -> np.ndarray:
        bits = _bits(size, hashes, start, length)
        return start[(phrase_filter[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, occurrences = _Words(batch[line_col]), Counter()
            for size, hashes in text.runs():
                begun = listed(hashes, size, np.flatnonzero(text.left >= size), size)
                for length in (n for n in lengths if size <= n < 2 * size):
                    for at in listed(hashes, size, begun[text.left[begun] >= length], length).tolist():
                        occurrences[int(text.row[at]), " ".join(text.words.slice(at, length).to_pylist())] += 1
            rows = pa.array([row for row, _ in occurrences], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(rows) for c in keys), pa.array([phrase for _, phrase in occurrences], pa.string()),
                 pa.array(occurrences.values(), pa.int64())], [*keys, "phrase", "occurrences"])

    schema = T.StructType([*(lines.schema[c] for c in keys), T.StructField("phrase", T.StringType()),
                           T.StructField("occurrences", T.LongType())])
    return lines.mapInArrow(found, schema).join(known, "phrase", "left_semi").select(*keys, "phrase", "occurrences")
