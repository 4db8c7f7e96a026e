"""Words of whole text columns as numpy arrays, for code that runs on Arrow batches.

``slices`` cuts a batch into runs of rows with a bounded number of text bytes, and
``index_words`` finds every word of such a run and a 64-bit hash of it without making
one Python object per word.  Null texts have no words.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyflow.functions.python import ship_by_value

ship_by_value(sys.modules[__name__])

SLICE_BYTES = 1 << 20

#: Characters that end a word: space and U+0009 to U+000D.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def separators(chars: bytes) -> np.ndarray:
    """A table over byte values: True where the byte ends a word."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(chars, dtype=np.uint8)] = True
    return table


def _upper_to_lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts(NamedTuple):
    """A run of rows: their UTF-8 bytes and where each row's text starts and ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a run of rows in order; row ``r`` has words ``first[r]:first[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Runs of rows of a string column, each of at most ``max_bytes`` or a single row."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``count``."""
    out = np.ones(count, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 17
#: Words of more bytes get a cryptographic hash: powers modulo 2^64 confuse some that are long
#: and made of two alternating patterns.
_LONG_WORD = 256


class WordHasher:
    """Finds and hashes words; one instance serves all batches of a task."""

    def __init__(self, separator_chars: bytes = WHITE_SPACE, fold_case: bool = False):
        self.ends_word = separators(separator_chars)
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.folded = _upper_to_lower() if fold_case else np.arange(256, dtype=np.uint8)
        self.codes = codes[self.folded]
        self.power = _powers(_BASE, _BLOCK + 1)
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)

    def index(self, texts: Texts) -> Words:
        """All words of ``texts`` with their byte positions and hashes."""
        in_word = np.zeros(len(texts.data) + 2, dtype=bool)
        np.logical_not(self.ends_word[texts.data], out=in_word[1:-1])
        edge = np.zeros(len(texts.data) + 1, dtype=bool)
        edge[texts.bounds] = True
        starts = np.flatnonzero(in_word[1:] & (~in_word[:-1] | edge))
        ends = np.flatnonzero(in_word[:-1] & (~in_word[1:] | edge))
        first = np.searchsorted(starts, texts.bounds)
        return Words(starts, ends, self._hashes(texts.data, starts, ends), first)

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), dtype=np.uint64)
        at = 0
        while at < len(starts):
            origin = starts[at]
            stop = max(int(np.searchsorted(ends, origin + _BLOCK, side="right")), at + 1)
            if ends[stop - 1] - origin <= _BLOCK:
                codes = self.codes[data[origin:ends[stop - 1]]]
                sums = np.zeros(len(codes) + 1, dtype=np.uint64)
                np.cumsum(codes * self.power[:len(codes)], out=sums[1:])
                s, e = starts[at:stop] - origin, ends[at:stop] - origin
                out[at:stop] = (sums[e] - sums[s]) * self.inverse[s]
            at = stop
        for at in np.flatnonzero(ends - starts > _LONG_WORD):
            word = self.folded[data[starts[at]:ends[at]]].tobytes()
            out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return mix(out + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    factors = _powers(0xD1342543DE82EF95, length)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        out += words[i:i + count] * factors[i]
    return mix(out + np.uint64(length))
