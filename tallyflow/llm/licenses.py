"""Licence notices in documents.

Normalised passages are compared with licence texts by the Dice coefficient over word
bigrams.  A passage is a line, a paragraph (lines between blank ones), the whole document, or
a window of words anywhere in it, across line and paragraph ends.  Two texts can only be similar
enough when their sizes are close, so each passage is compared with the texts within its size
bounds, and only when enough of its bigrams occur in any licence text at all.

A window is at least as long as the licence text, unless the document ends before: a shorter one
could leave out just the words that differ, such as the version.
"""

from __future__ import annotations

import os
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.python import ship_by_value
from tallyflow.llm.license_texts import NOTICES
from tallyflow.llm.text_batches import Texts, WordHasher, slices, window_hashes

ship_by_value(sys.modules[__name__])

#: Everything but digits, letters and characters beyond ASCII ends a word.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
MIN_DICE = 0.8

MATCH = "struct<license:string,dice:double,start:int,stop:int>"


def dice(a: Counter, b: Counter) -> float:
    """Twice the common bigrams over all bigrams of both texts."""
    return 2 * (a & b).total() / (a.total() + b.total())


def _nth(values: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    out = np.empty(len(values), dtype=np.int64)
    out[order] = np.arange(len(values)) - np.searchsorted(ranked, ranked)
    return out


class _Matcher:
    def __init__(self, notices: list[tuple[str, str]], min_dice: float):
        self.hasher = WordHasher(PUNCTUATION, fold_case=True)
        self.min_dice = min_dice
        self.notices = []
        for name, text in notices:
            for texts in slices(pa.array([text])):
                self.notices.append((name, Counter(
                    window_hashes(self.hasher.index(texts).hashes, 2).tolist())))
        self.known = np.unique(np.array([g for _, n in self.notices for g in n], dtype=np.uint64))
        #: Per notice: its size, and how often it has each known bigram.
        self.sizes = np.array([n.total() for _, n in self.notices])
        self.counts = np.array([[n[g] for g in self.known.tolist()] for _, n in self.notices], dtype=np.uint16)

    def best(self, bigrams: np.ndarray) -> tuple[float, str] | None:
        """The most similar licence text among those within the size bounds."""
        own, size = Counter(bigrams.tolist()), len(bigrams)
        least = self.min_dice / (2 - self.min_dice)
        found = [(dice(own, n), name) for name, n in self.notices
                 if least * size <= n.total() <= size / least]
        score, name = max(found, default=(0.0, ""))
        return (score, name) if score >= self.min_dice else None

    def windows(self, at: np.ndarray, known: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, str]]:
        """Matching windows of words: start, stop, Dice coefficient and licence.

        ``at`` has the number of each bigram that is ``known``; rows start at ``first``.  A window
        of w bigrams matches a text of n when it shares at least min_dice / 2 * (w + n) of them.
        So known bigrams less min_dice / 2 for each bigram sum up to min_dice / 2 * n there, and
        the sum stays positive from the start of the window on.
        """
        half = self.min_dice / 2
        gain = known - half
        ends = first[1:-1] - 1
        gain[ends[(ends >= 0) & (ends < len(gain))]] = -len(gain)  # bigrams across two rows
        total = np.concatenate([[0.0], np.cumsum(gain)])
        above = total - np.minimum.accumulate(total)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], above > 1e-6, [False]]).astype(np.int8)))
        if not len(edges):
            return
        high = np.maximum.reduceat(np.append(above, 0), edges)[::2] >= half * self.sizes.min() - 1e-6
        for start, stop in (edges.reshape(-1, 2)[high] - 1).tolist():
            inside = at[start:stop][known[start:stop]]
            enough = (self.counts[:, inside] > 0).sum(axis=1) >= self.min_dice / (2 - self.min_dice) * self.sizes
            row_end = int(first[np.searchsorted(first, start, side="right")]) - 1
            for t in np.flatnonzero(enough).tolist():
                yield from self._windows_of(t, at, known, start, stop, row_end)

    def _windows_of(self, t: int, at: np.ndarray, known: np.ndarray, start: int, stop: int,
                    row_end: int) -> Iterator[tuple[int, int, float, str]]:
        """The best window of one notice from each place between ``start`` and ``stop`` where a
        run of its bigrams begins."""
        size, counts = int(self.sizes[t]), self.counts[t]
        own = known[start:stop] & (counts[at[start:stop]] > 0)
        begins = np.flatnonzero(own & ~np.concatenate([[False], own[:-1]])) + start
        longest = int(size * (2 - self.min_dice) / self.min_dice)
        sums = np.concatenate([[0], np.cumsum(own)])
        for begin in begins.tolist():
            end = min(begin + longest, row_end)
            if sums[min(end, stop) - start] - sums[begin - start] < self.min_dice / (2 - self.min_dice) * size:
                continue
            grams, is_known = at[begin:end], known[begin:end]
            counted = is_known.copy()
            counted[is_known] = _nth(grams[is_known]) < counts[grams[is_known]]
            common = np.cumsum(counted)
            scores = 2 * common / (np.arange(1, len(grams) + 1) + size)
            least = min(size, len(grams)) - 1
            best = least + int(np.argmax(scores[least:]))
            if scores[best] >= self.min_dice:
                yield begin, begin + best + 2, float(scores[best]), self.notices[t][0]

    def matches(self, texts: Texts) -> list[list[dict]]:
        """Per row: matching passages as word ranges that don't overlap."""
        words = self.hasher.index(texts)
        bigrams = window_hashes(words.hashes, 2)
        at = np.minimum(np.searchsorted(self.known, bigrams), len(self.known) - 1)
        known = self.known[at] == bigrams
        hits = np.concatenate([[0], np.cumsum(known)])
        least = self.min_dice / (2 - self.min_dice)
        breaks = np.flatnonzero(texts.data == 0x0A)
        lines = np.union1d(np.searchsorted(words.starts, breaks), words.first)
        blank = np.zeros(len(texts.data) + 1, dtype=bool)
        for a, b in zip(breaks, breaks[1:]):
            if b - a < 80 and not texts.data[a:b].tobytes().strip():
                blank[b] = True
        paragraphs = np.union1d(np.searchsorted(words.starts, np.flatnonzero(blank)), words.first)
        out: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
        for bounds in (np.unique(words.first), paragraphs, lines):
            sizes = np.diff(bounds) - 1
            inside = hits[np.maximum(bounds[1:] - 1, bounds[:-1])] - hits[bounds[:-1]]
            for i in np.flatnonzero((sizes > 0) & (inside >= least * sizes)).tolist():
                start, stop = int(bounds[i]), int(bounds[i + 1])
                row = int(np.searchsorted(words.first, start, side="right")) - 1
                first = int(words.first[row])
                if best := self.best(bigrams[start:stop - 1]):
                    out[row].append({"license": best[1], "dice": best[0],
                                     "start": start - first, "stop": stop - first})
        for start, stop, score, name in self.windows(at, known, words.first):
            row = int(np.searchsorted(words.first, start, side="right")) - 1
            first = int(words.first[row])
            out[row].append({"license": name, "dice": score, "start": start - first, "stop": stop - first})
        return [_apart(found) for found in out]


def _apart(found: list[dict]) -> list[dict]:
    """The best passages among those that overlap, in order.  Similarity and length both count,
    so that a full text goes before a notice that is part of it."""
    kept: list[dict] = []
    found = sorted(found, key=lambda m: m["license"], reverse=True)
    for m in sorted(found, key=lambda m: (-m["dice"] ** 2 * (m["stop"] - m["start"]), m["start"])):
        if all(m["stop"] <= k["start"] or k["stop"] <= m["start"] for k in kept):
            kept.append(m)
    return sorted(kept, key=lambda m: m["start"])


def scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """Licence notices in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``(doc_id, licenses, matches)``: the distinct licence names in order, and for each
    matching passage its licence, Dice coefficient and word range.  Null and empty texts have
    none.  Of equally similar licences the last by name is given.  Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    match = pa.struct([("license", pa.string()), ("dice", pa.float64()),
                       ("start", pa.int32()), ("stop", pa.int32())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(notices, min_dice)
        for batch in batches:
            found = [m for texts in slices(batch["text"]) for m in matcher.matches(texts)]
            names = [sorted({m["license"] for m in row}) for row in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.list_(pa.string())), pa.array(found, pa.list_(match))],
                ["doc_id", "licenses", "matches"])

    return docs.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {id_type}, licenses array<string>, matches array<{MATCH}>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
