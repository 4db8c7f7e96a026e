"""Benchmark decontamination: find test items inside training documents.

The normalised test items form one generalised suffix automaton.  Every document's words
stream through it; the automaton's state tells how many of the latest words occur in a row
in some item.  Once that length reaches a full window, the words of the window are hit, and
the state names the items that contain it.

The test items are the only data sent to all tasks.  They are split into blocks of a bounded
number of characters, each with an automaton of its own.  The documents pass through one block
after another and are stored in between, so a task never holds more than one automaton, however
large the benchmark is.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.python import ship_by_value
from tallyflow.llm.columns import written
from tallyflow.llm.text_batches import WordHasher, slices

ship_by_value(sys.modules[__name__])

#: Everything but digits, letters and characters beyond ASCII ends a word.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
WINDOW = 13
#: A document is contaminated when at least this share of its words is hit.
MIN_HIT_PERCENT = 5
#: Stands where a passage was cut out.  It counts as a word, so that the words on both sides
#: don't form a new passage.
GAP = "…"
#: Characters of test items in one automaton, which takes about 90 bytes for each.
BLOCK_CHARS = 2_000_000

HITS = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:array<struct<start:int,stop:int>>>"


class ItemAutomaton:
    """A suffix automaton over word hashes of items, with the items of each full window."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([w for _, w in items] or [np.zeros(0, np.uint64)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by (state, length of the window that the state stands for).
        self.items: dict[int, dict[int, set[str]]] = {}
        for name, words in coded:
            size = min(window, len(words))
            for state, length in self._walk(words):
                if length >= size > 0:
                    self.items.setdefault(self._shorten(state, size), {}).setdefault(size, set()).add(name)
        self.shortest = min((min(window, len(w)) for _, w in coded if w), default=window)
        #: The nearest state on the way to the root, or the state itself, that names items.
        self.named = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.named[state] = state if state in self.items else self.named[self.link[state]]

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int) -> int:
        """The state reached from ``at`` whose longest run is one word longer than ``at``'s."""
        to = self.next[at][word]
        if self.length[to] == self.length[at] + 1:
            return to
        copy = self._new(self.length[at] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = copy
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            self.link[state] = self._split(at, word)
        return state

    def _shorten(self, state: int, length: int) -> int:
        """The state that stands for the last ``length`` words of ``state``'s run."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _walk(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state, and how many latest words occur in a row in an item."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def hits(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        for at, (state, length) in enumerate(self._walk(words)):
            state, longest = self.named[state], 0
            while state:
                for size, items in self.items[state].items():
                    if size <= length:
                        names |= items
                        longest = max(longest, size)
                state = self.named[self.link[state]]
            if longest:
                start = at + 1 - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at + 1))
        return spans, names


def _known_runs(known: np.ndarray, first: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Runs of at least ``shortest`` words of one row that all occur in items."""
    padded = np.concatenate([[False], known, [False]])
    edge = np.zeros(len(known) + 1, dtype=bool)
    edge[first] = True
    starts = np.flatnonzero(padded[1:] & (~padded[:-1] | edge))
    stops = np.flatnonzero(padded[:-1] & (~padded[1:] | edge))
    long = stops - starts >= shortest
    return zip(starts[long].tolist(), stops[long].tolist())


def _item_blocks(items: DataFrame) -> list[list[tuple[str, str]]]:
    """Item texts in blocks of about BLOCK_CHARS characters, each fetched when needed."""
    sized = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"),
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    block = F.floor(F.sum(F.length("text")).over(
        Window.orderBy("name", "text").rowsBetween(Window.unboundedPreceding, -1)) / BLOCK_CHARS)
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    if total <= BLOCK_CHARS:
        yield [tuple(r) for r in sized.collect()]
        return
    parted = sized.withColumn("block", F.coalesce(block, F.lit(0)))
    for b in range(int(total // BLOCK_CHARS) + 1):
        yield [tuple(r) for r in parted.filter(F.col("block") == b).select("name", "text").collect()]


def mark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, column: str = "hits") -> DataFrame:
    """``docs`` with a struct ``column``: word count, hit words, ids of items with occurring
    windows, and the spans of hit words by word number.

    ``docs`` needs ``text``; its other columns pass through, except one named ``column``,
    which is replaced.  ``items`` needs ``item_id`` and ``text``.  An item shorter than
    ``window`` words counts as one window; null and empty texts have no words.  Items without an
    id, and items that share one, count as one item; the id of the former is empty.  Repeated
    documents are marked alike.
    """
    docs = docs.drop(column)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    for number, block in enumerate(_item_blocks(items)):
        docs = docs if number == 0 else written(docs, "partly-marked")
        docs = docs.mapInArrow(_marker(block, window, column, number > 0), f"{schema}, `{column}` {HITS}")
    return docs


def _marker(block: list[tuple[str, str]], window: int, column: str, again: bool):
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION, fold_case=True)
        automaton = ItemAutomaton(
            [(name, hasher.index(t).hashes) for name, text in block for t in slices(pa.array([text]))], window)
        vocabulary = automaton.vocabulary
        for batch in batches:
            found = []
            for texts in slices(batch["text"]):
                words = hasher.index(texts)
                ids = np.searchsorted(vocabulary, words.hashes)
                known = ids < len(vocabulary)
                known[known] = vocabulary[ids[known]] == words.hashes[known]
                rows = [{"n_words": n, "n_hit": 0, "item_ids": [], "spans": []}
                        for n in np.diff(words.first).tolist()]
                for start, stop in _known_runs(known, words.first, automaton.shortest):
                    spans, names = automaton.hits(ids[start:stop].tolist())
                    if spans:
                        r = int(np.searchsorted(words.first, start, side="right")) - 1
                        before = start - int(words.first[r])
                        rows[r]["spans"] += [(a + before, b + before) for a, b in spans]
                        rows[r]["item_ids"] += names
                found += rows
            if again:
                for row, old in zip(found, batch[column].to_pylist()):
                    row["item_ids"] += old["item_ids"]
                    row["spans"] += [(s["start"], s["stop"]) for s in old["spans"]]
            for row in found:
                if row["spans"]:
                    row["item_ids"] = sorted(set(row["item_ids"]))
                    row["spans"] = _merged(row["spans"])
                    row["n_hit"] = sum(b - a for a, b in row["spans"])
            names = [n for n in batch.schema.names if n != column]
            hits = pa.array(found, pa.struct([
                ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]))
            yield pa.RecordBatch.from_arrays([batch[n] for n in names] + [hits], names + [column])

    return marked


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def contaminated(hits: str = "hits"):
    """Whether hit words make up too much of a document."""
    return (F.col(f"{hits}.n_hit") > 0) & (
        100 * F.col(f"{hits}.n_hit") >= MIN_HIT_PERCENT * F.col(f"{hits}.n_words"))


def _without_spans(hasher: WordHasher, text: str, spans: list[dict]) -> str:
    """``text`` with a gap in place of each span of words."""
    (texts,) = slices(pa.array([text]))
    words, data = hasher.index(texts), texts.data.tobytes()
    kept, at = [], 0
    for span in spans:
        kept.append(data[at:words.starts[span["start"]]].decode())
        at = int(words.ends[span["stop"] - 1])
    return GAP.join([*kept, data[at:].decode()])


def _cut_hits(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(PUNCTUATION, fold_case=True)
    for batch in batches:
        text = batch["text"]
        hit = pc.greater(pc.struct_field(batch[column], "n_hit"), 0)
        cut = [_without_spans(hasher, t, h["spans"]) for t, h in zip(
            text.filter(hit).to_pylist(), batch[column].filter(hit).to_pylist())]
        yield batch.set_column(batch.schema.get_field_index("text"), "text",
                               pc.replace_with_mask(text, hit, pa.array(cut, text.type)))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without documents that repeat too much of the test items, and without the
    passages of test items in all others; ``n_chars`` (if there) follows the cut texts."""
    column = "benchmark hits"
    marked = mark_hits(docs, items, column=column).filter(~contaminated(f"`{column}`"))
    cut = marked.mapInArrow(lambda batches: _cut_hits(batches, column), marked.schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(
            F.col(f"`{column}`.n_hit") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
            .otherwise(F.col("n_chars")))
    return cut.select(*(F.col(f"`{c}`") for c in docs.columns))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, hit words, items with occurring windows, and the verdict."""
    return mark_hits(docs.select("doc_id", "text"), items).select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination_report(spark.read.parquet(os.path.join(data_dir, "documents.parquet")),
                                spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
