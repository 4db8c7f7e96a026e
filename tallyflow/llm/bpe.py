"""Byte-level BPE over whole text columns: token ids from ranked merges, and back.

A ranked vocabulary (one ``base64-piece rank`` line per entry) turns text into token ids.
Texts are cut into words by the vocabulary's split pattern; a word starts as single bytes,
and the adjacent pair whose concatenation has the lowest rank is merged until no pair is
in the vocabulary.  Decoding concatenates the byte pieces of the ids.

Most of a corpus repeats the same words.  Each Arrow batch is therefore dictionary-encoded, and
what is new to a task is merged once, many words at a time.  The documents pick their words'
ids by number.  Nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.python import ship_by_value
from tallyflow.llm.text_batches import Texts, slices

ship_by_value(sys.modules[__name__])

#: The split pattern of the vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Text bytes that are encoded together; the more, the fewer words are looked up again.
RUN_BYTES = 1 << 22
#: Words of more bytes are merged one by one.
SHORT_WORD = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file as a map from byte piece to rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


def merge_word(ranks: dict[bytes, int], word: bytes) -> list[int]:
    """Token ids of one word."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > 300:
        return _merge_long_word(ranks, word)
    rank_of, unknown = ranks.get, len(ranks)
    cuts = list(range(len(word) + 1))
    pairs = [rank_of(word[i:i + 2], unknown) for i in range(len(word) - 1)]
    while pairs and (low := min(pairs)) < unknown:
        at = pairs.index(low)
        del cuts[at + 1], pairs[at]
        if at:
            pairs[at - 1] = rank_of(word[cuts[at - 1]:cuts[at + 1]], unknown)
        if at < len(pairs):
            pairs[at] = rank_of(word[cuts[at]:cuts[at + 2]], unknown)
    return [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long_word(ranks: dict[bytes, int], word: bytes) -> list[int]:
    """The same merges with a heap of pairs, in n log n steps."""
    size = len(word)
    after, before = list(range(1, size + 2)), list(range(-1, size))
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)
    gone = bytearray(size + 1)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = after[start]
        if gone[start] or middle >= size or after[middle] != end:
            continue
        gone[middle] = 1
        after[start], before[end] = end, start
        for a, b in ((before[start], end), (start, after[end] if end < size else -1)):
            if a >= 0 and b > 0 and word[a:b] in ranks:
                heapq.heappush(heap, (ranks[word[a:b]], a, b))
    cuts = [i for i in range(size) if not gone[i]] + [size]
    return [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:])]


class Merges:
    """The ranked merges as arrays, to apply them to many words at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.nothing = ranks, len(ranks)
        joined = np.array(sorted(
            (self._pair(ranks[piece[:i]], ranks[piece[i:]]), rank) for piece, rank in ranks.items()
            for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks), np.int64).reshape(-1, 2)
        self.pairs = np.append(joined[:, 0], self._pair(self.nothing, self.nothing))
        self.joined = np.append(joined[:, 1], self.nothing)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = self._joined(self.byte_ids[:, None], self.byte_ids)

    def _pair(self, a, b):
        return a * (self.nothing + 1) + b

    def _joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each two neighbours as one piece; ``nothing`` if they can't be merged."""
        pair = self._pair(a, b)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], self.nothing)

    def _merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of ids and all ids of words of similar length.

        Every word is a column with a piece, or nothing, in each row; the last row stays empty.
        ``order`` ranks the pair that begins at a piece, and pairs of equal rank by their place.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        rows = int(sizes.max()) + 1
        text = np.frombuffer(b"".join(w.ljust(rows, b"\0") for w in words), np.uint8).reshape(-1, rows).T
        place = np.arange(rows)[:, None]
        ids = np.where(place < sizes, self.byte_ids[text], self.nothing)
        none = self.nothing * rows
        order = np.full(ids.shape, none)
        order[:-1] = np.where(place[1:] < sizes, self.byte_pairs[text[:-1], text[1:]] * rows + place[:-1], none)
        after, before = (np.repeat((place + step) % rows, len(words), axis=1) for step in (1, -1))
        while len(word := np.flatnonzero((least := order.min(axis=0)) < none)):
            piece, at = np.divmod(least[word], rows)
            gone, left = after[at, word], before[at, word]
            right = after[gone, word]
            ids[at, word], ids[gone, word], order[gone, word] = piece, self.nothing, none
            after[at, word], before[right, word] = right, at
            order[at, word] = self._joined(piece, ids[right, word]) * rows + at
            order[left, word] = self._joined(ids[left, word], piece) * rows + left
        filled = ids.T != self.nothing
        return filled.sum(axis=1), ids.T[filled]

    def ids(self, words: list[bytes]) -> pa.ListArray:
        """Token ids of each word, as ``merge_word`` finds them."""
        groups: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            alone = word in self.ranks or len(word) > SHORT_WORD
            groups.setdefault(0 if alone else len(word).bit_length(), []).append(i)
        sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for kind, own in groups.items():
            if kind:
                found = self._merged([words[i] for i in own])
            else:
                lists = [merge_word(self.ranks, words[i]) for i in own]
                found = np.fromiter(map(len, lists), np.int64), np.fromiter(chain.from_iterable(lists), np.int64)
            sizes.append(found[0])
            ids.append(found[1])
        place = np.empty(len(words), np.int64)
        place[[i for own in groups.values() for i in own]] = np.arange(len(words))
        first = np.append(0, np.cumsum(np.concatenate(sizes)))
        return pa.ListArray.from_arrays(
            pa.array(first, pa.int32()), pa.array(np.concatenate(ids), pa.int32())).take(pa.array(place))


def _cuts(texts: Texts) -> np.ndarray:
    """Where the split pattern surely starts a new word: at the start of each row, and at
    single spaces between two characters that can't be white space."""
    d = np.concatenate([np.zeros(3, np.uint8), texts.data, np.zeros(1, np.uint8)])
    size = len(texts.data)
    here, before, after = d[3:3 + size], d[2:2 + size], d[4:4 + size]
    second, third = d[1:1 + size], d[:size]
    solid_before = (before > 0x20) & ~((second == 0xC2) & ((before == 0x85) | (before == 0xA0)))
    solid_before &= ~((third >= 0xE1) & (third <= 0xE3))
    solid_after = (after > 0x20) & (after != 0xC2) & ~((after >= 0xE1) & (after <= 0xE3))
    cut = (here == 0x20) & solid_before & solid_after
    cut[texts.bounds[:-1][texts.bounds[:-1] < size]] = True
    return np.flatnonzero(cut)


class _Encoder:
    """Encodes runs of rows and remembers the ids of what it has seen between two cuts."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.split = regex.compile(SPLIT_PATTERN)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = pa.array([], pa.list_(pa.int32()))

    def _learn(self, texts: list[str]) -> None:
        # plain letters after at most one space are one word
        words = [[t] if t.isascii() and t.removeprefix(" ").isalpha() else self.split.findall(t) for t in texts]
        number = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        ids = self.merges.ids([w.encode() for w in number]).take(
            pa.array(map(number.__getitem__, chain.from_iterable(words)), pa.int64()))
        first = np.cumsum([0, *map(len, words)])
        self.number.update(zip(texts, range(len(self.ids), len(self.ids) + len(texts))))
        self.ids = pa.concat_arrays([self.ids, pa.ListArray.from_arrays(ids.offsets.take(pa.array(first)), ids.values)])

    def encode(self, texts: Texts) -> pa.ListArray:
        starts = _cuts(texts)
        offsets = np.append(starts, len(texts.data)).astype(np.int32)
        coded = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(texts.data)).dictionary_encode()
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        # much faster than to_pylist
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [t for t in distinct if t not in self.number]:
            self._learn(new)
        numbers = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        picked = self.ids.take(pa.array(numbers[coded.indices.to_numpy()]))
        first = picked.offsets.to_numpy()[np.searchsorted(starts, texts.bounds)]
        return pa.ListArray.from_arrays(pa.array(first - first[0], pa.int32()), picked.flatten())


def encoded(batches: Iterator[pa.RecordBatch], merges: Merges) -> Iterator[pa.RecordBatch]:
    """``(doc_id, ids)`` of Arrow batches with ``doc_id`` and ``text``."""
    encoder = _Encoder(merges)
    for batch in batches:
        for texts in slices(batch["text"], RUN_BYTES):
            ids = encoder.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(texts.first_row, len(ids)), ids], ["doc_id", "ids"])


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``(doc_id, ids ARRAY<INT>)`` of every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts have no ids.  Repeated rows are kept; other columns are ignored.
    The driver reads ``ranks_file`` and sends its merges along with the tasks.
    """
    merges = Merges(read_ranks(ranks_file))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: encoded(batches, merges), f"doc_id {id_type}, ids array<int>")


def decode(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """``tokens`` (``doc_id``, ``ids``) with the column ``text`` that the ids stand for."""
    ranks = read_ranks(ranks_file)
    pieces = sorted(ranks, key=ranks.get)
    id_type = tokens.schema["doc_id"].dataType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces, pa.large_binary())
        for batch in batches:
            ids = batch["ids"]
            joined = table.take(ids.flatten())
            ends = np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1]
            bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            text = pa.LargeStringArray.from_buffers(
                len(ids), pa.py_buffer(ends[bounds].copy()), joined.buffers()[2])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], ids, text.cast(pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(
        decoded, f"doc_id {id_type}, ids array<int>, text string")


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token counts, SHA-256 of the ids (decimal, joined by spaces) and of the decoded text."""
    return decode(encode(docs, ranks_file), ranks_file).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the 50k byte-level vocabulary."""
    return token_digests(
        spark.read.parquet(os.path.join(data_dir, "documents.parquet")),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
