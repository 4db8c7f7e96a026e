"""Near-duplicate documents: an exact Jaccard join over word shingles, and its components.

A document's set of shingles is kept as a parity sketch: its shingles are dealt to parts, and
each part XORs the hashes of its shingles.  A shingle that only one of two documents has
changes one part at most, so the number of differing parts never exceeds the sets' symmetric
difference.  Similar sets have a bounded difference ``k``; with more than ``k`` parts at least
one must be equal, and joining on equal parts finds every pair.  Sets are compared within
bands of similar size, each with its own number of parts.

Passages that many documents share would make many unrelated documents meet.  Sketches
therefore have some parts to spare, and a document offers only its rarest parts, in an order
that is the same for all documents, so that similar pairs still meet.

Documents with equal sets count as one.  Sets that share a part are first compared with one of
their number; only sets that this leaves in different components are compared with each other,
by short bit sketches first.  Every shingle flips one bit, so sketches that differ in more bits
than similar sets differ in shingles rule a pair out where it arises.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.python import ship_by_value
from tallyflow.llm.columns import Scratch, written
from tallyflow.llm.components import components
from tallyflow.llm.repeats import (
    LEVEL_CELLS, cells, count_pages, frequency_levels, passes, repeated_filter)
from tallyflow.llm.text_batches import WordHasher, mix, slices, window_hashes

ship_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
#: Sets are linked when 100 * common >= MIN_PERCENT * all shingles of both.
MIN_PERCENT = 80
#: Rounds in which sets with a common part are compared with one of their number.
STAR_ROUNDS = 2
#: 64-bit columns of a set's bit sketch.
BITS = [f"bits{i:02}" for i in range(16)]


def shingle_sets(text: pa.Array, hasher: WordHasher) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each row, for one run of rows after the other."""
    for texts in slices(text):
        words, sets = hasher.index(texts), []
        for a, b in zip(words.first, words.first[1:]):
            own = words.hashes[a:b]
            sets.append(np.unique(window_hashes(own, min(SHINGLE_WORDS, len(own)))) if len(own) else own)
        yield sets


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the shingles dealt to each of 64 * len(BITS) bits."""
    at = (mix(shingles) >> np.uint64(20)) % np.uint64(64 * len(BITS))
    odd = np.bincount(at.astype(np.int64), minlength=64 * len(BITS)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def bands(size: int) -> tuple[tuple[int, int, int], ...]:
    """Bands that a set of this size belongs to: ``(first size, parts, parts to offer)``.

    The smaller set of a pair lies between the band's first size and the next band's; the
    larger one has at most 100 / MIN_PERCENT times as many shingles.
    """
    out, start = [], 1
    while start <= size:
        following = max(start + 1, start * 3 // 2)
        smaller = following - 1
        larger = smaller * 100 // MIN_PERCENT
        if size <= larger:
            most = (100 - MIN_PERCENT) * (smaller + larger) // (100 + MIN_PERCENT)
            out.append((start, 2 * most + 1, most + 1))
        start = following
    return tuple(out)


def part_keys(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The parts that a set offers in all its bands, as 64-bit keys.

    An empty part can't be joined on.  A set with so many empty parts that it would have to
    offer one also takes part in another deal with a new seed, until it needn't.
    """
    rarity = levels[cells(shingles)]
    keys = []
    for start, parts, offered in bands(len(shingles)):
        filled, seed = 0, 0
        while filled < offered:
            seed += 1
            dealt = mix(shingles + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
            part = (dealt >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            # short numbers are sorted fastest
            order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
            part = part[order]
            new = np.ones(len(part), dtype=bool)
            np.not_equal(part[1:], part[:-1], out=new[1:])
            at = np.flatnonzero(new)
            parity = np.bitwise_xor.reduceat(mix(dealt[order]), at)
            least = np.minimum.reduceat(rarity[order], at)
            name = np.uint64((start << 20 ^ seed) * 0xD1342543DE82EF95 % 2**64)
            key = mix(parity ^ mix(part[at] + name))
            filled = len(key)
            # by rarity, then by key
            rank = least.astype(np.uint64) << np.uint64(56) | key >> np.uint64(8)
            keys.append(key[np.argpartition(rank, offered - 1)[:offered]] if filled > offered else key)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _ids(values: list) -> pa.Array:
    return pa.array(np.concatenate(values or [np.zeros(0, np.uint64)]).view(np.int64))


def _summaries(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``(doc_id, n_shingles, set_id)`` of every row, and how frequent shingles are."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts, id_kind = WordHasher(fold_case=True), np.zeros(LEVEL_CELLS, dtype=np.int64), pa.null()
        for batch in batches:
            sizes, names, id_kind = [], [], batch["doc_id"].type
            for sets in shingle_sets(batch["text"], hasher):
                sizes += map(len, sets)
                names += map(set_id, sets)
                np.add.at(counts, cells(np.concatenate(sets)), 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], columns)
        if id_kind != pa.null():
            pages = count_pages(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(pages), id_kind), *[pa.nulls(len(pages), pa.int64())] * 2, *pages.columns], columns)

    columns = ["doc_id", "n_shingles", "set_id", "page", "content"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    both = written(docs.mapInArrow(
        summed, f"doc_id {id_type}, n_shingles bigint, set_id bigint, page int, content binary"), "shingle-counts")
    return (both.filter("page is null").drop("page", "content"),
            frequency_levels(both.filter("page is not null").select("page", "content")))


class _OneOfEach:
    """Passes over most rows whose set another row has too; of every set a row stays."""

    def __init__(self, members: DataFrame):
        first = members.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
        name = first.select(F.xxhash64("doc_id"))
        self.wanted = repeated_filter(name.unionAll(name))

    def sets(self, batches: Iterator[pa.RecordBatch], hasher: WordHasher) -> Iterator[list[np.ndarray]]:
        """The shingles of the rows that stay, from ``text`` and the hash ``name`` of each id."""
        for batch in batches:
            stays = passes(self.wanted, batch["name"].to_numpy().view(np.uint64))
            yield from shingle_sets(batch["text"].filter(pa.array(stays)), hasher)


def _offers(docs: DataFrame, one: _OneOfEach, levels: np.ndarray) -> DataFrame:
    """``(set_id, size, keys)``: the parts that the distinct sets of each task offer."""
    def offered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(fold_case=True), set()
        for sets in one.sets(batches, hasher):
            names, sizes, keys = [], [], []
            for shingles in sets:
                name = set_id(shingles)
                if len(shingles) and name not in seen:
                    seen.add(name)
                    names.append(name)
                    sizes.append(len(shingles))
                    keys.append(part_keys(shingles, levels))
            first = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(first), _ids(keys))], ["set_id", "size", "keys"])

    return docs.mapInArrow(offered, "set_id bigint, size bigint, keys array<bigint>")


def _shared(offers: DataFrame, repeated: np.ndarray) -> DataFrame:
    """``(key, set_id, size)`` of the offered parts that other sets may offer too."""
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy()
            of = np.repeat(np.arange(batch.num_rows), np.diff(batch["keys"].offsets.to_numpy()))
            stays = passes(repeated, keys.view(np.uint64))
            of = pa.array(of[stays])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[stays]), batch["set_id"].take(of), batch["size"].take(of)], ["key", "set_id", "size"])

    return offers.mapInArrow(shared, "key bigint, set_id bigint, size bigint")


def _sets_of(docs: DataFrame, one: _OneOfEach, wanted: np.ndarray) -> DataFrame:
    """``(set_id, shingles)`` and the bit sketch of the sets that pass ``wanted``, once each."""
    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(fold_case=True), set()
        for run in one.sets(batches, hasher):
            names, sets = [], []
            for shingles in run:
                name = set_id(shingles)
                if name not in seen and passes(wanted, np.array([name], np.int64).view(np.uint64))[0]:
                    seen.add(name)
                    names.append(name)
                    sets.append(shingles)
            first = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            bits = np.array([bit_sketch(s) for s in sets], np.int64).reshape(-1, len(BITS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.ListArray.from_arrays(pa.array(first), _ids(sets)),
                 *(pa.array(column) for column in bits.T.copy())],
                ["set_id", "shingles", *BITS])

    columns = ["set_id bigint", "shingles array<bigint>", *(f"{b} bigint" for b in BITS)]
    return docs.mapInArrow(picked, ", ".join(columns)).dropDuplicates(["set_id"])


def _similar(a: Column, b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= MIN_PERCENT * (F.size(a) + F.size(b) - common)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar."""
    return (
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb")), "b")
        .filter(_similar(F.col("sa"), F.col("sb"))).select("a", "b"))


def _maybe_similar() -> Column:
    """Whether the sizes and bit sketches of two sets (the second's columns end in 2) let them
    be similar."""
    differing = reduce(add, [F.bit_count(F.col(b).bitwiseXOR(F.col(f"{b}2"))) for b in BITS])
    return (100 + MIN_PERCENT) * differing <= (100 - MIN_PERCENT) * (F.col("size") + F.col("size2"))


def _candidates(offers: DataFrame, sets: DataFrame, labels: DataFrame | None,
                tested: DataFrame | None, turn: int) -> DataFrame:
    """Pairs of sets that share a part, lie in different components and aren't yet compared.
    In the first rounds every set is paired with one of those it shares a part with: first the
    one with most company, which in a group of edited copies is the text they stem from."""
    if labels is not None:
        offers = offers.join(labels, F.col("set_id") == F.col("node"), "left").select(
            "key", "set_id", "size", "weight", F.coalesce("component", "set_id").alias("component"))
    else:
        offers = offers.withColumn("component", F.col("set_id"))
    apart = offers.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max_by(F.struct("set_id", "size", "component"),
                 F.struct("weight", F.xxhash64("set_id")) if turn == 0
                 else F.xxhash64("set_id", F.lit(turn))).alias("hub"))
    apart = apart.filter("low < high").select("key", "hub")
    fits = 100 * F.least("size", "size2") >= MIN_PERCENT * F.greatest("size", "size2")
    if turn < STAR_ROUNDS:
        other = apart.select("key", "hub.*")
    else:
        offers = offers.drop("weight").join(apart, "key", "left_semi").join(
            sets.select("set_id", *BITS), "set_id")
        other = offers
        fits = fits & (F.col("set_id") < F.col("set_id2")) & _maybe_similar()
    other = other.select("key", *(F.col(c).alias(f"{c}2") for c in other.columns if c != "key"))
    pairs = (
        offers.join(other, "key").filter("component != component2").filter(fits)
        .select(F.least("set_id", "set_id2").alias("a"), F.greatest("set_id", "set_id2").alias("b")).distinct())
    return pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")


def linked_sets(docs: DataFrame, members: DataFrame, levels: np.ndarray) -> DataFrame | None:
    """``(node, component)`` of all sets that are linked to another set."""
    scratch, one = Scratch(), _OneOfEach(members)
    docs = docs.select("text", F.xxhash64("doc_id").alias("name"))
    every = scratch.written(_offers(docs, one, levels), "offered-parts")
    offered = scratch.written(_shared(every, repeated_filter(every.select(F.explode("keys")))), "shared-parts")
    scratch.drop(every)
    several = offered.groupBy("key").agg(F.count_distinct("set_id").alias("n")).filter("n > 1")
    shared = scratch.written(offered.distinct().join(several, "key"), "shared-parts")
    scratch.drop(offered)
    weight = shared.groupBy("set_id").agg(F.sum("n").alias("weight"))
    offers = written(shared.drop("n").join(weight, "set_id"), "shared-parts")
    scratch.drop(shared)
    wanted = offers.select("set_id").distinct()
    sets = written(_sets_of(docs, one, repeated_filter(wanted.union(wanted))), "shingle-sets")
    labels = tested = None
    for turn in range(STAR_ROUNDS + 1):
        pairs = written(_candidates(offers, sets, labels, tested, turn), "candidate-pairs")
        if pairs.isEmpty():
            if turn < STAR_ROUNDS:
                continue
            break
        found = written(_verified(pairs, sets), "links")
        tested = pairs if tested is None else tested.union(pairs)
        # earlier links are kept as those of each set with its component
        labels = components(found if labels is None else found.union(labels))
    return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its component of similar documents.

    Returns ``(doc_id, n_shingles, component_id)``; ``component_id`` is the smallest id that
    links reach.  Texts with fewer words than a shingle are one shingle; null and empty texts
    have none and are linked with nothing.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    members, levels = _summaries(docs)
    labels = linked_sets(docs, members, levels)
    sets = members.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    if labels is None:
        named = sets.select("set_id", F.col("first").alias("component_id"))
    else:
        sets = sets.join(labels, F.col("set_id") == F.col("node"), "left").select(
            "set_id", "first", F.coalesce("component", "set_id").alias("component"))
        least = sets.groupBy("component").agg(F.min("first").alias("component_id"))
        named = sets.join(least, "component").select("set_id", "component_id")
    return members.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id.

    Rows that repeat an id stay or go together.  Rows without an id stay.
    """
    later = near_duplicates(docs).filter("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return near_duplicates(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
