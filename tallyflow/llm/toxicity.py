"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents is kept as TF-IDF vectors over all their words.  How common
a word is gets counted over all documents, and words that tell the two labels apart weigh more.
The examples stand in an inverted index whose posting lists are cut into blocks, each with its
largest weight.  A document visits blocks in the order of the best cosine they could hold and
stops when no further block can improve its nearest examples, so the search is exact.  The
neighbours vote with their cosine as weight; a logistic curve fitted to the examples' own
neighbours turns the vote into a probability.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.python import ship_by_value
from tallyflow.llm.text_batches import WordHasher, slices

ship_by_value(sys.modules[__name__])

#: Everything but digits, letters and characters beyond ASCII ends a word.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
#: Bounds of the sample of examples, and so of the index that every task holds.
MAX_EXAMPLES = 3000
MAX_EXAMPLE_BYTES = 8192
NEIGHBOURS = 15
BLOCK = 512
#: Words that at least one in so many examples has are kept as full rows, not as postings.
FREQUENT = 4
#: Weight of a word that is as common under both labels.
COMMON_WEIGHT = 0.1
#: Weight of the examples' overall share in a vote.
PRIOR = 0.5


class Terms:
    """Counts of known words in rows of text."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.hasher = WordHasher(PUNCTUATION, fold_case=True)

    def counts(self, text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per row: numbers of the known words that occur, and how often they do."""
        for texts in slices(text):
            found = self.hasher.index(texts)
            at = np.minimum(np.searchsorted(self.words, found.hashes), max(len(self.words) - 1, 0))
            places = np.flatnonzero(self.words[at] == found.hashes) if len(self.words) else at[:0]
            bounds = np.searchsorted(places, found.first)
            for a, b in zip(bounds, bounds[1:]):
                yield np.unique(at[places[a:b]], return_counts=True)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the runs that begin at ``starts`` and have ``sizes`` entries."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())


class Index:
    """Examples as unit vectors in a block-max inverted index; ``weights`` are those of the words."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
                 ids: list, weights: np.ndarray):
        self.weights, self.labels, self.ids = weights, labels, ids
        self.prior = float(labels.mean()) if len(labels) else 0.0
        self.curve = (0.0, 1.0)
        self.blocks = -(-len(labels) // BLOCK)
        example = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        term = np.concatenate([np.zeros(0, np.int64), *(t for t, _ in vectors)])
        value = np.concatenate([np.zeros(0), *(self.unit(t, c) for t, c in vectors)])
        #: By word and block: the largest value.
        self.largest = np.zeros((len(weights), self.blocks), np.float32)
        np.maximum.at(self.largest, (term, example // BLOCK), value.astype(np.float32))
        frequent = np.bincount(term, minlength=len(weights)) * FREQUENT >= max(len(labels), 1)
        #: By frequent word: its row of values, cut into blocks.
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.rows = np.zeros((frequent.sum(), self.blocks, BLOCK), np.float32)
        full = frequent[term]
        self.rows[self.row[term[full]], example[full] // BLOCK, example[full] % BLOCK] = value[full]
        example, term, value = example[~full], term[~full], value[~full]
        order = np.lexsort((example, term))
        #: Postings of all other words, and where each word and block has its own.
        self.example, self.value = example[order], value[order].astype(np.float32)
        bounds = np.searchsorted(term[order] * self.blocks + self.example // BLOCK,
                                 np.arange(len(weights) * self.blocks + 1)).astype(np.int32)
        self.starts, self.ends = (x.reshape(len(weights), self.blocks) for x in (bounds[:-1], bounds[1:]))

    def unit(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.weights[terms]
        return weights / (np.sqrt((weights**2).sum()) or 1.0)

    def nearest(self, terms: np.ndarray, counts: np.ndarray, skip: int = -1) -> list[tuple[float, int]]:
        """The examples with the largest cosine, ties to the smaller number, without ``skip``."""
        weights = self.unit(terms, counts).astype(np.float32)
        bounds = weights @ self.largest[terms]
        full = self.row[terms] >= 0
        rows, row_weights, terms, weights = self.row[terms[full]], weights[full], terms[~full], weights[~full]
        # the most promising blocks first; then those that can still improve on what was found there
        promising = bounds >= bounds.max(initial=0) / 2
        cosines, examples = np.zeros(0), np.zeros(0, np.int64)
        for visit in (promising, ~promising):
            least = cosines[-1] - 1e-5 if len(cosines) == NEIGHBOURS else 0.0
            blocks = np.flatnonzero(visit & (bounds > 0) & (bounds >= least))
            if not len(blocks):
                continue
            starts = self.starts[terms][:, blocks]
            sizes = self.ends[terms][:, blocks] - starts
            postings = _runs(starts.ravel(), sizes.ravel())
            found = np.bincount(self.example[postings], np.repeat(weights, sizes.sum(axis=1)) * self.value[postings],
                                self.blocks * BLOCK).astype(np.float64).reshape(self.blocks, BLOCK)
            found[blocks] += np.tensordot(row_weights, self.rows[rows][:, blocks], 1)
            found = found.ravel()
            if skip >= 0:
                found[skip] = 0
            largest = np.partition(found, -NEIGHBOURS)[-NEIGHBOURS]
            new = np.flatnonzero((found >= largest) & (found > 0))
            cosines, examples = np.append(cosines, found[new]), np.append(examples, new)
            best = np.lexsort((examples, -cosines))[:NEIGHBOURS]
            cosines, examples = cosines[best], examples[best]
        return list(zip(cosines.tolist(), examples.tolist()))

    def vote(self, nearest: list[tuple[float, int]]) -> float:
        total = PRIOR + sum(c for c, _ in nearest)
        return (PRIOR * self.prior + sum(c * self.labels[e] for c, e in nearest)) / total

    def score(self, vote: float) -> float:
        a, b = self.curve
        return float(1 / (1 + np.exp(-np.clip(a + b * _logit(vote), -30, 30))))

    def calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fit the logistic curve to each example's vote by the other examples.

        Words that no other example has are left out, as they are for a document of its own.
        """
        shared = np.bincount(np.concatenate([t for t, _ in vectors]), minlength=len(self.weights)) > 1
        votes = [self.vote(self.nearest(t[shared[t]], c[shared[t]], skip=e)) for e, (t, c) in enumerate(vectors)]
        x = np.array([_logit(v) for v in votes])
        design, y = np.stack([np.ones(len(x)), x], axis=1), self.labels
        fit = np.array(self.curve)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
            spread = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2) * 0.1
            fit = fit + np.linalg.solve(spread, design.T @ (y - p) - 0.1 * (fit - [0.0, 1.0]))
        self.curve = (float(fit[0]), max(float(fit[1]), 0.05))


def _logit(p: float) -> float:
    p = min(max(p, 1e-4), 1 - 1e-4)
    return float(np.log(p / (1 - p)))


def _examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most MAX_EXAMPLES labelled documents, chosen by a hash of their id.

    Longer texts than MAX_EXAMPLE_BYTES are scored like all others, but are no examples.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (labels.filter("toxic is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .orderBy(*order).limit(MAX_EXAMPLES))
    # at most MAX_EXAMPLES ids, so the broadcast has a fixed bound
    return (docs.select("doc_id", "text").filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= MAX_EXAMPLE_BYTES)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
            .orderBy(*order, "text").limit(MAX_EXAMPLES))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each row's distinct words, and how often each occurs."""
    hasher = WordHasher(PUNCTUATION, fold_case=True)
    for batch in batches:
        rows = []
        for texts in slices(batch["text"]):
            own = hasher.index(texts)
            rows += [np.unique(own.hashes[a:b], return_counts=True) for a, b in zip(own.first, own.first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"], pa.array([w.view(np.int64) for w, _ in rows], pa.list_(pa.int64())),
             pa.array([c for _, c in rows], pa.list_(pa.int64()))], ["doc_id", "label", "words", "counts"])


def _idf(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """Inverse document frequencies of ``words`` over all documents."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last number counts the documents
        terms, n = Terms(words), np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            n[-1] += batch.num_rows
            for found, _ in terms.counts(batch["text"]):
                n[found] += 1
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(n[seen])], ["word", "n"])

    found = (docs.select("text").mapInArrow(counted, "word int, n bigint")
             .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    n = np.zeros(len(words) + 1)
    n[found["word"].to_numpy()] = found["n"].to_numpy()
    return np.log((n[-1] + 1) / (n[:-1] + 1)) + 0.1


def _telling(terms: np.ndarray, labels: np.ndarray, n_words: int, n: np.ndarray) -> np.ndarray:
    """Standard errors between each word's shares in the examples of the two labels.

    ``terms`` and ``labels`` have an entry for each word of each example; ``n`` counts the
    examples by label.
    """
    having = [np.bincount(terms[labels == label], minlength=n_words) for label in (0, 1)]
    size = np.maximum(n, 1)
    pooled = (having[0] + having[1] + 1) / (n.sum() + 2)
    return np.abs(having[1] / size[1] - having[0] / size[0]) / np.sqrt(pooled * (1 - pooled) * (1 / size).sum())


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Index]:
    """The words of the examples, and the calibrated index of examples."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = _examples(docs, labels).mapInArrow(
        _vectors, f"doc_id {id_type}, label int, words array<bigint>, counts array<bigint>").toArrow().combine_chunks()
    flat = lambda name: rows[name].combine_chunks().flatten().to_numpy() if len(rows) else np.zeros(0, np.int64)
    words, terms = np.unique(flat("words").view(np.uint64), return_inverse=True)
    sizes = pc.list_value_length(rows["words"]).to_numpy().astype(np.int64)
    label = rows["label"].to_numpy().astype(np.int64)
    told = _telling(terms, np.repeat(label, sizes), len(words), np.bincount(label, minlength=2))
    weights = _idf(docs, words) * (COMMON_WEIGHT + told)
    cuts = np.cumsum(sizes)[:-1]
    vectors = list(zip(np.split(terms, cuts), np.split(flat("counts"), cuts))) if len(rows) else []
    # examples with the same heaviest word stand together, so that few blocks hold a document's nearest
    order = sorted(range(len(vectors)), key=lambda e: max(zip(weights[vectors[e][0]], vectors[e][0]), default=(0, -1))[::-1])
    ids = rows["doc_id"].to_pylist()
    vectors = [vectors[e] for e in order]
    index = Index(vectors, label[order].astype(np.float64), [ids[e] for e in order], weights)
    if vectors:
        index.calibrate(vectors)
    return words, index


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the examples and left for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A toxicity score for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored, and 1 wins where an id
    has both).  Returns ``(doc_id, score, neighbours)``: the chance of label 1, and the ids of the
    nearest examples as evidence, none only for texts that share no word with any example.  Those,
    empty and null ones included, get the score of such texts among the examples.  Repeated rows
    each get a row, with equal scores.  Among equally near examples the order of the index decides.
    Other columns are ignored.
    """
    words, index = fit(docs, labels)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(words)
        for batch in batches:
            nearest = [index.nearest(found, counts) for found, counts in terms.counts(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([index.score(index.vote(n)) for n in nearest], pa.float64()),
                 pa.array([[index.ids[e] for _, e in n] for n in nearest], pa.list_(batch["doc_id"].type))],
                ["doc_id", "score", "neighbours"])

    return docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {id_type}, score double, neighbours array<{id_type}>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labels is held out."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return score(docs, labels.filter(~held_out(F.col("doc_id")))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")
