"""Exact search for the vectors with the largest inner product, through distances to pivots.

Every vector is keyed by its nearest pivot and its distance from it: the vectors of a pivot whose
distances lie in one range form an annulus.  By the triangle inequality a query that is ``d`` away
from the pivot is at least ``|d - r|`` away from a vector at distance ``r``, which bounds their
inner product.  A query first visits the annuli with the highest bounds; what it finds there rules
out the annuli that can't hold anything as good, and it visits the others.

The number of annuli is fixed.  Large ones are dealt to groups of a bounded size, so neither a
crowded annulus nor many equal vectors end up in one task.  Queries travel in packs and meet a
whole group at a time, as one product of two matrices.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.python import ship_by_value
from tallyflow.llm.columns import written
from tallyflow.llm.vectors import matrix, whole_numbers

ship_by_value(sys.modules[__name__])

SCALE = 256
NEIGHBOURS = 5
#: Vectors, chosen by a hash of their ids, among which pivots and ranges are picked.  They only
#: decide how well annuli divide the vectors, never what is found.
SAMPLE = 4096
PIVOTS = 24
RINGS = 8
#: Vectors that are compared at once, and queries that travel together.
GROUP_VECTORS = 2048
PACK_QUERIES = 512
#: Annuli that each query visits first.
FIRST_VISITS = 12
#: Relative error that computed distances and bounds stay far below.
ROUNDING = 1e-9
#: Joined groups and packs that a task's Python worker gets at once; each takes up to 1 MB.
ROWS_AT_ONCE = 32


class Pivots(NamedTuple):
    """Pivots, and for each the distances at which a new ring starts."""

    points: np.ndarray
    rings: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of every vector from every pivot."""
        apart = (vectors**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * vectors @ self.points.T
        return np.sqrt(np.maximum(apart, 0))


class Annuli(NamedTuple):
    """What is known of each annulus that holds vectors."""

    number: np.ndarray
    pivot: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray, pivots: Pivots) -> np.ndarray:
        """The largest inner product that each query could have with a vector of each annulus."""
        away = pivots.distances(queries)[:, self.pivot]
        gap = np.maximum(np.maximum(away - self.furthest, self.nearest - away), 0)
        square = (queries**2).sum(axis=1)[:, None]
        slack = ROUNDING * (square + self.longest + away**2 + self.furthest**2 + 1)
        return (square + self.longest - gap**2) / 2 + slack


def _pick_pivots(sample: np.ndarray) -> Pivots:
    """Pivots far from each other, and rings that hold about equally many of the sample."""
    points = sample[:1]
    while len(points) < min(PIVOTS, len(sample)):
        away = Pivots(points, np.empty(0)).distances(sample).min(axis=1)
        points = np.vstack([points, sample[away.argmax()]])
    distances = Pivots(points, np.empty(0)).distances(sample)
    own, shares = distances.argmin(axis=1), np.arange(1, RINGS) / RINGS
    rings = [np.quantile(distances[own == p, p] if (own == p).any() else [0.0], shares) for p in range(len(points))]
    return Pivots(points, np.array(rings))


def _keyed(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """``vectors`` with their annulus, distance from its pivot and squared length."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"]).astype(np.float64)
            distances = pivots.distances(rows)
            own = distances.argmin(axis=1)
            away = distances[np.arange(len(rows)), own]
            ring = (away[:, None] >= pivots.rings[own]).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array((own * RINGS + ring).astype(np.int32)),
                 pa.array(away), pa.array((rows**2).sum(axis=1))], ["vec_id", "vector", "annulus", "away", "square"])

    return vectors.mapInArrow(
        keyed, f"vec_id {id_type}, vector array<int>, annulus int, away double, square double")


def _groups(keyed: DataFrame, numbers: DataFrame) -> DataFrame:
    """The vectors of each group in one row, by id; exact copies of a row count once."""
    id_type = keyed.schema["vec_id"].dataType.simpleString()

    def packed(table: pa.Table) -> pa.Table:
        ids, rows = table["vec_id"].combine_chunks(), matrix(table["vector"].combine_chunks()).astype("<i4")
        order = np.array(pc.sort_indices(ids))
        same = np.zeros(len(order), dtype=bool)
        same[1:] = np.array(pc.equal(ids.take(pa.array(order[1:])), ids.take(pa.array(order[:-1]))))
        same[1:] &= (rows[order[1:]] == rows[order[:-1]]).all(axis=1)
        order = order[~same]
        return pa.table({"group": table["group"][:1], "ids": [ids.take(pa.array(order)).to_pylist()],
                         "vectors": [rows[order].tobytes()]},
                        schema=pa.schema([("group", pa.int64()), ("ids", pa.list_(ids.type)), ("vectors", pa.binary())]))

    group = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("groups"))
    # one row for each annulus, whose number is fixed
    return keyed.join(F.broadcast(numbers), "annulus").select(group.alias("group"), "vec_id", "vector").groupBy(
        "group").applyInArrow(packed, f"group bigint, ids array<{id_type}>, vectors binary")


def _packs(queries: DataFrame, annuli: Annuli, pivots: Pivots, first: bool) -> DataFrame:
    """Queries in packs by the annuli they visit: at first those with the highest bounds, then
    all others that may hold something as good as the query's ``least`` score."""
    id_type = queries.schema["vec_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PACK_QUERIES):
                batch = whole.slice(at, PACK_QUERIES)
                rows = matrix(batch["vector"])
                bounds = annuli.bounds(rows.astype(np.float64), pivots)
                place = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
                least = batch["least"].fill_null(np.iinfo(np.int64).min).to_numpy()
                visits = place < FIRST_VISITS if first else (place >= FIRST_VISITS) & (bounds >= least[:, None])
                used = np.flatnonzero(visits.any(axis=0))
                own = [np.flatnonzero(visits[:, a]) for a in used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(annuli.number[used], pa.int32()),
                     pa.array([batch["vec_id"].take(pa.array(o)).to_pylist() for o in own], pa.list_(batch["vec_id"].type)),
                     pa.array([rows[o].astype("<i4").tobytes() for o in own], pa.binary())],
                    ["annulus", "query_ids", "queries"])

    return queries.select("vec_id", "vector", "least").mapInArrow(
        packed, f"annulus int, query_ids array<{id_type}>, queries binary")


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; floating-point ones where they have digits enough."""
    size = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if size < 1 << 53 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def _best_of_group(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` vectors of each joined group for each query of each joined pack."""
    for batch in batches:
        for row in range(batch.num_rows):
            query_ids, ids = batch["query_ids"][row].values, batch["ids"][row].values
            queries = np.frombuffer(batch["queries"][row].as_py(), "<i4").reshape(len(query_ids), -1)
            vectors = np.frombuffer(batch["vectors"][row].as_py(), "<i4").reshape(len(ids), -1)
            scores = products(queries, vectors)
            # ids ascend, so the first of equal scores is right; one more in case of the query itself
            most = min(k + 1, len(ids))
            least = np.partition(scores, len(ids) - most, axis=1)[:, len(ids) - most]
            q, v = np.nonzero(scores >= least[:, None])
            order = np.lexsort((v, -scores[q, v], q))
            q, v = q[order], v[order]
            top = np.arange(len(q)) - np.searchsorted(q, q) < most
            q, v = q[top], v[top]
            yield pa.RecordBatch.from_arrays(
                [query_ids.take(pa.array(q)), ids.take(pa.array(v)), pa.array(scores[q, v])],
                ["query_id", "vec_id", "score"])


@contextmanager
def _small_batches(spark: SparkSession):
    """Python workers get few rows at once meanwhile, as each of them is large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, ROWS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def nearest(embeddings: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query among ``embeddings``.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` tells by ``vec_id`` which rows
    are queries.  Components count as ``floor(SCALE * x)``.  Returns ``(query_id, rank, vec_id,
    score)``; smaller ids come first among equal scores, and rows with the query's own id are
    left out.  Vectors that are null or hold a null or non-finite component, and rows without an
    id, take no part.  Exact copies of a row count once.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"query_id {id_type}, vec_id {id_type}, score bigint"
    vectors = written(whole_numbers(embeddings.select("vec_id", "embedding").filter("vec_id is not null"),
                                    "embedding", SCALE).withColumnRenamed("embedding", "vector"), "whole-vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score bigint")
    pivots = _pick_pivots(np.array([r.vector for r in sample], dtype=np.float64))
    keyed = written(_keyed(vectors, pivots), "keyed-vectors")
    known = keyed.groupBy("annulus").agg(
        F.count("*").alias("n"), F.min("away"), F.max("away"), F.max("square")).orderBy("annulus").collect()
    number, n, *ranges = (np.array(c) for c in zip(*known))
    annuli = Annuli(number, number // RINGS, *ranges)
    groups = -(-n // GROUP_VECTORS)
    numbers = spark.createDataFrame(
        list(zip(number.tolist(), (np.cumsum(groups) - groups).tolist(), groups.tolist())),
        "annulus int, first bigint, groups bigint")
    packed = written(_groups(keyed, numbers), "vector-groups")

    def visited(queries: DataFrame, first: bool) -> DataFrame:
        packs = _packs(queries, annuli, pivots, first).join(F.broadcast(numbers), "annulus").select(
            "query_ids", "queries",
            F.explode(F.sequence("first", F.col("first") + F.col("groups") - 1)).alias("group"))
        found = packs.join(packed, "group").drop("group").mapInArrow(
            lambda batches: _best_of_group(batches, k), schema)
        with _small_batches(spark):
            return written(_ranked(found.filter("query_id != vec_id").distinct(), k), "found-vectors")

    # few rows a task would make small packs
    queries = keyed.filter(is_query).select("vec_id", "vector").distinct().hint("rebalance")
    queries = written(queries, "queries")
    some = visited(queries.withColumn("least", F.lit(None).cast("bigint")), True)
    least = some.filter(F.col("rank") == k).select("vec_id", F.col("query_id").alias("of"), F.col("score").alias("least"))
    rest = visited(queries.join(least.drop("vec_id"), F.col("vec_id") == F.col("of"), "left"), False)
    return _ranked(some.union(rest).drop("rank").distinct(), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")), F.col("vec_id") % 50 == 0)
