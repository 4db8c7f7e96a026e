"""Even shards from a consistent-hash ring with bounded loads.

The ring has a fixed number of cells.  Each shard owns virtual nodes on it, and a document
belongs to the next node clockwise from the cell that its id hashes to.  A shard takes at
most its equal share of the rows; what a full shard can't take continues clockwise to the
next shard with room.  So row counts differ by one at most, and a document moves only when
the shard it belongs to is full or changes.

Only counts per cell are worked out centrally; their number is that of the ring's cells,
however many documents there are.  Ranks are taken within a cell, never within a shard.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.columns import let, written

SHARDS = 16
NODES_PER_SHARD = 64
CELLS = 16384


def _ring(spark: SparkSession, shards: int) -> DataFrame:
    """The owner of every cell: ``cell``, ``node`` (in clockwise order) and ``shard``."""
    nodes = (
        spark.range(shards * NODES_PER_SHARD)
        .select((F.col("id") % shards).cast("int").alias("shard"),
                F.pmod(F.xxhash64(F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)),
                       F.lit(CELLS)).cast("int").alias("cell"))
        .groupBy("cell").agg(F.min("shard").alias("shard")))
    onwards = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    owner = F.when(F.col("shard").isNotNull(), F.struct(F.col("cell").alias("node"), "shard"))
    return (
        spark.range(CELLS).select(F.col("id").cast("int").alias("cell")).join(nodes, "cell", "left")
        .select("cell", F.coalesce(F.last(owner, True).over(onwards),
                                   F.first(owner, True).over(every)).alias("owner"))
        .select("cell", "owner.*"))


def _plan_cells(counts: DataFrame, shards: int) -> DataFrame:
    """What each cell's own shard takes: ``taken``, the slots before it, and what is left."""
    total = F.sum("n").over(Window.partitionBy())
    share = F.floor(total / shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)
    before = Window.orderBy("node", "cell").rowsBetween(Window.unboundedPreceding, -1)
    of_shard = Window.partitionBy("shard").orderBy("node", "cell").rowsBetween(
        Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    return (
        _ring(counts.sparkSession, shards).join(counts, "cell", "left")
        .withColumn("n", F.coalesce("n", zero))
        .withColumn("share", share.cast("bigint"))
        .withColumn("slot", F.least("share", F.coalesce(F.sum("n").over(of_shard), zero)))
        .withColumn("taken", F.least(F.col("n"), F.col("share") - F.col("slot")))
        .withColumn("passed_before", F.coalesce(F.sum(F.col("n") - F.col("taken")).over(before), zero)))


def _passed_on(cells: DataFrame, shards: int) -> DataFrame:
    """Where rows beyond a full shard go: one row with the array ``runs`` of ``(shard, first,
    n, slot)``; run members are numbered from ``first`` in clockwise order."""
    nodes = cells.groupBy("node", "shard").agg(F.sum(F.col("n") - F.col("taken")).alias("over"))
    room = cells.groupBy("shard").agg(F.max("share").alias("share"), F.sum("taken").alias("taken"))
    room = (cells.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
            .join(room, "shard", "left")
            .select("shard", F.coalesce(F.col("taken"), F.lit(0)).cast("bigint").alias("slot"),
                    F.coalesce(F.col("share") - F.col("taken"), F.lit(0)).cast("bigint").alias("free")))
    ring = nodes.agg(F.array_sort(F.collect_list(F.struct("node", "shard", "over"))).alias("ring"))
    rooms = room.agg(F.array_sort(F.collect_list(F.struct("shard", "slot", "free"))).alias("rooms"))
    start = F.struct(
        F.lit(0).cast("bigint").alias("carried"), F.lit(0).cast("bigint").alias("placed"),
        F.col("rooms"), F.array().cast(
            "array<struct<shard:int,first:bigint,n:bigint,slot:bigint>>").alias("runs"))

    def visit(s: Column, node: Column) -> Column:
        room = F.get(s["rooms"], node["shard"])
        carried = s["carried"] + node["over"]

        def place(n: Column) -> Column:
            run = F.struct(node["shard"].alias("shard"), s["placed"].alias("first"), n.alias("n"),
                           room["slot"].alias("slot"))
            return F.struct(
                (carried - n).alias("carried"), (s["placed"] + n).alias("placed"),
                F.when(n > 0, F.transform(s["rooms"], lambda r: F.struct(
                    r["shard"].alias("shard"),
                    (r["slot"] + F.when(r["shard"] == node["shard"], n).otherwise(0)).alias("slot"),
                    (r["free"] - F.when(r["shard"] == node["shard"], n).otherwise(0)).alias("free"))))
                .otherwise(s["rooms"]).alias("rooms"),
                F.when(n > 0, F.concat(s["runs"], F.array(run))).otherwise(s["runs"]).alias("runs"))

        return let(F.least(carried, room["free"]), place)

    again = F.transform("ring", lambda v: F.struct(
        v["node"].alias("node"), v["shard"].alias("shard"), F.lit(0).cast("bigint").alias("over")))
    return ring.crossJoin(rooms).select(
        F.aggregate(F.concat("ring", again), start, visit, lambda s: s["runs"]).alias("runs"))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard and a gapless slot in it for every row of ``docs`` (``doc_id``, ``text``).

    Returns ``(doc_id, size, text_crc32, shard, slot)``; ``size`` is the text's UTF-8 bytes
    plus 1.  Null texts count as empty.  Repeated rows each get a slot; null ids share a cell.
    Other columns are ignored.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell")
    cells = written(_plan_cells(docs.select(cell).groupBy("cell").agg(
        F.count("*").alias("n")), shards), "shard-cells")
    in_cell = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id",
                                                 "text_crc32", "size")
    rows = (
        docs.select("doc_id", (F.length(body) + 1).cast("bigint").alias("size"),
                    F.crc32(body).alias("text_crc32"), cell)
        .withColumn("at", (F.row_number().over(in_cell) - 1).cast("bigint"))
        .join(cells.select("cell", "taken", "slot", "passed_before",
                           F.col("shard").alias("own_shard")), "cell")
        .withColumn("runs", _passed_on(cells, shards).scalar()))
    passed = F.col("passed_before") + F.col("at") - F.col("taken")
    run = F.filter("runs", lambda r: (r["first"] <= passed) & (passed < r["first"] + r["n"]))[0]
    place = F.when(F.col("at") < F.col("taken"), F.struct(
        F.col("own_shard").alias("shard"), (F.col("slot") + F.col("at")).alias("slot"))).otherwise(
        let(run, lambda r: F.struct(r["shard"].alias("shard"),
                                    (r["slot"] + passed - r["first"]).alias("slot"))))
    return rows.select("doc_id", "size", "text_crc32", place.alias("place")).select(
        "doc_id", "size", "text_crc32", "place.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts are at most one apart."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
