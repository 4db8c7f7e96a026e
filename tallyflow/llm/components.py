"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.columns import Scratch


def _large_stars(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_stars(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least")))


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links between BIGINT nodes as ``(node, component)``; a component is named by
    its smallest node.  Nodes without a link to another have no row."""
    links = links.toDF("a", "b")
    before, scratch = None, Scratch()
    while True:
        last, links = links, scratch.written(
            _small_stars(_large_stars(links)).filter("a != b").distinct(), "components")
        scratch.drop(last)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
