"""Operators over the order of all rows: right across ranges, which stay small as the input grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyflow.operators import ordered


def test_values_are_carried_over_small_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 50)
    rows = spark.range(1000).select(F.col("id").alias("at"), (F.col("id") * 37 % 101).alias("value"))
    values = [i * 37 % 101 for i in range(1000)]
    shuffled = rows.repartition(7)
    by_place = lambda df, column: [r[column] for r in df.orderBy("at").collect()]
    assert by_place(ordered.numbered(shuffled, ["at"]), "position") == list(range(1, 1001))
    assert by_place(ordered.total_before(shuffled, "value", ["at"]), "total_before") == [
        sum(values[:i]) for i in range(1000)]
    assert by_place(ordered.largest_before(shuffled, "value", ["at"]), "largest_before") == [
        max(values[:i], default=None) for i in range(1000)]


def test_more_rows_make_more_ranges_and_not_larger_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 50)
    numbered = ordered.numbered(spark.range(1000), ["id"])
    tasks = numbered.groupBy(F.spark_partition_id()).count()
    assert tasks.agg(F.max("count")).first()[0] <= 150


def test_no_rows(spark):
    assert ordered.numbered(spark.range(0), ["id"]).count() == 0
