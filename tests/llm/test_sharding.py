"""Shards are even, slots have no gaps, and few rows move when documents are added."""

import zlib
from collections import Counter, defaultdict

from tallyflow.llm import sharding


def shards_of(spark, rows, shards=16):
    return sharding.assign_shards(
        spark.createDataFrame(rows, "doc_id bigint, text string, shard string"), shards).collect()


def check_even(got, rows, shards=16):
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def test_even_and_gapless(spark):
    rows = [(i, None if i % 50 == 0 else f"é{i % 9}", "x") for i in range(3000)]
    rows += [(7, "again", "x")] * 1500 + [(None, "", "x")] * 5
    check_even(shards_of(spark, rows), rows)
    check_even(shards_of(spark, rows[:5]), rows[:5])
    check_even(shards_of(spark, rows[:100], 3), rows[:100], 3)
    assert shards_of(spark, []) == []


def test_few_rows_move(spark):
    rows = [(i, "t", "x") for i in range(4000)]
    before = {r.doc_id: r.shard for r in shards_of(spark, rows)}
    after = {r.doc_id: r.shard for r in shards_of(spark, rows + [(i, "t", "x") for i in range(4000, 4040)])}
    assert sum(before[i] != after[i] for i in before) < 400
