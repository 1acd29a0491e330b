"""Shards of equal size, and few rows that move when a shard is added."""

from collections import defaultdict

from ordermill.llm import sharding


def placed(spark, rows, shards):
    frame = spark.createDataFrame([(i, "t", "x") for i in rows], "doc_id long, text string, shard string")
    found = sharding.shard_rows(frame, shards)
    assert found.columns == ["doc_id", "text", "shard", "slot"]
    return found.collect()


def check(rows, count, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == count and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_sizes_are_equal_and_slots_gapless(spark, monkeypatch):
    check(placed(spark, range(3001), 7), 3001, 7)
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 2)
    check(placed(spark, range(3001), 7), 3001, 7)
    check(placed(spark, [5] * 900 + [None] * 50 + list(range(100)), 7), 1050, 7)
    check(placed(spark, range(3), 7), 3, 7)
    assert placed(spark, [], 7) == []


def test_most_rows_stay_when_a_shard_is_added(spark):
    before = {r.doc_id: r.shard for r in placed(spark, range(4000), 10)}
    after = {r.doc_id: r.shard for r in placed(spark, range(4000), 11)}
    assert sum(before[i] != after[i] for i in before) < 0.5 * len(before)
