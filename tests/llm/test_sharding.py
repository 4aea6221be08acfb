from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline.llm.sharding import assign_shards, jump_shard

SCHEMA = "doc_id long, text string, slot string"


def test_slots_are_gapless_and_rows_stay(spark):
    docs = spark.createDataFrame([(i, None, "x") for i in range(5000)] + [(None, "a", None), (7, "b", "y")], SCHEMA)
    rows = assign_shards(docs, shards=7).collect()
    assert len(rows) == 5002
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert set(by_shard) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1
    assert max(len(s) for s in by_shard.values()) < 1.2 * 5002 / 7


def test_growth_moves_rows_only_into_the_new_shard(spark):
    keys = spark.range(20000)
    for n in (1, 2, 9, 24):
        moved = keys.select(jump_shard(F.col("id"), n).alias("old"), jump_shard(F.col("id"), n + 1).alias("new"))
        pairs = Counter((r.old, r.new) for r in moved.collect())
        assert all(old == new or new == n for old, new in pairs)
        share = sum(c for (old, new), c in pairs.items() if old != new) / 20000
        assert abs(share - 1 / (n + 1)) < 0.02


def test_shard_matches_the_walk_done_by_hand(spark):
    import math

    import xxhash

    def by_hand(key: str, n: int) -> int:
        at, ahead = 0, 0
        while ahead < n:
            at = ahead
            # Spark hashes a row's columns in turn, each seeded with the last hash.
            seed = xxhash.xxh64_intdigest(key.encode(), 42)
            u = (xxhash.xxh64_intdigest(at.to_bytes(8, "little"), seed) >> 33) + 1
            ahead = math.floor((at + 1) * float(1 << 31) / u)
        return at

    got = spark.range(300).select(jump_shard(F.col("id"), 24).alias("s")).collect()
    assert [r.s for r in got] == [by_hand(str(i), 24) for i in range(300)]


def test_copies_lie_apart(spark):
    docs = spark.createDataFrame([(i,) for i in range(900) for _ in range(1 + i % 3)] + [(None,)] * 200, "doc_id long")
    places = defaultdict(list)
    rows = assign_shards(docs, shards=3).collect()
    sizes = Counter(r.shard for r in rows)
    for r in rows:
        places[r.doc_id].append(r.slot)
        assert r.slot < sizes[r.shard]
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) == 2000
    for key, slots in places.items():
        slots.sort()
        if key is not None:
            assert all(b - a > 50 for a, b in zip(slots, slots[1:]))


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
