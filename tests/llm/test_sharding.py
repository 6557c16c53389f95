"""Sharding: packing laws, groups that stay together, and written shards."""

import random
import zlib
from collections import defaultdict

from wagewise.llm import sharding


def test_best_fit_equals_a_plain_search():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randint(1, 60) for _ in range(rng.randint(0, 200))]
        room, expected = [], [0] * len(sizes)
        for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
            fits = [(r, s) for s, r in enumerate(room) if r >= sizes[k]]
            if fits:
                expected[k] = min(fits)[1]
            else:
                expected[k] = len(room)
                room.append(max(50, sizes[k]))
            room[expected[k]] -= sizes[k]
        assert sharding.pack(sizes, 50) == expected


def test_tree_splits_and_shrinks():
    rng, rooms, plain = random.Random(4), sharding.Rooms(fan_out=4), []
    for k in range(2_000):
        if rng.random() < 0.6:
            rooms.add(room := rng.randint(0, 99), k)
            plain.append((room, k))
        else:
            need = rng.randint(0, 110)
            expected = min((p for p in plain if p[0] >= need), default=None)
            assert rooms.take_tightest(need) == expected
            if expected:
                plain.remove(expected)


def test_shards_are_even_around_a_huge_group():
    sizes = [900, *[10] * 100]
    shards = sharding.pack_evenly(sizes, 5)
    totals = defaultdict(int)
    for size, shard in zip(sizes, shards):
        totals[shard] += size
    assert sorted(totals.values()) == [250, 250, 250, 250, 900]
    assert sharding.pack_evenly([], 4) == [] and sharding.pack_evenly([5], 4) == [0]


def test_documents_fill_shards_and_copies_stay_together(spark, tmp_path):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdé ", k=rng.randint(0, 300))) for _ in range(3_000)]
    # Made-up groups of copies, one very long text and missing ones.
    texts += ["copy " * 5] * 700 + ["x" * 40_000, None, None, ""]
    rows = [(k if k % 50 else None, x, 7) for k, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(6)
    found = sharding.shard_documents(docs).collect()
    assert sorted((r.size, r.text_crc32) for r in found) == sorted(
        (len((x or "").encode()) + 1, zlib.crc32((x or "").encode())) for x in texts)
    size, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        where[r.size, r.text_crc32].add(r.shard)
        assert (r.law, r.grown_shard) == ("bytes", None)
    assert set(size) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    ordinary = sorted(size.values())[:-1]
    assert ordinary[-1] <= 1.01 * ordinary[0]
    assert sorted(map(repr, found)) == sorted(map(repr, sharding.shard_documents(docs.repartition(3)).collect()))
    sharding.write_shards(docs, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(back.columns) == ["doc_id", "shard", "text"]
    assert {r.shard: r.n for r in back.groupBy("shard").agg({"*": "count"}).toDF("shard", "n").collect()} == {
        k: len(s) for k, s in slots.items()}


def test_no_documents(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
