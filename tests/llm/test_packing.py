"""Sharding: groups stay whole, slots have no gaps, and the packing equals one made group by group."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from postpulse.llm import packing
from postpulse.llm.queries import pack_into_shards


def one_by_one(sizes, capacity):
    """Best fit decreasing, a group at a time."""
    rooms, shards = [], []
    for size in sorted(sizes, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fits:
            rooms.append(max(capacity, size)), shards.append([])
            fits = [(rooms[-1], len(rooms) - 1)]
        _, i = min(fits)
        rooms[i] -= size
        shards[i].append(size)
    return sorted(map(tuple, shards))


@pytest.mark.parametrize("seed", range(30))
def test_counts_of_sizes_pack_like_single_groups(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, rng.choice([5, 60])) for _ in range(rng.randint(1, 200))]
    capacity = rng.randint(20, 100)
    counts = sorted(((s, sizes.count(s)) for s in set(sizes)), reverse=True)
    shards = defaultdict(list)
    for size, n, shard in packing.best_fit(counts, capacity):
        shards[shard] += [size] * n
    assert sorted(map(tuple, shards.values())) == one_by_one(sizes, capacity)


@pytest.mark.parametrize("seed", range(10))
def test_shards_share_evenly(seed):
    rng = random.Random(seed)
    counts = [(s, rng.randint(1, 30)) for s in range(400, 0, -3)]
    total, full = sum(s * n for s, n in counts), defaultdict(int)
    for size, n, shard in packing.even_fit(counts, 7):
        full[shard] += size * n
    assert sum(full.values()) == total and len(full) == 7
    assert max(full.values()) - min(full.values()) < 0.02 * total / 7
    # A group above the even share stands alone; the others still share the rest.
    full = defaultdict(int)
    for size, n, shard in packing.even_fit([(total, 1), *counts], 7):
        full[shard] += size * n
    assert sorted(full.values())[-1] == total and sorted(full.values())[-2] < 1.02 * total / 6


def test_documents_keep_their_columns_and_groups(spark, odd_docs):
    docs = odd_docs.union(odd_docs.limit(4)).withColumnRenamed("score", "slot").withColumnRenamed("lang", "key")
    rows = packing.assign_shards(docs, shards=3).collect()
    assert len(rows) == docs.count()
    assert set(docs.columns) | {"size", "shard"} == set(rows[0].asDict())
    homes, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 8
        homes[r.text or ""].add(r.shard), slots[r.shard].append(r.slot)
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert packing.assign_shards(docs.limit(0), shards=3).count() == 0


def test_fixed_capacity_and_files(spark, scratch):
    docs = spark.createDataFrame([(i, "x" * (i % 90)) for i in range(500)], "id bigint, text string")
    assigned = packing.assign_shards(docs, capacity=5000).cache()
    held = {r.shard: r.held for r in assigned.groupBy("shard").agg({"size": "sum"}).toDF("shard", "held").collect()}
    total = sum(held.values())
    assert max(held.values()) <= 5000 and len(held) == -(-total // 5000)
    packing.write_shards(assigned, scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards").count() == 500


def test_query_over_a_folder(spark, scratch, odd_docs):
    odd_docs.write.parquet(scratch + "/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = pack_into_shards(spark, scratch).collect()
    assert {r.doc_id: r.text_crc32 for r in rows} == {i: zlib.crc32(t.encode()) for i, t in texts.items()}
    assert all(r.law == "bytes" and 0 <= r.shard < 24 and r.grown_shard is None for r in rows)
