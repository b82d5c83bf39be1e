"""Sharding by virtual slots: even shards, gapless places, and maps that change little."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np

from shardfit.llm.slots import first_map, load_map, rebalance, shard_by_slots


def test_every_record_has_a_place(odd_docs, odd_rows, no_docs, tmp_path):
    rows = shard_by_slots(odd_docs, shards=3, slots=64, map_folder=str(tmp_path / "maps")).collect()
    want = [(r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in odd_rows]
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in rows), key=str) == sorted(want, key=str)
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    stored = load_map(odd_docs.sparkSession, str(tmp_path / "maps"), 1)
    assert all(stored[r.virtual_slot] == r.shard for r in rows)
    assert shard_by_slots(no_docs).count() == 0


def test_shards_come_near_equal(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "repeat('ab ', CAST(id % 97 AS int)) AS text")
    sizes = [r["sum(size)"] for r in shard_by_slots(docs).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 0.002 * np.mean(sizes)


def test_a_new_shard_takes_its_share_and_few_slots_move():
    slot_bytes = np.random.default_rng(1).gamma(4, 1000, 4096)
    old = rebalance(first_map(8, 4096), slot_bytes, 8)
    new = rebalance(old, slot_bytes, 9)
    load = np.bincount(new, slot_bytes, minlength=9)
    assert np.ptp(load) <= 0.001 * load.mean()
    # A ninth of the slots must move; hardly any others do.
    assert (old != new).mean() < 0.16
    assert (rebalance(new, slot_bytes, 9) == new).all()
