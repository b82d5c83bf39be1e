"""Hard negatives against all inner products, with a tree of many small leaves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardfit.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>"


def brute_force(rows, step, low=30, high=90):
    rows = [r for r in rows if None not in r and None not in r[2]]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    found = []
    for a in rows:
        if a[0] % step:
            continue
        others = sorted((-score(a, b), b[0], b[1]) for b in rows if b[0] != a[0])
        for minus, positive, _ in [o for o in others if o[2] == a[1]][:5]:
            near = [o for o in others if o[2] != a[1] and -low * minus <= -100 * o[0] <= -high * minus]
            found += [(a[0], positive, rank, o[1], -minus, -o[0]) for rank, o in enumerate(near[:10], 1)]
    return sorted(found)


@pytest.fixture
def small_leaves(monkeypatch):
    for name, value in {"SAMPLE_ROWS": 150, "PART_ROWS": 40, "PART_ANCHORS": 7, "LEAF_SAMPLE": 4, "FAN": 4, "ROUTED": 9}.items():
        monkeypatch.setattr(hard_negatives, name, value)


def clustered(n, seed):
    """Made-up vectors around one centre per label, some of them equal."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 12, (6, 10))
    labels = draw.integers(0, 6, n)
    vectors = np.rint(centres[labels] + draw.normal(0, 4, (n, 10))).astype(int)
    vectors[n // 2 : n // 2 + 60] = vectors[0]
    return [(i, int(label), vector) for i, (label, vector) in enumerate(zip((labels + draw.integers(0, 2, n)) % 6, vectors.tolist()))]


def test_equal_to_all_products(spark, small_leaves):
    rows = clustered(600, 1)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_leaves_out_of_reach_are_not_searched():
    draw = np.random.default_rng(3)
    rows = np.repeat(draw.normal(0, 50, (20, 8)), 40, axis=0) + draw.normal(0, 1, (800, 8))
    tree = hard_negatives.grow(rows, 40)
    tree.ranges = hard_negatives._no_ranges(tree)
    leaf = np.empty(len(rows), int)
    for node, own, distances, nearest in hard_negatives.descend(tree, rows):
        if node < 0:
            leaf[own] = ~node
        else:
            for j in np.unique(nearest):
                tree.ranges[node][:, 0, j], tree.ranges[node][:, 1, j] = distances[nearest == j].min(axis=0), distances[nearest == j].max(axis=0)
    inner, outer = np.full(20, 40.0), np.full(20, 60.0)
    who, leaves = hard_negatives.leaves_in_rings(tree, rows[::40], np.arange(20), inner, outer)
    reached = set(zip(who.tolist(), leaves.tolist()))
    distances = hard_negatives._distances(rows[::40], rows)
    needed = {(int(a), int(leaf[b])) for a, b in np.argwhere((distances >= 40) & (distances <= 60))}
    assert needed <= reached
    assert len(reached) < 20 * tree.leaves / 2


def test_odd_rows(spark):
    rows = clustered(40, 2) + [(100, None, [1] * 10), (None, 1, [1] * 10), (110, 2, None), (120, 2, [None] * 10), (130, 1, []), (140, 1, [5, 5])]
    table = spark.createDataFrame([(*r, "n", 1) for r in [*rows, rows[10], rows[11]]], SCHEMA + ", leaf string, rank int")
    padded = [(i, label, v if v is None else v + [0] * (10 - len(v))) for i, label, v in rows]
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(padded, 10)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_stored_embeddings(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    whole = lambda v: [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, whole(r.embedding)) for r in table]
    found = hard_negatives.embedding_negatives(spark, sf0001).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 100)
