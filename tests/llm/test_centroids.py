"""k-means against plain Python in whole numbers, and how much of it the bounds save."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from shardfit.llm import centroids


def brute_force(rows, order, k=16, rounds=3):
    """(id, cluster, distance, inertia of the cluster and of all, centroid) of every row."""
    middles = [v for _, _, v in sorted((order(i), i, v) for i, v in rows)[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middles))
    for _ in range(rounds):
        members = [nearest(v)[1] for _, v in rows]
        for c in range(len(middles)):
            own = [v for (_, v), at in zip(rows, members) if at == c]
            middles[c] = [sum(x) // len(own) for x in zip(*own)] if own else middles[c]
    found = [(i, *nearest(v)) for i, v in rows]
    inertia = [sum(d for _, d, at in found if at == c) for c in range(len(middles))]
    return sorted((i, c, d, inertia[c], sum(inertia), middles[c]) for i, d, c in found)


def test_equal_to_plain_rounds(spark):
    # Few different components make many ties.
    vectors = np.random.default_rng(5).integers(-4, 5, (500, 6)).tolist()
    vectors[:9] = [vectors[0]] * 9
    rows = list(enumerate(vectors)) + [(3, vectors[3])]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, vector array<long>, cluster int").repartition(4)
    found = centroids.cluster_vectors(table, F.col("vec_id"), k=12, rounds=6)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i, 12, 6)


def test_few_and_no_rows(spark):
    rows = [(1, [4, 4]), (2, [-3, 0]), (3, [4, 4])]
    table = spark.createDataFrame([*rows, (4, None), (5, [None, 1])], "vec_id long, vector array<long>")
    found = centroids.cluster_vectors(table, F.col("vec_id"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i)
    assert centroids.cluster_vectors(table.limit(0), F.col("vec_id")).collect() == []


def test_bounds_spare_most_rows():
    draw = np.random.default_rng(1)
    middles = draw.normal(0, 100, (5, 12))
    rows = np.rint(np.repeat(middles, 200, axis=0) + draw.normal(0, 5, (1000, 12)))
    # Centroids that circle around end up close to where they were, however far they went.
    history = np.rint(np.array([middles, middles + 40, middles + 2, middles - 38, middles + 1]))
    seen, cluster, measured = np.full(1000, -1), np.zeros(1000, int), np.zeros((1000, 5))
    assert centroids.assign(rows, history[:1], seen, cluster, measured) == 1000
    for last in (3, 5):
        assert centroids.assign(rows, history[:last], seen, cluster, measured) == 0
        assert (cluster == centroids._squares(rows, history[last - 1]).argmin(axis=1)).all()


def test_stored_embeddings(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    rows = [(r.vec_id, [int(np.floor(np.float64(np.float32(x)) * 64)) for x in r.embedding]) for r in table]
    expected = brute_force(rows, lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    expected = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in expected]
    assert sorted(map(tuple, centroids.embedding_clusters(spark, sf0001).collect())) == expected
