"""Exact k-means over whole-number vectors that measures again only what may have changed.

Each vector remembers its distances to all centroids from the round in which it was last
measured. Since then a centroid has moved by the length of its total displacement (the
norm of the sum of its moves, which is at most the sum of their norms), and a
distance can't have changed by more. While the own centroid is surely nearer than all
others, the vector stays where it is unseen; otherwise it is measured anew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm.maxscore import scaled_integers
from shardfit.llm.storage import Workspace
from shardfit.session import ship_package

CLUSTERS = 16
ROUNDS = 3
# Distances are rounded; a lead of less than this share is measured again.
SLACK = 1e-9


def _squares(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, exact below 2**53."""
    return (rows * rows).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1) - 2 * rows @ centroids.T


def assign(rows: np.ndarray, history: np.ndarray, seen: np.ndarray, cluster: np.ndarray, measured: np.ndarray) -> int:
    """Bring ``cluster``, ``seen`` and ``measured`` up to the last centroids of ``history``, in place; returns how many rows were measured.

    ``history`` has the centroids of every round. Row ``i`` was last measured
    in round ``seen[i]`` (-1: never), and ``measured[i]`` has its squared distances of then.
    """
    now = len(history) - 1
    moved = np.sqrt(((history[now] - history) ** 2).sum(axis=2))
    bounds = np.sqrt(measured)
    own = np.take_along_axis(bounds, cluster[:, None], axis=1)[:, 0] + moved[seen, cluster]
    others = bounds - moved[seen]
    others[np.arange(len(rows)), cluster] = np.inf
    stale = np.flatnonzero((seen < 0) | (own * (1 + SLACK) + SLACK >= others.min(axis=1)))
    squares = _squares(rows[stale], history[now])
    measured[stale], cluster[stale], seen[stale] = squares, squares.argmin(axis=1), now
    return len(stale)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), width)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel().astype(np.int64)))


def _round(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """The stored state of all rows after a round of assignment."""
    k, width = history.shape[1:]
    fresh = "seen" not in rows.columns

    def update(batches):
        for batch in batches:
            vectors, n = _matrix(batch.column("vector"), width), batch.num_rows
            if fresh:
                seen, cluster, measured = np.full(n, -1), np.zeros(n, np.int64), np.zeros((n, k))
            else:
                seen, cluster = (batch.column(c).to_numpy().astype(np.int64) for c in ("seen", "cluster"))
                measured = _matrix(batch.column("measured"), k)
            assign(vectors, history, seen, cluster, measured)
            columns = [batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(seen, pa.int32()), _lists(measured)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cluster", "seen", "measured"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(update, f"vec_id {kind}, vector array<long>, cluster int, seen int, measured array<long>")


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the mean of its rows, rounded down; one without rows stays."""
    k, width = centroids.shape

    def add(batches):
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            vectors = np.column_stack([batch.column("vector").flatten().to_numpy().reshape(-1, width), np.ones(len(cluster), np.int64)])
            for c in np.unique(cluster):
                sums[c] += vectors[cluster == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), _lists(sums)], ["cluster", "sums"])

    parts = rows.select("cluster", "vector").mapInArrow(add, "cluster long, sums array<long>").select("cluster", F.posexplode("sums"))
    sums = np.zeros((k, width + 1), np.int64)
    for cluster, place, total in parts.groupBy("cluster", "pos").agg(F.sum("col")).collect():
        sums[cluster, place] = total
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, order: Column, k: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """``rounds`` rounds of k-means over ``vectors`` (``vec_id``, ``vector``: array of long), and a last assignment.

    The vectors that come first by ``order`` (ties by id and vector) are the first centroids; with fewer
    than ``k`` vectors, each is one. Every round assigns each vector to the nearest centroid,
    ties to the smaller number, and moves each centroid to the mean of its vectors, rounded down by component.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and ``centroid``.
    Null vectors and those that hold a null take no part, and all others must be equally long. Repeated rows
    and null ids count as rows like any other, and other columns don't matter. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = Workspace(spark)
    rows = vectors.where("vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").select("vec_id", "vector", order.alias("place"))
    first = rows.orderBy("place", "vec_id", "vector").limit(k).select("vector").collect()
    rows = rows.drop("place")
    if not first:
        kind = rows.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    history = np.array([[row.vector for row in first]], np.float64)
    for _ in range(rounds):
        assigned = work.save(_round(rows, history))
        if "seen" in rows.columns:
            work.drop(rows)
        rows = assigned
        history = np.concatenate([history, [_means(rows, history[-1].astype(np.int64))]])

    centroids = history[-1]

    def measure(clusters: pa.Array, vectors: pa.Array) -> pa.Array:
        own = centroids[clusters.to_numpy()]
        return pa.array(((_matrix(vectors, centroids.shape[1]) - own) ** 2).sum(axis=1).astype(np.int64))

    final = _round(rows, history).select("vec_id", "cluster", F.arrow_udf(measure, "long")("cluster", "vector").alias("distance"))
    final = work.save(final)
    inertia = dict(final.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    table = [(c, inertia[c], total, centroids[c].astype(int).tolist()) for c in inertia]
    table = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return final.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings with 64 finite components, from centroids drawn by the hash of their ids."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", scaled_integers("embedding").alias("vector"))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(table.where(F.size("vector") == 64), order)
    text = F.concat_ws(",", F.col("centroid").cast("array<string>"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(text, 256).alias("centroid_sha256"))
