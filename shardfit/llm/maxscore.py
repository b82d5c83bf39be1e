"""Exact top-k search by inner product with MaxScore over shards of postings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfit.llm.storage import Workspace
from shardfit.session import ship_package

TOP = 20
# Vectors in a shard and queries in a block: a task holds one of each.
SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
# Postings are traversed for this many vectors at a time, so that the bar rises early.
STRIDE = 1024


def max_score(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int | None, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``top`` best vectors for one query, ties to the smaller id.

    ``postings`` has a row per term and a column per vector. A term's bound is
    the most it can add to a score. Terms are taken by falling bound; those at
    the end whose bounds together can't lift a score to the bar (the worst of the
    best so far) are non-essential. Essential postings are traversed, and only
    vectors that can still reach the bar are looked up in the rest.
    """
    bound = np.maximum(query * postings.min(axis=1, initial=0), query * postings.max(axis=1, initial=0))
    order = np.argsort(-bound, kind="stable")
    # What the terms from each place on can add.
    rest = np.append(bound[order][::-1].cumsum()[::-1], 0)
    rows, scores = np.empty(0, np.int64), np.empty(0)
    for start in range(0, postings.shape[1], STRIDE):
        block = slice(start, start + STRIDE)
        bar = scores.min() if len(scores) == top else -np.inf
        split = int(np.searchsorted(-rest, -bar, side="right")) if np.isfinite(bar) else len(order)
        essential, others = order[:split], order[split:]
        found = query[essential] @ postings[essential, block] if len(others) else query @ postings[:, block]
        near = np.flatnonzero(found + rest[split] >= bar)
        found = found[near]
        near += start
        if len(others):
            found = found + query[others] @ postings[np.ix_(others, near)]
        if query_id is not None:
            other = ids[near] != query_id
            near, found = near[other], found[other]
        rows, scores = np.append(rows, near), np.append(scores, found)
        if len(rows) > top:
            best = np.lexsort((ids[rows], -scores))[:top]
            rows, scores = rows[best], scores[best]
    return rows, scores


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; one that is shorter than the longest ends in zeros."""
    out = np.zeros((len(column), width))
    lengths = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def top_by_inner_product(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the largest integer inner product for each query vector.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long); rows for which
    ``is_query`` holds are queries, and every row with another id is a candidate.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, a null id last. Null vectors take no part, missing components
    count as 0, and rows that repeat an id are candidates of their own, while a
    query that repeats in full is answered once.

    Vectors are dealt into shards and queries into blocks of fixed sizes. Each
    shard meets each block in one task's memory, and the shards' best are merged.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    table = vectors.select("vec_id", "vector", is_query.alias("is_query")).where("vector IS NOT NULL")
    table = Workspace(spark).save(table.withColumn("draw", F.xxhash64("vec_id", "vector", F.monotonically_increasing_id())))
    n, asked, width = table.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-asked // BLOCK_QUERIES))

    def spread(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod("draw", F.lit(count)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    queries = table.where("is_query").dropDuplicates(["vec_id", "vector"])
    queries = spread(queries, "block", blocks, "shard", shards).select("shard", "block", "vec_id", "vector", F.lit(True).alias("asks"))
    candidates = spread(table, "shard", shards, "block", blocks).select("shard", "block", "vec_id", "vector", F.lit(False).alias("asks"))

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = group["asks"].to_numpy()
        vec_ids = group["vec_id"].combine_chunks()
        ids = vec_ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        matrix = _matrix(group["vector"].combine_chunks(), width or 0)
        shard = np.flatnonzero(~asks)
        postings = np.ascontiguousarray(matrix[shard].T)
        numbers, rows, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        for i in np.flatnonzero(asks):
            at, score = max_score(postings, ids[shard], matrix[i], int(ids[i]), top)
            numbers.append(np.full(len(at), i))
            rows.append(shard[at])
            scores.append(score)
        asked, found = np.concatenate(numbers), np.concatenate(rows)
        return pa.table(
            {
                "query_id": vec_ids.take(pa.array(asked)),
                "query": pa.chunked_array([group["vector"].combine_chunks().take(pa.array(asked))]),
                "vec_id": vec_ids.take(pa.array(found)),
                "score": pa.array(np.concatenate(scores).astype(np.int64)),
            }
        )

    best = queries.unionByName(candidates).groupBy("shard", "block").applyInArrow(search, "query_id long, query array<long>, vec_id long, score long")
    place = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def scaled_integers(vector: str, scale: int = 64) -> Column:
    """floor(scale * x) for every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest integer inner product."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", scaled_integers("embedding").alias("vector"))
    return top_by_inner_product(table, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))
