"""Connected components of a graph that no machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.llm.storage import Workspace


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``root``.

    ``links`` has two columns of long node numbers, in any order and repeated at
    will; nodes without a link to another node get no row.

    Links are rewired by alternating large-star and small-star steps (Kiveris et
    al., 2014) until every node points straight at its root. Each step takes
    minima by node and joins them back, so a node with very many links is
    combined before it is shuffled and its join can be split.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = work.save(links.distinct())
    before = None
    while True:
        # Large star: larger neighbours of a node move to its smallest neighbour.
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("root")).select("high", F.least("high", "root").alias("root"))
        moved = links.select(F.col("low").alias("high"), F.col("high").alias("other")).join(smallest, "high").select(F.col("other").alias("high"), F.col("root").alias("low"))
        large = work.save(moved.distinct())
        # Small star: a node and its smaller neighbours move to the smallest of them.
        smallest = large.groupBy("high").agg(F.min("low").alias("root"))
        moved = large.join(smallest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        small = work.save(moved.unionByName(smallest.select("high", F.col("root").alias("low"))).distinct())
        state = small.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        work.drop(links, large)
        links = small
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
