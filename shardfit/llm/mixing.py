"""Mixing sources to target weights: capped water-filling, then seeded whole and fractional repetitions."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfit.llm.storage import Workspace
from shardfit.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
BUDGET = 1.5
MAX_EPOCHS = 2
SEED = 17
WEIGHTS = (5, 2, 1)
# Documents of a source and size class are taken or left by this many steps of their hash.
STEPS = 4096


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """Each document whole as ``doc``, with its size, size class and step."""
    rows = docs.select(F.struct("*").alias("doc")).select("doc", F.col("doc.source").alias("mix_source"), word_count("doc.text").alias("mix_size"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text")), F.lit(STEPS)).cast("int")
    return rows.withColumn("size_class", F.floor(F.log2(F.col("mix_size") + 1)).cast("int")).withColumn("step", draw)


def water_level(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """Words per unit of weight at which sources, each stopped at ``max_epochs`` times its size, use up ``budget``.

    ``sources`` has a row per source with ``source_size`` and ``weight``. Each
    turn sums what the sources below their stop weigh and shares the rest among
    them, until none is pushed over its stop.
    """
    stop = max_epochs * F.col("source_size")
    level, stopped = 0.0, -1
    while True:
        below = stop > level * F.col("weight")
        weight, used, now = sources.agg(F.sum(F.when(below, F.col("weight"))), F.sum(F.when(~below, stop)), F.count(F.when(~below, 1))).first()
        if not weight:
            return math.inf
        if now == stopped:
            return level
        level, stopped = (budget - (used or 0.0)) / weight, now


def _cutoffs(sizes: pd.DataFrame) -> pd.DataFrame:
    """For one source: the number of steps taken in each size class.

    From the largest documents to the smallest, each class takes the steps that
    come closest to its share and hands what it missed on to the next.
    """
    share = sizes["epochs"].iloc[0] % 1
    cutoffs, owed = [0] * 64, 0.0
    for size_class, part in sorted(sizes.groupby("size_class"), reverse=True):
        part = part.sort_values("step")
        sums = [0, *part["words"].cumsum()]
        goal = owed + share * sums[-1]
        best = min(range(len(sums)), key=lambda i: abs(sums[i] - goal)) if share else 0
        cutoffs[size_class] = int(part["step"].iloc[best - 1]) + 1 if best else 0
        owed = goal - sums[best]
    return sizes[["mix_source"]].head(1).assign(cutoffs=[cutoffs])


def mixture(docs: DataFrame, weights: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` has a row per source: ``source`` and a positive ``weight``. The
    mix takes ``budget`` times the words of all documents. A source's target is
    its share by weight, at most ``max_epochs`` times its own words; what that
    cuts off is shared among the others by weight. Every document of a source is
    repeated as often as whole times fit, and a seeded sample once more, so that
    the words taken come within a few small documents of the target.

    Returns ``doc`` (the input row, whatever its columns), ``mix_size``,
    ``source_size``, ``target`` and ``copies``. Null sources are a source of their
    own; a null text has no words; equal rows are taken equally often; an empty
    table gives no rows. The same rows and seed always give the same mix.
    """
    ship_package(docs.sparkSession)
    work = Workspace(docs.sparkSession)
    rows = _measured(docs, seed)
    sizes = work.save(rows.groupBy("mix_source", "size_class", "step").agg(F.sum("mix_size").alias("words")))
    sources = sizes.groupBy("mix_source").agg(F.sum("words").alias("source_size"))
    sources = work.save(sources.join(weights, F.expr("mix_source <=> source")).select("mix_source", "source_size", F.col("weight").cast("double")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, budget * total, max_epochs)

    target = F.least(F.col("weight") * F.lit(level), (max_epochs * F.col("source_size")).cast("double"))
    sources = sources.select("mix_source", "source_size", target.alias("target"))
    sources = sources.withColumn("epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    known = sources.withColumnRenamed("mix_source", "known")
    # At most STEPS rows for each of some twenty size classes come together per source.
    steps = sizes.join(known, F.expr("mix_source <=> known")).select("mix_source", "size_class", "step", "words", "epochs")
    cutoffs = steps.groupBy("mix_source").applyInPandas(_cutoffs, "mix_source string, cutoffs array<int>")
    plan = work.save(
        cutoffs.join(known, F.expr("mix_source <=> known")).select("known", "source_size", "target", "epochs", "cutoffs")
    )
    more = (F.col("step") < F.get("cutoffs", F.col("size_class"))).cast("int")
    return rows.join(plan, F.expr("mix_source <=> known")).select(
        "doc", "mix_size", "source_size", "target", (F.floor("epochs").cast("int") + more).alias("copies")
    )


def repeating_weights(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``weights`` dealt in turn to the sources in code-point order, a null source last."""
    work = Workspace(docs.sparkSession)
    ordered = docs.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    # The order is kept in this id: partition in the upper bits, row in the lower.
    ordered = work.save(ordered.withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    counts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    starts = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)
    dealt = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    return ordered.join(starts, part == F.col("part")).select("source", dealt.alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mixture(docs, repeating_weights(docs))
    return mixed.select(
        "doc.doc_id", F.col("mix_size").alias("size"), "source_size", "target", (F.col("mix_size") * F.col("copies")).alias("taken"), "doc.source", "copies"
    )
