"""Moments by many skewed keys equal the plain per-task kernel, whichever path a key takes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shardfit.operators.moments import collect_blocks, keyed_moments, moments


def test_heavy_and_light_keys_give_the_same_sums(spark):
    rng = np.random.default_rng(0)
    # made-up rows: one hot key with a third of the rows, a few mid keys, a long tail
    keys = ["HOT"] * 600 + [f"MID{i}" for i in range(4) for _ in range(100)] + [f"T{i}" for i in range(800)]
    rows = [(k, [float(v) for v in rng.normal(size=3)], float(rng.normal())) for k in keys]
    df = spark.createDataFrame(rows, "key string, features array<double>, label double").repartition(5)
    plain = collect_blocks(moments(df, ["key"]), ["key"])
    split = collect_blocks(keyed_moments(df, ["key"], heavy_rows=50), ["key"])
    assert plain.keys() == split.keys()
    for k in plain:
        assert plain[k].n == split[k].n
        assert np.allclose(plain[k].gram, split[k].gram, rtol=1e-12, atol=1e-12)
        assert np.allclose(plain[k].xtb, split[k].xtb, rtol=1e-12, atol=1e-12)
    assert split[("HOT",)].n == 600


def test_all_light_keys(spark):
    df = spark.range(300).select(
        (F.col("id") % 37).cast("string").alias("key"),
        F.array(F.col("id").cast("double"), F.lit(1.0)).alias("features"),
        (F.col("id") * 0.5).alias("label"),
    )
    plain = collect_blocks(moments(df, ["key"]), ["key"])
    split = collect_blocks(keyed_moments(df, ["key"]), ["key"])
    assert all(np.allclose(plain[k].gram, split[k].gram) and plain[k].btb == split[k].btb for k in plain)
