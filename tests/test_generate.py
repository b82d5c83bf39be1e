"""Generated tables are reproducible across partitionings and recover their planted weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shardfit.functions.linalg import ridge_solve
from shardfit.operators.moments import collect_blocks, moments
from shardfit.sources import generate


def test_portable_uniform(spark):
    row = spark.range(1).select(generate.uniform(42, "x", F.lit(7), 3).alias("u")).collect()[0]
    assert row["u"] == 0.5534938464882799


def test_partitioning_does_not_change_rows(spark):
    a = generate.generate_linear(spark, 500, seed=7, partitions=1).orderBy("row_id").collect()
    b = generate.generate_linear(spark, 500, seed=7, partitions=7).orderBy("row_id").collect()
    assert a == b


def test_planted_weights_are_recovered(spark):
    df, theta = generate.generate_linear_random(spark, 20_000, 5, seed=3)
    b = collect_blocks(moments(df.withColumn("g", F.lit(0)), ["g"]), ["g"])[(0,)]
    fit = ridge_solve(b.gram, b.xtb, 1e-9)
    assert np.allclose(fit, theta, atol=0.05)
    assert b.n == 20_000


def test_binary_noise(spark):
    rows = generate.generate_binary_noise(spark, 2_000, 10, seed=1).collect()
    labels = np.array([r["label"] for r in rows])
    feats = np.array([r["features"] for r in rows])
    assert set(labels) == {0.0, 1.0} and 0.45 < labels.mean() < 0.55
    assert feats.shape == (2000, 10) and feats.min() >= 0 and feats.max() < 0.1
