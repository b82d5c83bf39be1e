"""Seeded synthetic training tables, reproducible whatever the partitioning.

Every random number is a hash of (seed, stream, row, feature): the first 13 hex
digits of the MD5 of ``'<seed>:<stream>:<row>:<feature>'`` divided by 2^52, a
uniform value in [0, 1). Unlike ``rand(seed)``, which depends on how rows are
partitioned, the value of a cell depends on nothing else, so a table can be
generated in any number of tasks and regenerated exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TWO_52 = float(2**52)


def uniform(seed: int, stream: str, row: Column | str, feature: Column | int) -> Column:
    """The hashed uniform in [0, 1) of one cell."""
    row_c = F.col(row) if isinstance(row, str) else row
    feat_c = F.lit(feature) if isinstance(feature, int) else feature
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(stream), row_c.cast("string"), feat_c.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("long") / F.lit(TWO_52)


def _features(seed: int, p: int, scale: float = 1.0) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(p - 1)), lambda j: uniform(seed, "x", F.col("id"), j) * F.lit(scale))


def generate_linear(spark: SparkSession, n: int = 10_000, weights=(1.0, 2.0, 3.0), seed: int = 42,
                    partitions: int | None = None) -> DataFrame:
    """x ~ U[0,1)^p and label = weights . x + U[0, 0.1) (noise of mean 0.05, no intercept)."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    base = spark.range(0, n, 1, partitions).withColumn("features", _features(seed, len(weights)))
    signal = F.aggregate(F.zip_with("features", w, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    noise = uniform(seed, "e", F.col("id"), 0) * F.lit(0.1)
    return base.select(F.col("id").alias("row_id"), "features", (signal + noise).alias("label"))


def planted_weights(seed: int, p: int) -> list[float]:
    """The weights drawn once for :func:`generate_linear_random`, each U[0, 1)."""
    import hashlib

    out = []
    for j in range(p):
        digest = hashlib.md5(f"{seed}:w:0:{j}".encode()).hexdigest()
        out.append(int(digest[:13], 16) / TWO_52)
    return out


def generate_linear_random(spark: SparkSession, n: int, p: int, seed: int = 42,
                           partitions: int | None = None) -> tuple[DataFrame, list[float]]:
    """Weights theta* ~ U[0,1)^p drawn once, then rows as in :func:`generate_linear`; returns both."""
    theta = planted_weights(seed, p)
    return generate_linear(spark, n, theta, seed, partitions), theta


def generate_binary_noise(spark: SparkSession, n: int = 1_000, p: int = 10, seed: int = 42,
                          partitions: int | None = None) -> DataFrame:
    """x ~ U[0, 0.1)^p and a label that is a fair coin, independent of x (a control set)."""
    coin = F.floor(uniform(seed, "y", F.col("id"), 0) * F.lit(2.0)).cast("double")
    return spark.range(0, n, 1, partitions).select(
        F.col("id").alias("row_id"), _features(seed, p, 0.1).alias("features"), coin.alias("label")
    )
