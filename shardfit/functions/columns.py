"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: str | Column) -> Column:
    """Source keys compare without outer spaces or tabs and without case; null stays null."""
    return F.upper(F.regexp_replace(col(c), r"^[ \t]+|[ \t]+$", ""))


def shard_of(key: str | Column, m: int | Column) -> Column:
    """Logical shard: the key modulo m, taken non-negative. Depends on the row alone."""
    mm = F.lit(m) if isinstance(m, int) else m
    return F.pmod(col(key), mm.cast("long")).cast("int")


def hashed_shard(key: str | Column, m: int) -> Column:
    """Logical shard of a key of any type: xxhash64 of the key modulo m, non-negative."""
    return F.pmod(F.xxhash64(col(key)), F.lit(m).cast("long")).cast("int")


def dot(features: str | Column, weights: str | Column) -> Column:
    """Inner product of two equally long double arrays."""
    return F.aggregate(
        F.zip_with(col(features), col(weights), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v
    )


def sigmoid(margin: str | Column) -> Column:
    """1 / (1 + e^-t); exp overflows to infinity and the quotient to 0, never NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(margin)))


def log_likelihood_term(label: str | Column, margin: str | Column) -> Column:
    """label*ln(s) + (1-label)*ln(1-s) with s = sigmoid(t), written to stay finite for any t.

    Uses b*t - max(t, 0) - log1p(exp(-|t|)), which equals the textbook form for b in {0, 1}.
    """
    t = col(margin)
    return col(label) * t - F.greatest(t, F.lit(0.0)) - F.log1p(F.exp(-F.abs(t)))


def observation_problem(features: str = "features", label: str = "label") -> Column:
    """First failing check of an observation version joined to its dataset spec, or null.

    Needs columns ``n_features`` and ``task`` from the dataset catalog (null when the
    dataset is unknown). Order: unknown_dataset, null_features, wrong_width,
    null_value, non_finite, null_label, bad_label.
    """
    f = F.col(features)
    b = F.col(label)
    return (
        F.when(F.col("n_features").isNull(), F.lit("unknown_dataset"))
        .when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != F.col("n_features"), F.lit("wrong_width"))
        .when(F.exists(f, lambda x: x.isNull()), F.lit("null_value"))
        .when(F.exists(f, lambda x: F.isnan(x) | (F.abs(x) == F.lit(INF))), F.lit("non_finite"))
        .when(b.isNull(), F.lit("null_label"))
        .when(
            F.isnan(b) | (F.abs(b) == F.lit(INF)) | ((F.col("task") == "binary") & ~b.isin(0.0, 1.0)),
            F.lit("bad_label"),
        )
    )
