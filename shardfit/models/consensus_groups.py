"""Consensus ridge over very many shards (for example one per business key), distributed.

The consensus ridge update is linear in the offsets q, and the offsets always sum
to zero over shards. Writing A_i = P_i^-1, the shard mean of the models evolves
by a p-dimensional recurrence that involves only means over shards:

    ybar_t  = mean(A_i c_i) - u_t / 2
    u_{t+1} = (1 - s) u_t + 2 s (mean(A_i c_i) - mean(A_i) cbar) - 2 s (I - mean(A_i) Pbar) ybar_t,  u_0 = 0

(u_t = mean(A_i q_i), cbar = mean(c_i), Pbar = mean(P_i)), and each shard's offsets
are then a closed form of its own statistics:

    q_{T-1,i} = beta (c_i - cbar) - (P_i - Pbar) w,
    beta = 2 s sum_{t<T-1} (1 - s)^(T-2-t),   w = 2 s sum_{t<T-1} (1 - s)^(T-2-t) ybar_t

so the models of the last iteration are y_i = P_i^-1 (c_i - q_{T-1,i} / 2). This is
the same sequence of models as running the iterations shard by shard (up to
rounding), but needs one distributed pass for the means, p x p numbers on the
driver, and one distributed pass for the models, whatever the number of shards.
kappa, the largest eigenvalue of mean(H_i) mean(H_i^-1) = Pbar mean(A_i), comes
from the same means.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardfit.operators.moments import by_group, stream_blocks


@dataclass
class GroupMeans:
    n_shards: int
    n_rows: int
    largest: int
    p_mean: np.ndarray
    a_mean: np.ndarray
    c_mean: np.ndarray
    ac_mean: np.ndarray

    @property
    def kappa(self) -> float:
        return float(np.max(np.linalg.eigvals(self.p_mean @ self.a_mean).real))


def group_means(stats: DataFrame, outer: str, inner: str, eta: float) -> dict[str, GroupMeans]:
    """Per ``outer`` value (dataset), means over its ``inner`` shards of P, P^-1, c and P^-1 c.

    Each task inverts the p x p blocks of its own shards and emits partial sums;
    only per-dataset sums (p x p numbers) reach the driver.
    """
    keys = [outer, inner]

    def partial(frames):
        acc: dict = {}
        for (ds, _), b in stream_blocks(frames, keys):
            if b.n <= 0:
                continue
            p_mat = b.gram + eta * np.eye(b.p)
            a_mat = np.linalg.inv(p_mat)
            vec = np.concatenate([[1.0, b.n], p_mat.ravel(), a_mat.ravel(), b.xtb, a_mat @ b.xtb])
            big = acc.setdefault(ds, [np.zeros_like(vec), 0.0])
            big[0] += vec
            big[1] = max(big[1], float(b.n))
        rows = []
        for ds, (vec, largest) in acc.items():
            rows += [(ds, k, float(v)) for k, v in enumerate(vec)]
            rows.append((ds, -1, largest))
        if rows:
            yield pd.DataFrame(rows, columns=[outer, "k", "value"])

    schema = T.StructType([T.StructField(outer, T.StringType()), T.StructField("k", T.IntegerType()),
                           T.StructField("value", T.DoubleType())])
    sums = by_group(stats, keys).mapInPandas(partial, schema)
    combined = sums.groupBy(outer, "k").agg(
        F.sum("value").alias("total"), F.max("value").alias("largest")
    ).toPandas()
    out = {}
    for ds, g in combined.groupby(outer):
        g = g.sort_values("k")
        largest = int(g.loc[g["k"] == -1, "largest"].iloc[0])
        vec = g.loc[g["k"] >= 0, "total"].to_numpy()
        m, n = vec[0], vec[1]
        p = int(round((-2 + np.sqrt(4 + 8 * (len(vec) - 2))) / 4))
        pp = p * p
        body = vec[2:] / m
        out[ds] = GroupMeans(
            n_shards=int(round(m)), n_rows=int(round(n)), largest=largest,
            p_mean=body[:pp].reshape(p, p), a_mean=body[pp:2 * pp].reshape(p, p),
            c_mean=body[2 * pp:2 * pp + p], ac_mean=body[2 * pp + p:],
        )
    return out


def offset_coefficients(means: GroupMeans, step: float, steps: int) -> tuple[float, np.ndarray]:
    """(beta, w) such that the offsets used in the last iteration are beta (c_i - cbar) - (P_i - Pbar) w."""
    p = means.p_mean.shape[0]
    u = np.zeros(p)
    drive = 2.0 * step * (means.ac_mean - means.a_mean @ means.c_mean)
    damp = 2.0 * step * (np.eye(p) - means.a_mean @ means.p_mean)
    beta = 0.0
    w = np.zeros(p)
    for _t in range(steps - 1):
        ybar = means.ac_mean - u / 2.0
        beta = (1.0 - step) * beta + 2.0 * step
        w = (1.0 - step) * w + 2.0 * step * ybar
        u = (1.0 - step) * u + drive - damp @ ybar
        if not (np.all(np.isfinite(u)) and np.all(np.isfinite(w))):
            raise ArithmeticError("consensus offsets are not finite")
    return beta, w


def group_models(stats: DataFrame, outer: str, inner: str, eta: float, coefficients: dict) -> DataFrame:
    """Last-iteration model of every shard: y_i = P_i^-1 (c_i - q_i / 2), q_i in closed form.

    ``coefficients`` maps a dataset to (beta, w, Pbar, cbar); datasets without an
    entry give no rows.
    """
    keys = [outer, inner]

    def solve(frames):
        for (ds, key), b in stream_blocks(frames, keys):
            if ds not in coefficients or b.n <= 0:
                continue
            beta, w, p_mean, c_mean = coefficients[ds]
            p_mat = b.gram + eta * np.eye(b.p)
            q = beta * (b.xtb - c_mean) - (p_mat - p_mean) @ w
            y = np.linalg.solve(p_mat, b.xtb - q / 2.0)
            yield pd.DataFrame({outer: ds, inner: key, "feature": range(len(y)), "weight": y})

    schema = T.StructType([
        T.StructField(outer, T.StringType()), T.StructField(inner, stats.schema[inner].dataType),
        T.StructField("feature", T.IntegerType()), T.StructField("weight", T.DoubleType()),
    ])
    return by_group(stats, keys).mapInPandas(solve, schema)
