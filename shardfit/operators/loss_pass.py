"""One data pass of a loss's statistics for many models at once.

A pass evaluates a list of *requests*. Each request names a dataset, a loss, a shard
count m and one model per shard (shard = row key modulo m, non-negative), and
asks for, per shard, with t = y_shard . x and the loss's derivatives in t:

    gradient  sum slope(b, t) x
    hessian   sum curvature(b, t) x x^T  (optional)
    value     sum value(b, t)
    n         row count

and optionally the same gradient, value and count for one extra *hub* model, or for a table
of them, over all rows of the dataset (for convergence traces and for steps to come). The kernel runs in
``mapInArrow``: NumPy matrix products per Arrow batch and a running sum per
(request, shard) inside the task, then one long row per statistic. The partial
sums are combined either on the driver, when their number is known to be small
(tasks x statistics), or by a ``groupBy().sum()`` otherwise. Raw rows never leave
their task, so shard sizes and skew do not matter. Trainers that pass over the
same rows again and again keep them as :class:`PackedRows`, whole arrays in a record each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.functions.losses import LOGISTIC, Loss
from shardfit.session import ship_package

# Largest number of partial-sum rows combined on the driver; above it the
# combination runs as a Spark aggregation.
DRIVER_COMBINE_LIMIT = 2_000_000
# Rows that are multiplied together, so that what a product leaves behind stays small.
ROWS_AT_ONCE = 16_384
HUB = -1
# Columns of a partial sum.
PARTIALS = "task int, shard int, k int, value double"


@dataclass
class Request:
    dataset: str
    m: int
    models: np.ndarray | None  # m x p, one model per shard, or None for a hub-only request
    hessian: bool = True
    hub: np.ndarray | None = None  # p, or k x p for k models
    loss: Loss = LOGISTIC


@dataclass
class ShardStats:
    grad: np.ndarray  # m x p
    hess: np.ndarray | None  # m x p x p
    value: np.ndarray  # m
    n: np.ndarray  # m


@dataclass
class HubStats:
    grad: np.ndarray  # as the hub: p or k x p
    value: float | np.ndarray  # k values for k models
    n: int


def _layout(p: int, hessian: bool) -> tuple[int, int, int]:
    h = p * (p + 1) // 2 if hessian else 0
    return p, h, p + h + 2


def row_sums(x: np.ndarray, b: np.ndarray, model: np.ndarray, loss: Loss, hessian: bool) -> np.ndarray:
    """Gradient, upper triangle of the Hessian (if asked for), value and count of some rows at one model."""
    if len(b) > ROWS_AT_ONCE:
        cuts = range(0, len(b), ROWS_AT_ONCE)
        return sum(row_sums(x[i : i + ROWS_AT_ONCE], b[i : i + ROWS_AT_ONCE], model, loss, hessian) for i in cuts)
    t = x @ model
    parts = [x.T @ loss.slope(b, t)]
    if hessian:
        parts.append(((x * loss.curvature(b, t)[:, None]).T @ x)[np.triu_indices(x.shape[1])])
    return np.concatenate([*parts, [loss.value(b, t).sum(), float(len(b))]])


def hub_sums(x: np.ndarray, b: np.ndarray, hub: np.ndarray, loss: Loss) -> np.ndarray:
    """Gradients, values and count of some rows at one model or at every row of a table of models."""
    if hub.ndim == 1:
        return row_sums(x, b, hub, loss, False)
    t, labels = x @ hub.T, b[:, None]
    return np.concatenate([(loss.slope(labels, t).T @ x).ravel(), loss.value(labels, t).sum(axis=0), [float(len(b))]])


def full_matrix(upper: np.ndarray, p: int) -> np.ndarray:
    """A symmetric matrix from its upper triangle."""
    h = np.zeros((p, p))
    h[np.triu_indices(p)] = upper
    return h + np.triu(h, 1).T


def _by_dataset(batches, key_col: str):
    """Each batch's dataset, keys, labels and features, one dataset after the other."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if table.num_rows == 0:
            continue
        datasets = table.column("dataset").to_numpy(zero_copy_only=False)
        keys = table.column(key_col).to_numpy()
        labels = table.column("label").to_numpy()
        lists = table.column("features").combine_chunks()
        for dataset, idx in pd.Series(np.arange(len(datasets))).groupby(datasets).indices.items():
            x = np.asarray(lists.take(pa.array(idx)).flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            yield dataset, keys[idx], labels[idx], x


def _unpacked(batches):
    """What :func:`_by_dataset` gave when the rows were packed."""
    for batch in batches:
        for i in range(batch.num_rows):
            keys, labels, x = (np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in (("keys", np.int64), ("labels", np.float64), ("features", np.float64)))
            yield batch.column("dataset")[i].as_py(), keys, labels, x


class PackedRows:
    """Rows (dataset, key, features, label) for many passes, those of each dataset and batch as whole arrays in one record.

    A pass then reads a few large values instead of converting every row again. Datasets are
    packed when a request first names them; the packed rows stay in memory, or on disk where memory is short.
    """

    def __init__(self, rows: DataFrame, key_col: str):
        self.rows, self.key_col = rows, key_col
        self.datasets: set[str] = set()
        self.packed: DataFrame | None = None
        self.partitions = 0

    def run(self, requests: list[Request]) -> list[tuple[ShardStats | None, HubStats | None]]:
        """The answers of :func:`run_pass`."""
        asked = {r.dataset for r in requests}
        if not asked <= self.datasets:
            self.close()
            self.datasets |= asked
            self.packed = self._pack().persist(StorageLevel.MEMORY_AND_DISK)
            self.partitions = self.packed.rdd.getNumPartitions()
        return _combined(self.packed.mapInArrow(pass_kernel(requests, _unpacked), PARTIALS), self.partitions, requests)

    def _pack(self) -> DataFrame:
        key_col = self.key_col

        def pack(batches):
            for dataset, keys, labels, x in _by_dataset(batches, key_col):
                values = [pa.array([v.tobytes()], pa.binary()) for v in (keys.astype(np.int64), labels.astype(np.float64), x)]
                yield pa.RecordBatch.from_arrays([pa.array([dataset]), *values], ["dataset", "keys", "labels", "features"])

        ship_package(self.rows.sparkSession)
        rows = self.rows.where(F.col("dataset").isin(*self.datasets)).select("dataset", key_col, "features", "label")
        return rows.mapInArrow(pack, "dataset string, keys binary, labels binary, features binary")

    def close(self) -> None:
        if self.packed is not None:
            self.packed.unpersist()


def pass_kernel(requests: list[Request], read):
    """Partial sums of all requests over the datasets' arrays that ``read`` finds in the batches."""
    specs: dict = {}
    for t_id, r in enumerate(requests):
        specs.setdefault(r.dataset, []).append((t_id, r.m, r.models, r.hessian, r.hub, r.loss))

    def kernel(batches):
        acc: dict = {}
        for dataset, keys, b, x in read(batches):
            for t_id, m, models, hessian, hub, loss in specs.get(dataset, ()):
                x = x.reshape(len(b), models.shape[1] if models is not None else hub.shape[-1])
                if models is not None:
                    shard = np.mod(keys, m)
                    present = np.flatnonzero(np.bincount(shard, minlength=m))
                    for s in present:
                        sel = shard == s if len(present) > 1 else slice(None)
                        vec = row_sums(x[sel], b[sel], models[s], loss, hessian)
                        k = (t_id, int(s))
                        acc[k] = acc[k] + vec if k in acc else vec
                if hub is not None:
                    vec = hub_sums(x, b, hub, loss)
                    k = (t_id, HUB)
                    acc[k] = acc[k] + vec if k in acc else vec
        for (t_id, s), vec in acc.items():
            n = len(vec)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, t_id, dtype=np.int32)),
                    pa.array(np.full(n, s, dtype=np.int32)),
                    pa.array(np.arange(n, dtype=np.int32)),
                    pa.array(vec),
                ],
                names=["task", "shard", "k", "value"],
            )

    return kernel


def run_pass(rows: DataFrame, requests: list[Request], key_col: str = "obs_id") -> list[tuple[ShardStats | None, HubStats | None]]:
    """Evaluate all requests in one scan of ``rows`` (dataset, key, features, label)."""
    ship_package(rows.sparkSession)
    kernel = pass_kernel(requests, lambda batches: _by_dataset(batches, key_col))
    partials = rows.select("dataset", key_col, "features", "label").mapInArrow(kernel, PARTIALS)
    return _combined(partials, rows.rdd.getNumPartitions(), requests)


def _combined(partials: DataFrame, partitions: int, requests: list[Request]) -> list[tuple[ShardStats | None, HubStats | None]]:
    """The statistics of every request from the partial sums of all tasks."""
    width = 0
    for r in requests:
        p = r.models.shape[1] if r.models is not None else r.hub.shape[-1]
        width += (r.m if r.models is not None else 0) * _layout(p, r.hessian)[2] + (r.hub.size // p * (p + 1) + 1 if r.hub is not None else 0)
    if partitions * max(width, 1) <= DRIVER_COMBINE_LIMIT:
        table = partials.toArrow()
        pdf = table.to_pandas()
        combined = pdf.groupby(["task", "shard", "k"], sort=True)["value"].sum().reset_index()
    else:
        combined = partials.groupBy("task", "shard", "k").agg(F.sum("value").alias("value")).toPandas()
    return _unpack(combined, requests)


def _unpack(df: pd.DataFrame, requests: list[Request]):
    out = []
    groups = {key: g for key, g in df.groupby(["task", "shard"], sort=True)} if len(df) else {}
    for t_id, r in enumerate(requests):
        p = r.models.shape[1] if r.models is not None else r.hub.shape[-1]
        shard_stats = None
        if r.models is not None:
            gp, gh, width = _layout(p, r.hessian)
            grad = np.zeros((r.m, p))
            hess = np.zeros((r.m, p, p)) if r.hessian else None
            value = np.zeros(r.m)
            n = np.zeros(r.m)
            for s in range(r.m):
                g = groups.get((t_id, s))
                if g is None:
                    continue
                vec = np.zeros(width)
                vec[g["k"].to_numpy()] = g["value"].to_numpy()
                grad[s] = vec[:p]
                if r.hessian:
                    hess[s] = full_matrix(vec[p : p + gh], p)
                value[s] = vec[p + gh]
                n[s] = vec[p + gh + 1]
            shard_stats = ShardStats(grad, hess, value, n)
        hub_stats = None
        if r.hub is not None:
            g = groups.get((t_id, HUB))
            size = r.hub.size
            vec = np.zeros(size + size // p + 1)
            if g is not None:
                vec[g["k"].to_numpy()] = g["value"].to_numpy()
            value = float(vec[size]) if r.hub.ndim == 1 else vec[size:-1]
            hub_stats = HubStats(vec[:size].reshape(r.hub.shape), value, int(round(vec[-1])))
        out.append((shard_stats, hub_stats))
    return out
