"""The moment kernel: per-group sums of v v^T with v = (label, features...).

Every linear trainer depends on the data only through, per group, the Gram matrix
``sum x x^T``, the vector ``sum label * x``, ``sum label^2`` and the row count.
The kernel computes them in one pass:

* each task multiplies its rows' matrices with NumPy (one matrix product per
  group per Arrow batch, no per-row Python), keeping one running sum per group
  of the task;
* each task emits its partial sums as a long table ``(keys..., i, j, value)``
  with ``i <= j`` and index -1 standing for the label, plus a count row at
  ``i = j = -2``;
* a ``groupBy(keys, i, j).sum`` combines the partial sums.

No raw row is shuffled or collected, so a group may hold any share of the data
(a hot key costs nothing extra), and the shuffle carries at most
``tasks x groups x (p + 1)(p + 2) / 2`` numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardfit.session import reuse, ship_package

COUNT_INDEX = -2
LABEL_INDEX = -1


# Bytes of rows that a task works on at once; wide rows come in far larger batches.
PART_BYTES = 8_000_000


def in_parts(batches):
    """The rows of Arrow batches as tables of at most about ``PART_BYTES``, without empty ones."""
    for batch in batches:
        rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, PART_BYTES))
        for start in range(0, batch.num_rows, rows):
            yield pa.Table.from_batches([batch.slice(start, rows)])


def _group_indices(table: pa.Table, keys: list[str]) -> dict:
    frame = table.select(keys).to_pandas()
    if frame.empty:
        return {}
    grouped = frame.groupby(keys, dropna=False, sort=False).indices
    return {(k if isinstance(k, tuple) else (k,)): v for k, v in grouped.items()}


def _matrix(lists: pa.Array, idx: np.ndarray) -> np.ndarray:
    """Rows ``idx`` of a list<double> column as an n x p matrix (equal widths required)."""
    sub = lists.take(pa.array(idx))
    offsets = np.asarray(sub.offsets)
    widths = np.diff(offsets)
    if len(widths) and not np.all(widths == widths[0]):
        raise ValueError("rows of one group have different feature widths")
    values = np.asarray(sub.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    p = int(widths[0]) if len(widths) else 0
    return values.reshape(len(idx), p)


def _key_fields(df: DataFrame, keys: list[str]) -> list[T.StructField]:
    return [T.StructField(k, df.schema[k].dataType, True) for k in keys]


def moment_partials(
    df: DataFrame, keys: list[str], features: str = "features", label: str | None = "label", weight: str | None = None,
    sorted_by_key: bool = False,
) -> DataFrame:
    """Per-task partial sums of w v v^T per group (see module docstring); w = 1 without ``weight``.

    A weight of -1 retracts a row's earlier contribution, which incremental
    (streaming) statistics use when a correction replaces a version. With
    ``sorted_by_key`` (rows of a task sorted by the keys) a group is emitted as
    soon as the next group starts, so a task holding many small groups keeps only
    one open group in memory.
    """
    ship_package(df.sparkSession)
    out_schema = T.StructType(
        _key_fields(df, keys)
        + [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("value", T.DoubleType())]
    )
    key_types = [df.schema[k].dataType for k in keys]
    cols = keys + [features] + ([label] if label else []) + ([weight] if weight else [])
    with_label = label is not None

    def emit(key, gram, n):
        d = gram.shape[0]
        iu, ju = np.triu_indices(d)
        shift = 1 if with_label else 0
        ii = np.concatenate([iu - shift, [COUNT_INDEX]]).astype(np.int32)
        jj = np.concatenate([ju - shift, [COUNT_INDEX]]).astype(np.int32)
        vv = np.concatenate([gram[iu, ju], [float(n)]])
        arrays = [pa.array([key[c]] * len(vv), type=_arrow_type(key_types[c])) for c in range(len(keys))]
        return pa.RecordBatch.from_arrays(arrays + [pa.array(ii), pa.array(jj), pa.array(vv)], names=keys + ["i", "j", "value"])

    def kernel(batches):
        acc: dict = {}
        for table in in_parts(batches):
            if sorted_by_key and acc:
                last = tuple(table.column(k)[0].as_py() for k in keys)
                for key in [k for k in acc if k != last]:
                    gram, n = acc.pop(key)
                    yield emit(key, gram, n)
            lists = table.column(features).combine_chunks()
            labels = table.column(label).to_numpy(zero_copy_only=False) if with_label else None
            weights = table.column(weight).to_numpy(zero_copy_only=False).astype(np.float64) if weight else None
            for key, idx in _group_indices(table, keys).items():
                x = _matrix(lists, idx)
                a = np.column_stack([labels[idx], x]) if with_label else x
                if weights is None:
                    gram = a.T @ a
                    count = float(len(idx))
                else:
                    w = weights[idx]
                    gram = (a * w[:, None]).T @ a
                    count = float(w.sum())
                if key in acc:
                    acc[key][0] += gram
                    acc[key][1] += count
                else:
                    acc[key] = [gram, count]
        for key, (gram, n) in acc.items():
            yield emit(key, gram, n)

    return df.select(*cols).mapInArrow(kernel, out_schema)


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    if isinstance(t, T.BooleanType):
        return pa.bool_()
    raise TypeError(f"unsupported group key type {t}")


def moments(
    df: DataFrame, keys: list[str], features: str = "features", label: str | None = "label", weight: str | None = None
) -> DataFrame:
    """Per-group sums of v_i * v_j for i <= j (label at index -1) and the count at (-2, -2)."""
    return (
        moment_partials(df, keys, features, label, weight)
        .groupBy(*keys, "i", "j")
        .agg(F.sum("value").alias("value"))
    )


# Groups with more rows than this are summed inside each task before the shuffle
# (a hot key then costs no more than any other); smaller groups are shuffled as
# rows so that each is summed once.
HEAVY_GROUP_ROWS = 4096


def keyed_moments(
    df: DataFrame, keys: list[str], features: str = "features", label: str | None = "label",
    heavy_rows: int = HEAVY_GROUP_ROWS,
) -> DataFrame:
    """:func:`moments` for many groups of very different sizes, such as business keys.

    With a long tail of small groups, per-task partial sums would emit about
    p^2 / 2 numbers per group per task, more than the rows themselves. Groups are
    therefore split by size (one cheap count per group): heavy groups keep the
    per-task partial sums, light groups (at most ``heavy_rows`` rows each) are
    hash-partitioned by key, sorted, and summed once each. The result is the same
    as :func:`moments`.
    """
    spark = df.sparkSession
    df = reuse(df.select(*keys, features, *([label] if label else [])))
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    heavy = sizes.where(F.col("_n") > heavy_rows).select(*keys).withColumn("_heavy", F.lit(True))
    n_heavy = heavy.count()
    if n_heavy == 0:
        light = df
        parts = []
    else:
        from shardfit.sources.tables import BROADCAST_ROW_LIMIT

        marker = F.broadcast(heavy) if n_heavy <= BROADCAST_ROW_LIMIT else heavy
        flagged = df.join(marker, keys, "left")
        parts = [moment_partials(flagged.where(F.col("_heavy")), keys, features, label)]
        light = flagged.where(F.col("_heavy").isNull()).drop("_heavy")
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    clustered = light.repartition(n_parts, *keys).sortWithinPartitions(*keys)
    parts.append(moment_partials(clustered, keys, features, label, sorted_by_key=True))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.groupBy(*keys, "i", "j").agg(F.sum("value").alias("value"))


@dataclass
class Block:
    """Sufficient statistics of one group for least squares."""

    n: int
    gram: np.ndarray  # sum x x^T, p x p
    xtb: np.ndarray  # sum label * x, p
    btb: float  # sum label^2

    @property
    def p(self) -> int:
        return self.gram.shape[0]


def collect_blocks(stats: DataFrame, keys: list[str]) -> dict[tuple, Block]:
    """Bring the (small) statistics table to the driver as one Block per group.

    The table holds groups x (p + 1)(p + 2) / 2 cells whatever the data size. They
    travel as one packed row per group.
    """
    packed = stats.groupBy(*keys).agg(*[F.collect_list(c).alias(f"{c}_values") for c in ("i", "j", "value")]).toArrow()
    blocks: dict[tuple, Block] = {}
    for row, values in enumerate(packed.select(keys).to_pylist()):
        cells = {c: packed[f"{c}_values"][row].values.to_numpy() for c in ("i", "j", "value")}
        blocks |= frame_to_blocks(pd.DataFrame(cells).assign(**{k: [values[k]] * len(cells["i"]) for k in keys}), keys)
    return blocks


def frame_to_blocks(pdf: pd.DataFrame, keys: list[str]) -> dict[tuple, Block]:
    blocks: dict[tuple, Block] = {}
    if pdf.empty:
        return blocks
    for key, g in pdf.groupby(keys, dropna=False, sort=True):
        key = key if isinstance(key, tuple) else (key,)
        i = g["i"].to_numpy()
        j = g["j"].to_numpy()
        v = g["value"].to_numpy(dtype=np.float64)
        n = int(round(v[(i == COUNT_INDEX)][0])) if np.any(i == COUNT_INDEX) else 0
        feat = (i >= 0) & (j >= 0)
        p = int(max(j[feat].max(), i[feat].max()) + 1) if np.any(feat) else 0
        gram = np.zeros((p, p))
        gram[i[feat], j[feat]] = v[feat]
        gram[j[feat], i[feat]] = v[feat]
        lab = (i == LABEL_INDEX) & (j >= 0)
        xtb = np.zeros(p)
        xtb[j[lab]] = v[lab]
        bb = (i == LABEL_INDEX) & (j == LABEL_INDEX)
        btb = float(v[bb][0]) if np.any(bb) else 0.0
        blocks[key] = Block(n=n, gram=gram, xtb=xtb, btb=btb)
    return blocks


def by_group(stats: DataFrame, keys: list[str]) -> DataFrame:
    """A statistics table with all rows of a group next to each other in one task, as :func:`stream_blocks` needs them."""
    parts = max(1, int(stats.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return stats.repartition(parts, *keys).sortWithinPartitions(*keys)


def stream_blocks(frames, keys: list[str]):
    """(key, Block) of every group in the frames of a task, of which only one batch is held at a time."""
    rest = None
    for frame in frames:
        if frame.empty:
            continue
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = frame[keys].iloc[-1]
        unfinished = (frame[keys].eq(last) | (frame[keys].isna() & last.isna())).all(axis=1)
        yield from frame_to_blocks(frame[~unfinished], keys).items()
        rest = frame[unfinished]
    if rest is not None:
        yield from frame_to_blocks(rest, keys).items()


def gram_table(stats: DataFrame, keys: list[str], eta: float) -> DataFrame:
    """Long Gram table (keys..., i, j, value) in both orders, plus ``eta`` on the diagonal."""
    feat = stats.where((F.col("i") >= 0) & (F.col("j") >= 0))
    pair = F.struct(F.col("i").alias("a"), F.col("j").alias("b"))
    swapped = F.struct(F.col("j").alias("a"), F.col("i").alias("b"))
    cells = F.when(F.col("i") == F.col("j"), F.array(pair)).otherwise(F.array(pair, swapped))
    value = F.col("value") + F.when(F.col("i") == F.col("j"), F.lit(eta)).otherwise(F.lit(0.0))
    return feat.select(*keys, F.explode(cells).alias("c"), value.alias("value")).select(
        *keys, F.col("c.a").alias("i"), F.col("c.b").alias("j"), "value"
    )


def label_moment_table(stats: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., feature, sum_bx, sum_bb, n_rows) from a statistics table, in one pass over it."""
    group = Window.partitionBy(*keys)
    bb = F.max(F.when((F.col("i") == LABEL_INDEX) & (F.col("j") == LABEL_INDEX), F.col("value"))).over(group)
    n = F.max(F.when(F.col("i") == COUNT_INDEX, F.col("value"))).over(group)
    return (
        stats.where(F.col("i").isin(LABEL_INDEX, COUNT_INDEX))
        .select(*keys, "i", "j", "value", bb.alias("sum_bb"), n.alias("n"))
        .where((F.col("i") == LABEL_INDEX) & (F.col("j") >= 0))
        .select(
            *keys,
            F.col("j").alias("feature"),
            F.col("value").alias("sum_bx"),
            "sum_bb",
            F.col("n").cast("long").alias("n_rows"),
        )
    )
