"""Pieces shared by the jobs: settings tables, per-shard statistics and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardfit.functions.columns import normalize_key, shard_of
from shardfit.operators.moments import collect_blocks, moments
from shardfit.sources import observations as obs_src
from shardfit.sources.tables import BROADCAST_ROW_LIMIT, read_table, small

ETA = 0.1
SHARDS = 8


def collect_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> list:
    """Rows of a settings table, refusing tables that are not small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"settings table has more than {limit} rows")
    return rows


def load_configs(spark: SparkSession, folder: str, methods: list[str]) -> list[dict]:
    cfg = read_table(spark, folder, "train_configs").where(F.col("method").isin(*methods))
    return [r.asDict() for r in collect_small(cfg.orderBy("config_id"))]


def dataset_widths(spark: SparkSession, folder: str) -> dict[str, int]:
    specs = read_table(spark, folder, "dataset_specs", ["dataset", "n_features"])
    return {r["dataset"]: int(r["n_features"]) for r in collect_small(specs)}


def effective_step(config: dict, n_rows: int) -> float:
    """The step of a config: ``step``, or ``step / n`` when the unit is per row."""
    if config.get("step_unit") == "per_row":
        return float(config["step"]) / float(n_rows)
    return float(config["step"])


# Largest common shard count used to serve several layouts of one dataset from one pass.
MAX_COMMON_SHARDS = 1024


def _common_counts(layouts: list[tuple[str, int]]) -> dict[str, int]:
    """Per dataset, the least common multiple of its shard counts (when small enough)."""
    from math import lcm

    out: dict[str, int] = {}
    for ds, m in layouts:
        out[ds] = lcm(out.get(ds, 1), int(m))
    return {ds: L for ds, L in out.items() if L <= MAX_COMMON_SHARDS}


def shard_statistics(rows: DataFrame, layouts: list[tuple[str, int]]) -> dict:
    """Moment blocks keyed by (dataset, m, shard) for each (dataset, m) layout.

    A dataset trained with several shard counts is aggregated once, by the key
    modulo the least common multiple L of its counts; the blocks of any count m
    dividing L are sums of those finer blocks ((key mod L) mod m = key mod m).
    Datasets whose L would be too large are joined to their layouts instead (one
    row copy per layout, still one pass).
    """
    spark = rows.sparkSession
    if not layouts:
        return {}
    layouts = sorted(set((ds, int(m)) for ds, m in layouts))
    common = _common_counts(layouts)
    fine = [(ds, common[ds]) for ds in sorted(common)]
    rest = [(ds, m) for ds, m in layouts if ds not in common]
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("m", T.IntegerType())])
    lay = small(spark.createDataFrame(fine + rest, schema))
    keyed = rows.join(lay, "dataset").withColumn("shard", shard_of("obs_id", F.col("m")))
    blocks = collect_blocks(moments(keyed, ["dataset", "m", "shard"]), ["dataset", "m", "shard"])
    out = {k: b for k, b in blocks.items() if k[0] not in common}
    for ds, m in layouts:
        if ds not in common:
            continue
        L = common[ds]
        for (d, mm, r), b in blocks.items():
            if d != ds or mm != L:
                continue
            key = (ds, m, r % m)
            out[key] = b if key not in out else _add(out[key], b)
    return out


def _add(a, b):
    from shardfit.operators.moments import Block

    return Block(n=a.n + b.n, gram=a.gram + b.gram, xtb=a.xtb + b.xtb, btb=a.btb + b.btb)


def blocks_of(stats: dict, dataset: str, m: int) -> dict:
    """The shard blocks of one (dataset, m) layout keyed by shard id."""
    return {k[2]: b for k, b in stats.items() if k[0] == dataset and k[1] == m}


def keyed_rows(spark: SparkSession, folder: str, tasks: list[str]) -> DataFrame:
    """Current valid rows of some task kinds with a normalised, non-null source key."""
    rows = obs_src.current_valid(spark, folder, ["obs_id", "dataset", "source_key", "features", "label"], tasks)
    return rows.withColumn("source_key", normalize_key("source_key")).where(F.col("source_key").isNotNull())
