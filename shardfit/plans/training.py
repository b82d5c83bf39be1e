"""Training jobs driven by the settings table (``train_configs``).

Least-squares methods (consensus ridge and the linear descents) need one
aggregation for all their configurations: per-shard statistics for every
(dataset, shard count) layout in use. Logistic methods need a pass per step; all
logistic configurations advance together, so a round of steps costs one scan of
the pinned training rows however many configurations run.
"""

from __future__ import annotations

import logging
import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.models.consensus_ridge import (
    Diverged,
    RidgeShards,
    UnstableStep,
    consensus_error,
    fit_consensus_ridge as consensus_ridge_fit,
    ridge_trace_metrics,
)
from shardfit.models.descent import decay_descent, linear_descent
from shardfit.models.logistic import (
    LogisticRun,
    consensus_logistic,
    logistic_ascent,
    run_lockstep,
    shard_newton,
)
from shardfit.operators.moments import Block
from shardfit.plans.common import (
    ETA,
    SHARDS,
    blocks_of,
    dataset_widths,
    effective_step,
    load_configs,
    shard_statistics,
)
from shardfit.session import pin, release
from shardfit.sources import observations as obs_src

log = logging.getLogger("shardfit.training")

LINEAR = ["consensus_ridge", "linear_gd", "linear_sharded_gd", "linear_decay_gd"]
LOGISTIC = ["consensus_logistic", "logistic_gd"]
ALL_METHODS = LINEAR + LOGISTIC

MODEL_SCHEMA = "config_id int, shard int, feature int, weight double"
THETA_SCHEMA = "config_id int, feature int, weight double"
TRACE_SCHEMA = "config_id int, iteration int, gradient_norm double, error double, consensus_error double"


def training_rows(spark: SparkSession, folder: str, datasets: list[str]) -> DataFrame:
    """Current valid rows of the given datasets: (obs_id, dataset, features, label)."""
    rows = obs_src.current_valid(spark, folder)
    return rows.where(F.col("dataset").isin(*datasets)).select("obs_id", "dataset", "features", "label")


def layout_of(cfg: dict) -> tuple[str, int]:
    """The dataset of a config and the number of shards it is cut into."""
    if cfg["method"] in ("consensus_ridge", "linear_sharded_gd", "consensus_logistic"):
        return cfg["dataset"], int(cfg["shards"])
    return cfg["dataset"], 1


class LinearRuns:
    """Statistics for all least-squares configs, aggregated in one pass."""

    def __init__(self, spark: SparkSession, folder: str, configs: list[dict]):
        self.configs = [c for c in configs if c["method"] in LINEAR]
        datasets = sorted({c["dataset"] for c in self.configs})
        self.stats = {}
        if self.configs:
            rows = training_rows(spark, folder, datasets)
            self.stats = shard_statistics(rows, [layout_of(c) for c in self.configs])

    def shards(self, cfg: dict) -> RidgeShards | None:
        ds, m = layout_of(cfg)
        blocks = blocks_of(self.stats, ds, m)
        return RidgeShards.from_blocks(blocks) if blocks else None


def _total(sh: RidgeShards) -> Block:
    return sh.total()


def run_linear(cfg: dict, sh: RidgeShards, trace: bool):
    """Train one least-squares config. Returns (weights m x p or 1 x p, shard ids, trace rows, iterations)."""
    method = cfg["method"]
    eta = float(cfg["eta"]) if cfg.get("eta") is not None else 0.0
    total = _total(sh)
    if method == "consensus_ridge":
        res = consensus_ridge_fit(sh, eta, float(cfg["step"]), int(cfg["steps"]), keep_history=trace)
        rows = []
        if trace:
            tot = total
            for rec in res.history:
                g, e = ridge_trace_metrics(tot, rec.y[0])
                rows.append((rec.iteration, g, e, consensus_error(rec.y)))
        return res.y, sh.shards, rows, res.iterations
    step = effective_step(cfg, total.n)
    if method == "linear_gd":
        res = linear_descent(total, eta, step, int(cfg["steps"]), trace=trace)
    elif method == "linear_sharded_gd":
        res = linear_descent(total, sh.m * eta, step, int(cfg["steps"]), trace=trace)
    else:
        res = decay_descent(total, float(cfg["step"]), int(cfg["steps"]), float(cfg["tol"]), trace=trace)
    return res.theta[None, :], [0], [(t, g, e, None) for t, g, e in res.trace], res.iterations


def logistic_trainers(configs: list[dict], widths: dict, trace: bool, tol: float = 0.0) -> dict:
    trainers = {}
    for c in configs:
        p = widths[c["dataset"]]
        if c["method"] == "consensus_logistic":
            trainers[c["config_id"]] = consensus_logistic(
                c["dataset"], int(c["shards"]), p, float(c["eta"]), float(c["step"]), int(c["steps"]),
                float(c["alpha"]), int(c["inner_steps"]), trace=trace, tol=tol,
            )
        elif c["method"] == "logistic_gd":
            trainers[c["config_id"]] = logistic_ascent(
                c["dataset"], p, float(c["eta"]), float(c["step"]), int(c["steps"]),
                int(c["penalty_sign"]) if c.get("penalty_sign") is not None else -1,
                c.get("step_unit") == "per_row", trace=trace,
            )
    return trainers


def run_logistic(spark: SparkSession, folder: str, configs: list[dict], trace: bool, tol: float = 0.0) -> dict:
    configs = [c for c in configs if c["method"] in LOGISTIC]
    if not configs:
        return {}
    widths = dataset_widths(spark, folder)
    rows = pin(training_rows(spark, folder, sorted({c["dataset"] for c in configs})))
    try:
        return run_lockstep(rows, logistic_trainers(configs, widths, trace, tol))
    finally:
        release(rows)


def _model_rows(config_id: int, shards: list, y: np.ndarray) -> list[tuple]:
    return [(int(config_id), int(s), f, float(y[i, f])) for i, s in enumerate(shards) for f in range(y.shape[1])]


def _theta_rows(config_id: int, theta: np.ndarray) -> list[tuple]:
    return [(int(config_id), f, float(v)) for f, v in enumerate(theta)]


def _written(df: DataFrame, output: str | None) -> DataFrame:
    if output:
        df.write.mode("errorifexists").parquet(output)
    return df


def fit_consensus_ridge(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Consensus ridge per 'consensus_ridge' config; unstable steps (>= 2/kappa) give no rows.

    A rejected or diverged config is logged with its reason (the message names
    2/kappa); with ``output`` the model table is also written there as parquet.
    """
    runs = LinearRuns(spark, folder, load_configs(spark, folder, ["consensus_ridge"]))
    out = []
    for c in runs.configs:
        sh = runs.shards(c)
        if sh is None:
            continue
        try:
            y, shards, _, _ = run_linear(c, sh, False)
        except (UnstableStep, Diverged) as err:
            log.warning("config %s rejected: %s", c["config_id"], err)
            continue
        out += _model_rows(c["config_id"], shards, y)
    return _written(spark.createDataFrame(out, MODEL_SCHEMA), output)


def _descent(spark: SparkSession, folder: str, method: str) -> DataFrame:
    runs = LinearRuns(spark, folder, load_configs(spark, folder, [method]))
    out = []
    for c in runs.configs:
        sh = runs.shards(c)
        if sh is None:
            continue
        try:
            theta, _, _, iterations = run_linear(c, sh, False)
        except Diverged as err:
            log.warning("config %s diverged: %s", c["config_id"], err)
            continue
        total = sh.total()
        t = theta[0]
        sse = max(total.btb - 2.0 * t @ total.xtb + t @ total.gram @ t, 0.0)
        log.info("config %s: %d steps, squared error %.10g", c["config_id"], iterations, sse)
        out += [(*r, iterations) for r in _theta_rows(c["config_id"], theta[0])]
    return out


def fit_linear_gd(spark: SparkSession, folder: str) -> DataFrame:
    """Full-batch descent on penalised squared error per 'linear_gd' config."""
    return spark.createDataFrame([r[:3] for r in _descent(spark, folder, "linear_gd")], THETA_SCHEMA)


def fit_linear_sharded_gd(spark: SparkSession, folder: str) -> DataFrame:
    """Descent where each non-empty shard adds its own penalised gradient at the same model."""
    return spark.createDataFrame([r[:3] for r in _descent(spark, folder, "linear_sharded_gd")], THETA_SCHEMA)


def fit_linear_decay_gd(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-gradient descent with step / sqrt(t) and a relative-change stop, per config."""
    return spark.createDataFrame(
        _descent(spark, folder, "linear_decay_gd"), "config_id int, feature int, weight double, iterations int"
    )


def fit_consensus_logistic(spark: SparkSession, folder: str, output: str | None = None, tol: float = 0.0) -> DataFrame:
    """Consensus logistic per 'consensus_logistic' config; diverged configs give no rows (logged).

    With ``tol`` above zero, training ends once it changes weights by no more than that share.
    """
    configs = load_configs(spark, folder, ["consensus_logistic"])
    out = []
    for cid, res in run_logistic(spark, folder, configs, False, tol).items():
        if isinstance(res, LogisticRun):
            out += _model_rows(cid, res.shards, res.y)
        else:
            log.warning("config %s failed: %s", cid, res)
    return _written(spark.createDataFrame(out, MODEL_SCHEMA), output)


def fit_logistic_gd(spark: SparkSession, folder: str) -> DataFrame:
    """Full-batch gradient ascent on the penalised log-likelihood per 'logistic_gd' config."""
    configs = load_configs(spark, folder, ["logistic_gd"])
    out = []
    for cid, res in run_logistic(spark, folder, configs, False).items():
        if isinstance(res, LogisticRun):
            out += _theta_rows(cid, res.y[0])
    return spark.createDataFrame(out, THETA_SCHEMA)


def fit_shard_logistic(
    spark: SparkSession, folder: str, eta: float = ETA, m: int = SHARDS, alpha: float = 0.9, inner_steps: int = 25
) -> DataFrame:
    """Independent penalised logistic fit per (binary dataset, shard) by damped Newton steps."""
    specs = [r for r in dataset_widths_with_task(spark, folder) if r[1] == "binary"]
    if not specs:
        return spark.createDataFrame([], "dataset string, shard int, feature int, weight double")
    rows = pin(training_rows(spark, folder, [ds for ds, _, _ in specs]))
    try:
        results = run_lockstep(rows, {ds: shard_newton(ds, m, p, eta, alpha, inner_steps) for ds, _, p in specs})
    finally:
        release(rows)
    out = []
    for ds, res in sorted(results.items()):
        if isinstance(res, LogisticRun):
            out += [(ds, int(s), f, float(res.y[i, f])) for i, s in enumerate(res.shards) for f in range(res.y.shape[1])]
    return spark.createDataFrame(out, "dataset string, shard int, feature int, weight double")


def dataset_widths_with_task(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    from shardfit.plans.common import collect_small
    from shardfit.sources.tables import dataset_specs

    return [(r["dataset"], r["task"], int(r["n_features"])) for r in collect_small(dataset_specs(spark, folder))]


def _traces(spark: SparkSession, folder: str, methods: list[str]) -> tuple[list[dict], dict]:
    """Trace rows per config id, or the exception that stopped the config."""
    configs = load_configs(spark, folder, methods)
    out: dict = {}
    timing: dict = {}
    start = time.time()
    runs = LinearRuns(spark, folder, configs)
    shared = time.time() - start
    for c in runs.configs:
        t0 = time.time()
        sh = runs.shards(c)
        if sh is None:
            out[c["config_id"]] = []
            continue
        try:
            _, _, rows, _ = run_linear(c, sh, True)
            out[c["config_id"]] = rows
        except (UnstableStep, Diverged) as err:
            out[c["config_id"]] = err
        timing[c["config_id"]] = (shared + time.time() - t0, 1)
    for cid, res in run_logistic(spark, folder, configs, True).items():
        out[cid] = res.trace if isinstance(res, LogisticRun) else res
        if isinstance(res, LogisticRun):
            timing[cid] = (res.seconds, res.passes)
    return configs, {"traces": out, "timing": timing}


def consensus_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per consensus config: hub gradient norm, hub error and disagreement after every iteration."""
    _, res = _traces(spark, folder, ["consensus_ridge", "consensus_logistic"])
    out = []
    for cid, rows in sorted(res["traces"].items()):
        if isinstance(rows, list):
            out += [(int(cid), int(t), g, e, ce) for t, g, e, ce in rows]
    return spark.createDataFrame(out, TRACE_SCHEMA)


def descent_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per descent config: gradient norm and error of the model after every step."""
    _, res = _traces(spark, folder, ["linear_gd", "linear_sharded_gd", "logistic_gd"])
    out = []
    for cid, rows in sorted(res["traces"].items()):
        if isinstance(rows, list):
            out += [(int(cid), int(t), g, e) for t, g, e, _ in rows]
    return spark.createDataFrame(out, "config_id int, iteration int, gradient_norm double, error double")


COMPARE_SCHEMA = (
    "config_id int, method string, dataset string, n_features int, eta double, step double, shards int, "
    "iteration int, gradient_norm double, error double, consensus_error double, status string"
)


def compare_trainers(spark: SparkSession, folder: str, timings: list | None = None, output: str | None = None) -> DataFrame:
    """Every configuration trained, all traces in one table tagged with their settings.

    A config rejected as unstable or whose weights became non-finite gives one row
    with status 'unstable' or 'diverged' and null metrics. ``timings``, when a list
    is given, receives (config_id, seconds, data passes) per run. ``output`` is a new
    folder for both tables, ``traces`` and ``runs``.
    """
    configs, res = _traces(spark, folder, ALL_METHODS)
    widths = dataset_widths(spark, folder)
    out = []
    for c in configs:
        cid = c["config_id"]
        tag = (
            int(cid), c["method"], c["dataset"], widths.get(c["dataset"]),
            None if c.get("eta") is None or (isinstance(c["eta"], float) and np.isnan(c["eta"])) else float(c["eta"]),
            float(c["step"]), None if c.get("shards") is None else int(c["shards"]),
        )
        rows = res["traces"].get(cid, [])
        if isinstance(rows, UnstableStep):
            out.append((*tag, None, None, None, None, "unstable"))
        elif isinstance(rows, Exception):
            out.append((*tag, None, None, None, None, "diverged"))
        else:
            consensus = c["method"].startswith("consensus")
            out += [(*tag, int(t), g, e, ce if consensus else None, "ok") for t, g, e, ce in rows]
    for cid, (sec, passes) in sorted(res["timing"].items()):
        log.info("config %s: %.3f s end to end, %s data passes", cid, sec, passes)
        if timings is not None:
            timings.append((cid, sec, passes))
    table = spark.createDataFrame(out, COMPARE_SCHEMA)
    if output:
        table.write.parquet(f"{output}/traces")
        runs = [(int(cid), float(sec), passes) for cid, (sec, passes) in sorted(res["timing"].items())]
        spark.createDataFrame(runs, "config_id int, seconds double, passes int").write.parquet(f"{output}/runs")
    return table


def consensus_limit_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per ridge consensus config: how far the trained models are from their exact limit.

    The limit of m-shard consensus ridge is ridge with penalty m * eta on all rows.
    Reports kappa, whether the step is stable, the largest gap between the hub
    model and that limit, and the largest disagreement between shards, all from
    the one statistics pass the training uses.
    """
    from shardfit.functions.linalg import ridge_solve
    from shardfit.models.consensus_ridge import stability

    runs = LinearRuns(spark, folder, load_configs(spark, folder, ["consensus_ridge"]))
    out = []
    for c in runs.configs:
        sh = runs.shards(c)
        if sh is None:
            continue
        eta, step = float(c["eta"]), float(c["step"])
        kappa = stability(sh, eta)
        total = sh.total()
        limit = ridge_solve(total.gram, total.xtb, sh.m * eta)
        gap = spread = None
        if step < 2.0 / kappa:
            res = consensus_ridge_fit(sh, eta, step, int(c["steps"]))
            gap = float(np.max(np.abs(res.y[0] - limit)))
            spread = consensus_error(res.y)
        out.append((int(c["config_id"]), sh.m, float(kappa), bool(step < 2.0 / kappa), gap, spread))
    return spark.createDataFrame(
        out, "config_id int, n_shards int, kappa double, stable boolean, hub_gap double, consensus_error double"
    )
