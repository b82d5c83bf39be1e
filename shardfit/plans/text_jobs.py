"""Jobs over delimited text files: loading, rejects, export and the text benchmarks.

The benchmark jobs read labelled text, shard rows by ``line_id`` modulo 8, train
and report one convergence trace per dataset. Least-squares traces come from one aggregation; logistic traces from
the lockstep trainer, one scan per round for all datasets.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions.columns import shard_of
from shardfit.functions.linalg import ridge_solve
from shardfit.models.consensus_ridge import (
    Diverged,
    RidgeShards,
    UnstableStep,
    consensus_error,
    fit_consensus_ridge,
    ridge_trace_metrics,
)
from shardfit.models.descent import decay_descent, linear_descent
from shardfit.models.logistic import LogisticRun, consensus_logistic, fit_loss, run_lockstep
from shardfit.operators.moments import collect_blocks, moments
from shardfit.plans.common import ETA, SHARDS, collect_small, dataset_widths
from shardfit.session import pin, release
from shardfit.sources import observations as obs_src
from shardfit.sources import text

# Sharded-descent benchmark step sizes, one per feature width 10, 20, ..., 100,
# set for one million rows.
SHARDED_DESCENT_STEPS = {
    10: 5e-7, 20: 2.5e-7, 30: 2.5e-7, 40: 1.5e-7, 50: 1e-7,
    60: 1e-7, 70: 1e-7, 80: 9e-8, 90: 8e-8, 100: 7e-8,
}
TRACE4 = "dataset string, iteration int, gradient_norm double, error double, consensus_error double"
TRACE3 = "dataset string, iteration int, gradient_norm double, error double"


def load_labeled_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed rows from the text lines that pass every check (one per line_id).

    ``output`` is a new folder for two tables: ``rows``, and ``rejected`` with the other lines and their reasons.
    """
    rows = text.load_labeled_text(spark, folder)
    if output:
        rows.write.mode("errorifexists").parquet(f"{output}/rows")
        text.reject_labeled_text_lines(spark, folder).write.mode("errorifexists").parquet(f"{output}/rejected")
    return rows


def reject_labeled_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank text lines that cannot become training rows, with the reason."""
    return text.reject_labeled_text_lines(spark, folder)


def write_labeled_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Current valid observations as text lines (features then label), one folder per dataset."""
    rows = obs_src.current_valid(spark, folder)
    lines = text.labeled_lines(rows).select("dataset", "obs_id", "line")
    if output:
        text.write_labeled_text(lines, output)
    return lines


def train_from_text_folder(
    spark: SparkSession, path: str, specs: DataFrame, output: str | None = None, penalty: float = ETA * SHARDS
) -> DataFrame:
    """One penalised model per dataset from the labelled text files below ``path``.

    ``specs`` is the dataset catalog (``dataset``, ``task``, ``n_features``); datasets of task
    'regression' get ridge models, 'binary' ones logistic models. A model minimises its loss plus ``penalty``
    times its squared length, which is what as many shards of penalty ETA agree on.
    Equal lines all count. Returns a row per dataset and feature, with the numbers of
    accepted and of rejected lines; a dataset without accepted lines has none.

    ``output`` is a new folder for the tables ``models`` and ``rejected`` (lines with the first reason).
    """
    checked = text.check_lines(text.read_folder(spark, path), specs.select("dataset", "task", "n_features"))
    if output:
        rejected = checked.where("problem IS NOT NULL").select("dataset", "file_path", "line", F.col("problem").alias("reason"))
        rejected.write.mode("errorifexists").parquet(f"{output}/rejected")
    counts = checked.groupBy("dataset", "task", "n_features").agg(F.count_if(F.col("problem").isNull()).alias("n"), F.count_if(F.col("problem").isNotNull()).alias("bad"))
    counts = {r["dataset"]: r for r in collect_small(counts.where("n > 0 AND task IN ('regression', 'binary')"))}
    rows = checked.where("problem IS NULL").select("dataset", "task", F.lit(0).cast("long").alias("line_id"), *text.numbers())
    blocks = collect_blocks(moments(rows.where("task = 'regression'"), ["dataset"]), ["dataset"])
    weights = {ds: ridge_solve(b.gram, b.xtb, penalty) for (ds,), b in blocks.items()}
    binary = {ds: r["n_features"] for ds, r in counts.items() if r["task"] == "binary"}
    if binary:
        pinned = pin(rows.where("task = 'binary'").drop("task"))
        try:
            fits = run_lockstep(pinned, {ds: fit_loss(ds, p, penalty) for ds, p in binary.items()}, key_col="line_id")
        finally:
            release(pinned)
        for ds, fit in fits.items():
            if not isinstance(fit, LogisticRun):
                raise fit
            weights[ds] = fit.y[0]
    out = [(ds, f, float(v), counts[ds]["n"], counts[ds]["bad"]) for ds in sorted(weights) for f, v in enumerate(weights[ds])]
    models = spark.createDataFrame(out, "dataset string, feature int, weight double, n_rows long, n_rejected long")
    if output:
        models.write.mode("errorifexists").parquet(f"{output}/models")
    return models


def _text_rows(spark: SparkSession, folder: str, task: str) -> DataFrame:
    rows = text.labeled_text_rows(spark, folder).where(F.col("task") == task)
    return rows.select("line_id", "dataset", "features", "label")


def _write_reports(spark: SparkSession, output: str | None, trace: DataFrame, elapsed: list[tuple]) -> None:
    """One trace folder per dataset under ``output``/trace and the elapsed milliseconds under ``output``/elapsed."""
    if not output:
        return
    trace.write.mode("errorifexists").partitionBy("dataset").option("header", True).csv(f"{output.rstrip('/')}/trace")
    spark.createDataFrame(elapsed, "dataset string, elapsed_ms double").coalesce(1).write.mode("errorifexists").option(
        "header", True
    ).csv(f"{output.rstrip('/')}/elapsed")


def consensus_ridge_benchmark(
    spark: SparkSession, folder: str, output: str | None = None, eta: float = ETA, step: float = 0.9,
    steps: int = 100, m: int = SHARDS, timings: list | None = None,
) -> DataFrame:
    """Eight-shard consensus ridge on each regression text dataset; one trace row per iteration.

    One aggregation gives every shard's statistics; the iterations and their
    metrics run on those. Datasets whose step is not below 2/kappa give no rows.
    """
    t0 = time.time()
    rows = _text_rows(spark, folder, "regression").withColumn("shard", shard_of("line_id", m))
    blocks = collect_blocks(moments(rows, ["dataset", "shard"]), ["dataset", "shard"])
    shared = time.time() - t0
    out = []
    spent = []
    for ds in sorted({k[0] for k in blocks}):
        t1 = time.time()
        sh = RidgeShards.from_blocks({k[1]: b for k, b in blocks.items() if k[0] == ds})
        try:
            res = fit_consensus_ridge(sh, eta, step, steps, keep_history=True)
        except (UnstableStep, Diverged):
            continue
        total = sh.total()
        trace = []
        for rec in res.history:
            g, e = ridge_trace_metrics(total, rec.y[0])
            trace.append((ds, rec.iteration, g, e, consensus_error(rec.y)))
        elapsed = (shared + time.time() - t1) * 1000.0
        spent.append((ds, elapsed))
        if timings is not None:
            timings.append((ds, elapsed))
        out += trace
    result = spark.createDataFrame(out, TRACE4)
    _write_reports(spark, output, result, spent)
    return result


def consensus_logistic_benchmark(
    spark: SparkSession, folder: str, output: str | None = None, eta: float = ETA, step: float = 0.9,
    steps: int = 100, alpha: float = 0.9, inner_steps: int = 25, m: int = SHARDS,
) -> DataFrame:
    """Eight-shard consensus logistic on each binary text dataset; one trace row per iteration."""
    rows = pin(_text_rows(spark, folder, "binary"))
    try:
        datasets = [r["dataset"] for r in rows.select("dataset").distinct().collect()]
        widths = dataset_widths(spark, folder)
        t0 = time.time()
        trainers = {
            ds: consensus_logistic(ds, m, widths[ds], eta, step, steps, alpha, inner_steps, trace=True)
            for ds in sorted(datasets)
        }
        results = run_lockstep(rows, trainers, key_col="line_id")
        elapsed = (time.time() - t0) * 1000.0
    finally:
        release(rows)
    out = []
    for ds, res in sorted(results.items()):
        if isinstance(res, LogisticRun):
            out += [(ds, int(t), g, e, ce) for t, g, e, ce in res.trace]
    result = spark.createDataFrame(out, TRACE4)
    _write_reports(spark, output, result, [(ds, elapsed) for ds in sorted(results)])
    return result


def sharded_descent_step(p: int, n: int) -> tuple[float, int]:
    """The benchmark step for width p, rescaled from a million rows to n, and the iteration count."""
    width = min(100, max(10, int(math.ceil(p / 10.0)) * 10))
    step = SHARDED_DESCENT_STEPS[width] * 1_000_000 / n
    return step, int(1000 * max(1.0, p / 10.0))


def sharded_descent_benchmark(
    spark: SparkSession, folder: str, output: str | None = None, eta: float = ETA, m: int = SHARDS
) -> DataFrame:
    """Eight-shard penalised descent on each regression text dataset with the per-width benchmark steps."""
    rows = _text_rows(spark, folder, "regression").withColumn("shard", shard_of("line_id", m))
    blocks = collect_blocks(moments(rows, ["dataset", "shard"]), ["dataset", "shard"])
    out = []
    spent = []
    for ds in sorted({k[0] for k in blocks}):
        t1 = time.time()
        sh = RidgeShards.from_blocks({k[1]: b for k, b in blocks.items() if k[0] == ds})
        total = sh.total()
        step, iterations = sharded_descent_step(sh.p, total.n)
        try:
            res = linear_descent(total, sh.m * eta, step, iterations, trace=True)
        except Diverged:
            continue
        out += [(ds, t, g, e) for t, g, e in res.trace]
        spent.append((ds, (time.time() - t1) * 1000.0))
    result = spark.createDataFrame(out, TRACE3)
    _write_reports(spark, output, result, spent)
    return result


def decay_descent_benchmark(
    spark: SparkSession, folder: str, dataset: str = "sensor_p10", step: float = 10.9, steps: int = 1000,
    tol: float = 1e-3,
) -> DataFrame:
    """Mean-gradient descent with step / sqrt(t) on one text dataset; weights, steps taken and sse.

    The squared error is summed over real residuals in a second pass.
    """
    rows = _text_rows(spark, folder, "regression").where(F.col("dataset") == dataset)
    blocks = collect_blocks(moments(rows, ["dataset"]), ["dataset"])
    if not blocks:
        return spark.createDataFrame([], "feature int, weight double, iterations int, sse double")
    total = blocks[(dataset,)]
    res = decay_descent(total, step, steps, tol)
    theta = [float(v) for v in res.theta]
    w = F.array(*[F.lit(v) for v in theta])
    resid = F.col("label") - F.aggregate(F.zip_with("features", w, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    sse = rows.agg(F.sum(resid * resid).alias("sse")).collect()[0]["sse"]
    return spark.createDataFrame(
        [(f, v, int(res.iterations), float(sse)) for f, v in enumerate(theta)],
        "feature int, weight double, iterations int, sse double",
    )

