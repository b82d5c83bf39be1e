"""Consensus training with a loss that the caller supplies."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shardfit.functions.losses import Loss
from shardfit.models.logistic import LogisticRun, agreement, run_lockstep
from shardfit.operators.loss_pass import Request, run_pass
from shardfit.plans.common import ETA, SHARDS, dataset_widths
from shardfit.session import pin, release, result_folder
from shardfit.sources import observations as obs_src

# Grows like the squared residual near zero and like the residual far from it, so that gross errors in labels hardly count.
ROBUST = Loss(
    value=lambda label, margin: np.sqrt(1.0 + (label - margin) ** 2) - 1.0,
    slope=lambda label, margin: (margin - label) / np.sqrt(1.0 + (label - margin) ** 2),
    curvature=lambda label, margin: (1.0 + (label - margin) ** 2) ** -1.5,
)


def fit_own_loss(
    spark: SparkSession, folder: str, loss: Loss = ROBUST, output: str | None = None, eta: float = ETA, m: int = SHARDS
) -> DataFrame:
    """Train ``m`` shards of each regression dataset with any loss until they agree on one model.

    Returns a row per dataset and feature, with the number of rows and the loss summed over them, without
    the penalty ``eta`` that each shard adds. Raises ``Diverged`` if weights or losses aren't finite.
    The table is also written to ``output``, a new folder.
    """
    rows = pin(obs_src.current_valid(spark, folder, tasks=["regression"]).select("obs_id", "dataset", "features", "label"))
    try:
        widths = dataset_widths(spark, folder)
        names = sorted(r["dataset"] for r in rows.select("dataset").distinct().collect())
        fits = run_lockstep(rows, {name: agreement(name, m, widths[name], eta, loss) for name in names})
        for fit in fits.values():
            if not isinstance(fit, LogisticRun):
                raise fit
        theta = {name: fits[name].y.mean(axis=0) for name in names}
        totals = run_pass(rows, [Request(name, 1, theta[name][None], False, loss=loss) for name in names]) if names else []
    finally:
        release(rows)
    out = []
    for name, (stats, _) in zip(names, totals):
        out += [(name, f, float(v), int(stats.n[0]), float(stats.value[0])) for f, v in enumerate(theta[name])]
    models = spark.createDataFrame(out, "dataset string, feature int, weight double, n_rows long, total_loss double")
    models.write.mode("errorifexists").parquet(result_folder(spark, output, "fit_own_loss"))
    return models
