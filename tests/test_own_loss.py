"""Consensus training with losses from outside the library, on the stored observations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shardfit.functions.losses import SQUARED
from shardfit.plans import own_loss
from shardfit.sources import observations as obs_src


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_squares_give_ridge_and_a_robust_loss_its_minimum(spark, data_root, tmp_path, scale):
    folder = os.path.join(data_root, scale)
    rows = obs_src.current_valid(spark, folder, tasks=["regression"]).toPandas()
    squares = own_loss.fit_own_loss(spark, folder, SQUARED).toPandas()
    robust = own_loss.fit_own_loss(spark, folder, output=f"{tmp_path}/models").toPandas()
    assert len(robust) == spark.read.parquet(f"{tmp_path}/models").count()
    for name, own in rows.groupby("dataset"):
        x, b, m = np.stack(own.features), own.label.to_numpy(), (own.obs_id % 8).nunique()
        ridge = np.linalg.solve(x.T @ x + 0.1 * m * np.eye(x.shape[1]), x.T @ b)
        found = squares[squares.dataset == name].sort_values("feature")
        assert np.allclose(found.weight, ridge, rtol=1e-6, atol=1e-8)
        assert np.isclose(found.total_loss.iloc[0], ((b - x @ ridge) ** 2).sum(), rtol=1e-6)
        found = robust[robust.dataset == name].sort_values("feature")
        theta = found.weight.to_numpy()
        r = b - x @ theta
        gradient = -x.T @ (r / np.sqrt(1 + r * r)) + 0.2 * m * theta
        assert np.abs(gradient).max() < 1e-6 * max(1, len(b))
        assert (found.n_rows == len(b)).all() and np.isclose(found.total_loss.iloc[0], (np.sqrt(1 + r * r) - 1).sum())
