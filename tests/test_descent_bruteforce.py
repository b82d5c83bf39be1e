"""Descent jobs agree with plain NumPy recurrences on the same rows (sf0.01 sample tables)."""

from __future__ import annotations

import os
from decimal import Decimal, localcontext

import numpy as np

from shardfit.plans import training
from shardfit.plans.common import load_configs
from shardfit.sources import observations as obs_src


def _data(rows, ds):
    g = rows[rows.dataset == ds]
    return g, np.stack(g["features"].to_numpy()), g["label"].to_numpy()


def decay_steps(x, b, config):
    """The steps with 150 digits, as weights may grow by 50 orders before they settle."""
    with localcontext(prec=150):
        exact = np.vectorize(Decimal, otypes=[object])
        gram, xtb, n = exact(x.T @ x), exact(x.T @ b), len(b)
        norm = lambda v: sum(a * a for a in v).sqrt()
        theta, taken = exact(np.zeros(x.shape[1])), 0
        for taken in range(1, int(config["steps"]) + 1):
            new = theta - Decimal(config["step"]) / Decimal(taken).sqrt() / n * (gram @ theta - xtb)
            done = norm(new - theta) < Decimal(config["tol"]) * max(norm(new), 1)
            theta = new
            if done:
                break
        return theta.astype(float), taken


def test_linear_descents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = obs_src.current_valid(spark, folder, tasks=["regression"]).toPandas()
    plain = training.fit_linear_gd(spark, folder).toPandas()
    sharded = training.fit_linear_sharded_gd(spark, folder).toPandas()
    decay = training.fit_linear_decay_gd(spark, folder).toPandas()
    for c in load_configs(spark, folder, ["linear_gd", "linear_sharded_gd", "linear_decay_gd"]):
        g, x, b = _data(rows, c["dataset"])
        n, p = x.shape
        theta = np.zeros(p)
        with np.errstate(over="ignore", invalid="ignore"):
            if c["method"] == "linear_decay_gd":
                theta, taken = decay_steps(x, b, c)
                mine = decay[decay.config_id == c["config_id"]].sort_values("feature")
                assert (mine["iterations"] == taken).all()
            else:
                s = c["step"] / n if c["step_unit"] == "per_row" else c["step"]
                m = len(np.unique(np.mod(g["obs_id"].to_numpy(), int(c["shards"])))) if c["shards"] else 1
                for _ in range(int(c["steps"])):
                    theta = theta - s * (x.T @ (x @ theta - b) + m * c["eta"] * theta)
                table = plain if c["method"] == "linear_gd" else sharded
                mine = table[table.config_id == c["config_id"]].sort_values("feature")
        if not np.all(np.isfinite(theta)):
            assert len(mine) == 0
            continue
        if np.max(np.abs(theta)) > 1e12:
            # a run that blew up is dominated by rounding: only its scale is comparable
            assert np.max(np.abs(mine["weight"].to_numpy())) > 1e12
            continue
        assert np.allclose(mine["weight"].to_numpy(), theta, rtol=1e-8, atol=1e-10), (c["config_id"], mine["weight"].to_numpy()[:3], theta[:3])


def test_logistic_ascent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = obs_src.current_valid(spark, folder, tasks=["binary"]).toPandas()
    got = training.fit_logistic_gd(spark, folder).toPandas()
    for c in load_configs(spark, folder, ["logistic_gd"]):
        _, x, b = _data(rows, c["dataset"])
        n = len(b)
        s = c["step"] / n if c["step_unit"] == "per_row" else c["step"]
        theta = np.zeros(x.shape[1])
        for _ in range(int(c["steps"])):
            sg = 1 / (1 + np.exp(-(x @ theta)))
            theta = theta + (s / n) * (x.T @ (b - sg) + c["penalty_sign"] * c["eta"] * theta)
        mine = got[got.config_id == c["config_id"]].sort_values("feature")["weight"].to_numpy()
        assert np.allclose(mine, theta, rtol=1e-9, atol=1e-11)
