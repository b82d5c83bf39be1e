"""Per-shard logistic fits agree with plain NumPy damped Newton steps on the same rows."""

from __future__ import annotations

import os

import numpy as np

from shardfit.plans import training
from shardfit.sources import observations as obs_src


def test_fit_shard_logistic_matches_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = training.fit_shard_logistic(spark, folder).toPandas()
    rows = obs_src.current_valid(spark, folder, tasks=["binary"]).toPandas()
    for ds, g in rows.groupby("dataset"):
        shard = np.mod(g["obs_id"].to_numpy(), 8)
        x_all = np.stack(g["features"].to_numpy())
        b_all = g["label"].to_numpy()
        for s in np.unique(shard):
            x, b = x_all[shard == s], b_all[shard == s]
            p = x.shape[1]
            y = np.zeros(p)
            for _ in range(25):
                sg = 1 / (1 + np.exp(-(x @ y)))
                grad = x.T @ (sg - b) + 0.2 * y
                hess = (x * (sg * (1 - sg))[:, None]).T @ x + 0.2 * np.eye(p)
                y = y - 0.9 * np.linalg.solve(hess, grad)
            mine = got[(got.dataset == ds) & (got.shard == s)].sort_values("feature")["weight"].to_numpy()
            assert np.allclose(mine, y, rtol=1e-8, atol=1e-10)


def test_fit_consensus_logistic_matches_every_step_numpy(spark, data_root):
    from shardfit.plans.common import load_configs

    folder = os.path.join(data_root, "sf0.01")
    got = training.fit_consensus_logistic(spark, folder, tol=1e-12).toPandas()
    rows = obs_src.current_valid(spark, folder, tasks=["binary"]).toPandas()
    for c in load_configs(spark, folder, ["consensus_logistic"]):
        g = rows[rows.dataset == c["dataset"]]
        m, eta, step, alpha, inner = int(c["shards"]), c["eta"], c["step"], c["alpha"], int(c["inner_steps"])
        shard = np.mod(g["obs_id"].to_numpy(), m)
        x_all = np.stack(g["features"].to_numpy())
        b_all = g["label"].to_numpy()
        ids = list(np.unique(shard))
        p = x_all.shape[1]
        y = np.zeros((len(ids), p))
        q = np.zeros_like(y)
        for _ in range(int(c["steps"])):
            hs = []
            for i, s in enumerate(ids):
                x, b = x_all[shard == s], b_all[shard == s]
                for _k in range(inner):
                    sg = 1 / (1 + np.exp(-(x @ y[i])))
                    grad = x.T @ (sg - b) + 2 * eta * y[i] + q[i]
                    hess = (x * (sg * (1 - sg))[:, None]).T @ x + 2 * eta * np.eye(p)
                    y[i] = y[i] - alpha * np.linalg.solve(hess, grad)
                hs.append(hess)
            z = y - y.mean(0)
            r = np.stack([h @ zi for h, zi in zip(hs, z)])
            q = q + step * (r - r.mean(0))
        mine = got[got.config_id == c["config_id"]].sort_values(["shard", "feature"])["weight"].to_numpy()
        assert np.allclose(mine.reshape(len(ids), p), y, rtol=1e-7, atol=1e-9)


def test_whole_shards_and_passes_agree(spark, data_root, monkeypatch):
    from shardfit.models import logistic

    folder = os.path.join(data_root, "sf0.01")
    packed = training.fit_shard_logistic(spark, folder, inner_steps=4).toPandas()
    monkeypatch.setattr(logistic, "fits", lambda rows, p: False)
    scanned = training.fit_shard_logistic(spark, folder, inner_steps=4).toPandas()
    order = ["dataset", "shard", "feature"]
    assert np.allclose(packed.sort_values(order)["weight"], scanned.sort_values(order)["weight"], rtol=1e-9, atol=1e-12)
