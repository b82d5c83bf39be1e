"""Properties: partitioning never changes statistics; pass gradients match finite differences."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shardfit.functions.linalg import log_likelihood_terms
from shardfit.operators.loss_pass import Request, run_pass
from shardfit.operators.moments import collect_blocks, moments


@settings(max_examples=8, deadline=None)
@given(
    n=st.integers(min_value=1, max_value=60),
    p=st.integers(min_value=1, max_value=5),
    parts=st.integers(min_value=1, max_value=7),
    seed=st.integers(min_value=0, max_value=10_000),
)
def test_moments_ignore_partitioning_and_order(spark, n, p, parts, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    b = rng.normal(size=n)
    key = rng.integers(0, 3, size=n)
    rows = [(int(key[i]), [float(v) for v in x[i]], float(b[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, features array<double>, label double")
    shuffled = df.repartition(parts).orderBy(df.label.desc())
    got = collect_blocks(moments(shuffled, ["g"]), ["g"])
    for g in set(key.tolist()):
        sel = key == g
        want_gram = x[sel].T @ x[sel]
        assert got[(g,)].n == int(sel.sum())
        assert np.allclose(got[(g,)].gram, want_gram, atol=1e-9)
        assert np.allclose(got[(g,)].xtb, x[sel].T @ b[sel], atol=1e-9)
        assert np.isclose(got[(g,)].btb, b[sel] @ b[sel], atol=1e-9)


def test_pass_gradient_and_hessian_match_finite_differences(spark):
    rng = np.random.default_rng(4)
    n, p, m = 80, 3, 2
    x = rng.normal(size=(n, p))
    b = (rng.random(n) < 0.4).astype(float)
    df = spark.createDataFrame([("d", i, [float(v) for v in x[i]], float(b[i])) for i in range(n)],
                               "dataset string, obs_id long, features array<double>, label double")
    y = rng.normal(size=(m, p))
    stats, _ = run_pass(df, [Request("d", m, y, True, None)])[0]

    def loss(shard, w):
        sel = np.arange(n) % m == shard
        return -log_likelihood_terms(b[sel], x[sel] @ w).sum()

    def grad(shard, w):
        sel = np.arange(n) % m == shard
        s = 1 / (1 + np.exp(-(x[sel] @ w)))
        return x[sel].T @ (s - b[sel])

    h = 1e-6
    for s in range(m):
        num_g = np.array([(loss(s, y[s] + h * e) - loss(s, y[s] - h * e)) / (2 * h) for e in np.eye(p)])
        assert np.allclose(stats.grad[s], num_g, rtol=1e-5, atol=1e-6)
        num_h = np.array([(grad(s, y[s] + h * e) - grad(s, y[s] - h * e)) / (2 * h) for e in np.eye(p)])
        assert np.allclose(stats.hess[s], num_h, rtol=1e-5, atol=1e-6)
        assert np.isclose(stats.value[s], loss(s, y[s]))
    big = run_pass(df, [Request("d", m, y * 1e4, True, None)])[0][0]
    assert np.all(np.isfinite(big.grad)) and np.all(np.isfinite(big.hess)) and np.all(np.isfinite(big.value))
