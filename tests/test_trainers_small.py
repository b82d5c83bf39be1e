"""Trainers on a six-row table whose iterates are worked out by hand.

Rows (shard, features, label, binary label), eta = 1, three shards:
    0: [1, 0] 1 1    0: [0, 1] 2 0
    1: [1, 1] 3 1    1: [1, -1] 0 0
    2: [2, 0] 2 1    2: [0, 1] 1 1
The shard is obs_id modulo 3, so obs_ids 0, 3 are shard 0, 1, 4 shard 1 and 2, 5 shard 2.
"""

from __future__ import annotations

import numpy as np
import pytest

from shardfit.models.consensus_ridge import (
    RidgeShards,
    UnstableStep,
    consensus_error,
    fit_consensus_ridge,
    ridge_trace_metrics,
)
from shardfit.models.logistic import consensus_logistic, logistic_ascent, run_lockstep
from shardfit.operators.moments import collect_blocks, moments

ROWS = [
    (0, [1.0, 0.0], 1.0, 1.0),
    (3, [0.0, 1.0], 2.0, 0.0),
    (1, [1.0, 1.0], 3.0, 1.0),
    (4, [1.0, -1.0], 0.0, 0.0),
    (2, [2.0, 0.0], 2.0, 1.0),
    (5, [0.0, 1.0], 1.0, 1.0),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(
        [(i, "six", f, b, c) for i, f, b, c in ROWS],
        "obs_id long, dataset string, features array<double>, label double, binary_label double",
    )


@pytest.fixture(scope="module")
def shards(table):
    from pyspark.sql import functions as F

    keyed = table.withColumn("shard", F.pmod("obs_id", F.lit(3)).cast("int"))
    blocks = collect_blocks(moments(keyed, ["shard"]), ["shard"])
    return RidgeShards.from_blocks({k[0]: b for k, b in blocks.items()})


def test_shard_statistics(shards):
    p = shards.penalised(1.0)
    assert np.allclose(p[0], np.diag([2, 2]))
    assert np.allclose(p[1], np.diag([3, 3]))
    assert np.allclose(p[2], np.diag([5, 2]))
    assert np.allclose(shards.xtb, [[1, 2], [3, 3], [4, 1]])
    assert list(shards.n) == [2, 2, 2]


def test_consensus_ridge_iterates_and_trace(shards):
    res = fit_consensus_ridge(shards, 1.0, 0.5, 3, keep_history=True)
    want_y = [
        [[0.5, 1], [1, 1], [0.8, 0.5]],
        [[0.661111111, 0.930555556], [0.901851852, 0.925925926], [0.794444444, 0.680555556]],
        [[0.735288066, 0.894804527], [0.851714678, 0.890260631], [0.794855967, 0.769804527]],
    ]
    want_trace = [
        (4.924428901, 4.75, 0.333333333),
        (4.069416951, 3.778765432, 0.165123457),
        (3.741617304, 3.484976968, 0.081818701),
    ]
    total = shards.total()
    for rec, y, tr in zip(res.history, want_y, want_trace):
        assert np.allclose(rec.y, y, atol=1e-8)
        g, e = ridge_trace_metrics(total, rec.y[0])
        assert np.allclose([g, e, consensus_error(rec.y)], tr, atol=1e-8)
    assert np.allclose(rec.q.sum(axis=0), 0.0, atol=1e-12)


def test_consensus_ridge_limit_is_ridge_with_m_eta(shards):
    res = fit_consensus_ridge(shards, 1.0, 0.5, 200)
    assert np.allclose(res.y, [[4 / 5, 6 / 7]] * 3, atol=1e-8)
    g, e = ridge_trace_metrics(shards.total(), res.y[0])
    assert np.isclose(g, 3.517420205, atol=1e-8) and np.isclose(e, 3.333061224, atol=1e-8)


def test_unstable_step_is_rejected_naming_the_bound(shards):
    with pytest.raises(UnstableStep, match="2/kappa"):
        fit_consensus_ridge(shards, 1.0, 2.5, 10)


def _binary(table):
    return table.select("obs_id", "dataset", "features", table.binary_label.alias("label")).cache()


@pytest.mark.parametrize("sign,want", [(-1, [0.386566369, 0.278054719]), (1, [0.469899702, 0.333610275])])
def test_logistic_ascent(table, sign, want):
    rows = _binary(table)
    res = run_lockstep(rows, {
        "one": logistic_ascent("six", 2, 1.0, 1.0, 1, sign),
        "two": logistic_ascent("six", 2, 1.0, 1.0, 2, sign),
    })
    assert np.allclose(res["one"].y[0], [0.25, 0.166666667], atol=1e-8)
    assert np.allclose(res["two"].y[0], want, atol=1e-8)


def test_consensus_logistic_limit(table):
    rows = _binary(table)
    res = run_lockstep(rows, {"c": consensus_logistic("six", 3, 2, 1.0, 0.9, 200, 0.9, 25, trace=True, tol=1e-12)})["c"]
    assert np.allclose(res.y, [[0.193979272, 0.142986708]] * 3, atol=1e-7)
    assert np.isclose(res.trace[-1][2], -3.767879327, atol=1e-7)
    assert len(res.trace) == 200 and [r[0] for r in res.trace] == list(range(200))


def test_logistic_shortcut_matches_every_step(table):
    rows = _binary(table)
    runs = run_lockstep(rows, {
        "exact": consensus_logistic("six", 3, 2, 1.0, 0.9, 12, 0.9, 25, trace=True, tol=0.0),
        "fast": consensus_logistic("six", 3, 2, 1.0, 0.9, 12, 0.9, 25, trace=True, tol=1e-12),
    })
    exact, fast = runs["exact"], runs["fast"]
    assert np.allclose(exact.y, fast.y, rtol=1e-10, atol=1e-12)
    assert np.allclose(np.array(exact.trace), np.array(fast.trace), rtol=1e-9, atol=1e-11)


def test_resuming_from_a_save_equals_the_uninterrupted_run(shards):
    full = fit_consensus_ridge(shards, 1.0, 0.5, 30, keep_history=True)
    saved = full.history[9]
    resumed = fit_consensus_ridge(shards, 1.0, 0.5, 30, q0=saved.q, start=10)
    assert np.array_equal(resumed.y, full.y) and np.array_equal(resumed.q, full.q)


def test_resuming_logistic_from_a_save_equals_the_uninterrupted_run(table):
    rows = _binary(table)
    states = {}

    def keep(t, y, q):
        states[t] = (y.copy(), q.copy())

    full = run_lockstep(rows, {"f": consensus_logistic("six", 3, 2, 1.0, 0.9, 8, 0.9, 6, tol=0.0, on_iteration=keep)})["f"]
    y3, q3 = states[3]
    resumed = run_lockstep(rows, {"r": consensus_logistic("six", 3, 2, 1.0, 0.9, 8, 0.9, 6, y0=y3, q0=q3, start=4,
                                                          tol=0.0, shards=[0, 1, 2])})["r"]
    assert np.allclose(resumed.y, full.y, rtol=0, atol=1e-14)


def test_closed_form_consensus_over_groups_matches_the_iterates(table, spark):
    from pyspark.sql import functions as F

    from shardfit.models.consensus_groups import group_means, group_models, offset_coefficients

    keyed = table.withColumn("key", F.pmod("obs_id", F.lit(3)).cast("string")).withColumn("dataset", F.lit("six"))
    stats = moments(keyed, ["dataset", "key"])
    means = group_means(stats, "dataset", "key", 1.0)["six"]
    assert means.n_shards == 3 and means.n_rows == 6
    for steps, want in [(1, [[0.5, 1], [1, 1], [0.8, 0.5]]),
                        (3, [[0.735288066, 0.894804527], [0.851714678, 0.890260631], [0.794855967, 0.769804527]])]:
        beta, w = offset_coefficients(means, 0.5, steps)
        got = group_models(stats, "dataset", "key", 1.0, {"six": (beta, w, means.p_mean, means.c_mean)}).toPandas()
        y = got.sort_values(["key", "feature"])["weight"].to_numpy().reshape(3, 2)
        assert np.allclose(y, want, atol=1e-8)
    full = fit_consensus_ridge(RidgeShards.from_blocks(
        {k[1]: b for k, b in collect_blocks(stats, ["dataset", "key"]).items()}), 1.0, 0.5, 60)
    beta, w = offset_coefficients(means, 0.5, 60)
    got = group_models(stats, "dataset", "key", 1.0, {"six": (beta, w, means.p_mean, means.c_mean)}).toPandas()
    assert np.allclose(got.sort_values(["key", "feature"])["weight"].to_numpy().reshape(3, 2), full.y, atol=1e-12)
