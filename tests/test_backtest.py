"""Weekly retraining against a fresh fit for each week, on made-up arrivals with corrections and invalid versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from shardfit.plans import backtest

MONDAY = dt.datetime(2026, 3, 2)


def test_every_week_equals_a_fit_from_scratch(spark, tmp_path):
    draw = random.Random(5)
    rows = []
    for i in range(-40, 260):
        at = MONDAY + dt.timedelta(days=draw.uniform(0, 35))
        for _ in range(draw.choice((1, 1, 2, 3))):
            x = [draw.gauss(0, 1), draw.gauss(0, 1)]
            bad = draw.random() < 0.08
            row = (i, draw.choice(("a", "a", "b", "yes_no")), at, [x[0]] if bad else x, 2 * x[0] - x[1] + draw.gauss(0, 0.3))
            rows += [row] * draw.choice((1, 1, 2))
            at += dt.timedelta(days=draw.uniform(0.01, 12))
    rows += [(999, "a", MONDAY, [1.0, 1.0], 1.0), (998, "a", MONDAY + dt.timedelta(days=7), [1.0, 2.0], 1.0)]
    spark.createDataFrame(rows, "obs_id long, dataset string, ingest_time timestamp, features array<double>, label double").write.parquet(f"{tmp_path}/observations.parquet")
    specs = [("a", "regression", 2), ("b", "regression", 2), ("yes_no", "binary", 2)]
    spark.createDataFrame(specs, "dataset string, task string, n_features int").write.parquet(f"{tmp_path}/dataset_specs.parquet")

    def known(before):
        """Latest version of each id before a time."""
        latest = {}
        for row in sorted((r for r in rows if r[2] < before), key=lambda r: r[2]):
            latest[row[0]] = row
        return latest

    expected = {}
    for k in range(9):
        start = MONDAY + dt.timedelta(days=7 * k)
        old, new = known(start), known(start + dt.timedelta(days=7))
        for name in ("a", "b"):
            usable = lambda part: [r for r in part if r[1] == name and len(r[3]) == 2]
            train, test = usable(old.values()), usable(r for i, r in new.items() if i not in old)
            if train and test:
                x, b = np.array([r[3] for r in train]), np.array([r[4] for r in train])
                theta = np.linalg.solve(x.T @ x + 0.8 * np.eye(2), x.T @ b)
                sse = sum((r[4] - np.dot(r[3], theta)) ** 2 for r in test)
                expected[name, start.date()] = (len(train), len(test), sse)
    found = {(r.dataset, r.week_start): (r.n_train, r.n_test, r.test_sse) for r in backtest.walk_forward_backtest(spark, str(tmp_path)).collect()}
    assert found.keys() == expected.keys() and len(found) >= 8
    for key, (n_train, n_test, sse) in expected.items():
        assert found[key][:2] == (n_train, n_test) and np.isclose(found[key][2], sse, rtol=1e-9)
