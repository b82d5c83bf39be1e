"""Approximate reports stay within their stated error of a brute-force answer."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from shardfit.functions.columns import normalize_key
from shardfit.plans import ingest, training
from shardfit.sources import observations as obs_src


def test_quantiles_are_column_values_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = ingest.approx_feature_quantiles(spark, folder).toPandas()
    rows = training.training_rows(spark, folder, list(got.dataset.unique())).toPandas()
    for _, r in got.iterrows():
        col = np.sort([f[r.feature] for f in rows[rows.dataset == r.dataset].features])
        n = len(col)
        assert n == r.n
        for q, v in [(0.01, r.q01), (0.5, r.q50), (0.99, r.q99)]:
            lo = np.searchsorted(col, v, "left") + 1
            hi = np.searchsorted(col, v, "right")
            target = math.ceil(q * n)
            assert hi >= lo
            assert lo <= target + 0.005 * n and hi >= target - 0.005 * n


def test_distinct_sources_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["dataset"]: (r["n_rows"], r["n_sources"]) for r in ingest.approx_distinct_sources(spark, folder).collect()}
    cur = obs_src.current(obs_src.read_observations(spark, folder, ["obs_id", "dataset", "ingest_time", "source_key"]))
    keyed = cur.select("dataset", normalize_key("source_key").alias("k")).where(F.col("k").isNotNull())
    exact = {r["dataset"]: (r["n"], r["d"]) for r in keyed.groupBy("dataset").agg(
        F.count("*").alias("n"), F.count_distinct("k").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for ds, (n, d) in exact.items():
        assert got[ds][0] == n
        assert abs(got[ds][1] - d) <= 0.05 * d
