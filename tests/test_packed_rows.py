"""Passes over packed rows: the same sums, without reading the rows again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from shardfit.models import logistic
from shardfit.operators.loss_pass import PackedRows, Request, run_pass

SCHEMA = "dataset string, obs_id long, features array<double>, label double"


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(3)
    made = [(f"d{p}", i - 5, draw.normal(size=p).tolist(), float(draw.integers(2))) for p in (2, 3) for i in range(40)]
    return spark.createDataFrame([*made, (None, 1, None, None)], SCHEMA).repartition(3)


def test_packed_rows_give_the_sums_of_single_rows(rows):
    draw = np.random.default_rng(4)
    packed = PackedRows(rows, "obs_id")
    # The second list names a dataset that is not packed yet.
    for names in (["d2"], ["d3", "d2", "none"]):
        requests = [Request(name, m, draw.normal(size=(m, p)), m > 1, draw.normal(size=p)) for name in names for m in (1, 4) for p in [3 if name == "d3" else 2]]
        for (stats, hub), (expected, expected_hub) in zip(packed.run(requests), run_pass(rows, requests), strict=True):
            for one, other in ((stats, expected), (hub, expected_hub)):
                for name, value in vars(other).items():
                    np.testing.assert_allclose(getattr(one, name), value, rtol=1e-12) if value is not None else None
    packed.close()


def test_a_trainer_reads_its_rows_once(spark, rows, monkeypatch):
    monkeypatch.setattr(logistic, "fits", lambda sizes, p: False)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield pa.RecordBatch.from_arrays(batch.columns, batch.schema.names)

    run = logistic.run_lockstep(rows.mapInArrow(count, SCHEMA), {"a": logistic.logistic_ascent("d2", 2, 0.1, 1.0, 5)})["a"]
    assert run.passes == 5 and np.isfinite(run.y).all()
    assert read.value == 81


def test_many_steps_need_few_passes_and_change_no_result(spark, monkeypatch):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(400, 3))
    made = [("d", i, row.tolist(), float(row @ [1.0, -2.0, 0.5] + draw.normal() > 0)) for i, row in enumerate(x)]
    table = spark.createDataFrame(made, SCHEMA).repartition(3)

    def run():
        trainers = {sign: logistic.logistic_ascent("d", 3, 0.1, 2.0, 300, sign, trace=True) for sign in (-1, 1)}
        return logistic.run_lockstep(table, trainers)

    whole = run()
    monkeypatch.setattr(logistic, "fits", lambda sizes, p: False)
    for sign, found in run().items():
        assert found.passes < 60
        np.testing.assert_allclose(found.y, whole[sign].y, rtol=1e-9)
        np.testing.assert_allclose([row[:3] for row in found.trace], [row[:3] for row in whole[sign].trace], rtol=1e-7)
