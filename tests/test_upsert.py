"""The current-table upsert is idempotent and keeps the latest valid version per obs_id."""

from __future__ import annotations

import datetime
import os

from shardfit.plans.ingest import ingest_observations_upsert
from shardfit.session import list_folders
from shardfit.sources import observations as obs_src


def _rows(df):
    return sorted(tuple(r) for r in df.select("obs_id", "dataset", "source_key", "ingest_time", "label").collect())


def test_upsert_twice_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    once = obs_src.upsert_current(spark, folder)
    twice = obs_src.upsert_current(spark, folder, existing=once)
    assert _rows(once) == _rows(twice)
    assert once.count() == once.select("obs_id").distinct().count()


def test_latest_version_wins_and_invalid_latest_removes(spark, data_root):
    from pyspark.sql import functions as F

    folder = os.path.join(data_root, "odd")
    raw = obs_src.read_observations(spark, folder)
    latest = raw.groupBy("obs_id").agg(F.max("ingest_time").alias("t"))
    current = obs_src.upsert_current(spark, folder)
    joined = current.join(latest, "obs_id")
    assert joined.where(F.col("ingest_time") != F.col("t")).count() == 0
    quarantined = obs_src.quarantine(spark, folder).join(latest, "obs_id").where(F.col("ingest_time") == F.col("t"))
    assert quarantined.join(current, "obs_id").count() == 0


def _arrive(spark, folder, day, label):
    """A folder in which version ``day`` of one observation arrives."""
    when = datetime.datetime(2024, 1, day)
    schema = "obs_id long, dataset string, source_key string, event_time timestamp, ingest_time timestamp, features array<double>, label double"
    rows = [(1, "made_up", " k ", when, when, [1.0, 2.0], label), (2, "made_up", None, when, datetime.datetime(2024, 1, 1), [1.0, 2.0], 1.0)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/observations.parquet")
    specs = [("made_up", "binary", 2, "identity")]
    spark.createDataFrame(specs, "dataset string, task string, n_features int, link string").write.parquet(f"{folder}/dataset_specs.parquet")
    return str(folder)


def test_a_copy_sent_again_does_not_undo_an_invalid_correction(spark, tmp_path):
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    valid = _arrive(spark, tmp_path / "valid", 1, 1.0)
    # A label that a binary dataset can't have.
    corrected = _arrive(spark, tmp_path / "corrected", 2, 7.0)

    def merge(folder):
        found = ingest_observations_upsert(spark, folder, table, quarantine)
        return sorted(r.obs_id for r in found.collect()), len(list_folders(spark, table)), len(list_folders(spark, quarantine))

    assert merge(valid) == ([1, 2], 1, 1)
    assert merge(corrected) == ([2], 2, 2)
    assert merge(corrected) == ([2], 2, 2)
    assert merge(valid) == ([2], 2, 2)
    # A write that broke off is passed over, and its number is not used again.
    (tmp_path / "table" / "version=000003").mkdir()
    assert merge(valid) == ([2], 3, 2)
