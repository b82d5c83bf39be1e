"""Reading the stored tables of a folder and attaching small catalog tables safely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.session import ship_package

# Catalog tables (dataset specs, trainer settings, published models) are broadcast
# to every task. They are small by design; this bound is checked before each
# broadcast, and a larger table is joined by shuffle instead.
BROADCAST_ROW_LIMIT = 100_000


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One stored table as a DataFrame, reading only ``columns`` when given."""
    ship_package(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a catalog table for broadcast after checking that it is small."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def dataset_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dataset_specs", ["dataset", "task", "n_features"])


def train_configs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_configs")


def scoring_models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_models", ["model_id", "dataset", "link", "weights"])
