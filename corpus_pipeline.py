"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm.divergence import judge_divergence
from shardfit.llm.fuzzy_lines import drop_repeated_lines
from shardfit.llm.mixing import mixture, repeating_weights
from shardfit.llm.near_duplicates import drop_near_duplicates
from shardfit.llm.squares_packing import pack_by_squares
from shardfit.llm.storage import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language."""
    return judge_divergence(docs).where("kept").select("doc.*")


def keep_first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier place has; one that has no words left is gone."""
    cleaned = drop_repeated_lines(docs).where(r"repeated IS NULL OR clean_text RLIKE '[^\\x20\\x09-\\x0D]'")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return cleaned.select(*[new.get(name, F.col(f"doc.{name}")).alias(name) for name in docs.columns])


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixture(docs, repeating_weights(docs))
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return pack_by_squares(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", keep_first_lines),
    ("near duplicates", keep_one_copy),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the ``documents`` table in ``folder``; each one's result is stored before the next reads it."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, folder))
    return docs
