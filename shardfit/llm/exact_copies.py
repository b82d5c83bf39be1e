"""Groups of equal texts, combined in salted steps that compare whole texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm.membership import flag_likely
from shardfit.llm.storage import Workspace

# Parts in which the copies of one text are combined before they meet.
SALTS = 64
# Groups with more than this share of all rows are joined by broadcast; there can't be more of them than its inverse.
HOT_SHARE = 0.001


def mark_copies(docs: DataFrame, digest: Column | None = None) -> DataFrame:
    """The group of equal texts that each row of ``docs`` (``doc_id``, ``text``) belongs to.

    Returns ``doc`` (the input row, whatever its columns), ``digest``, ``keep_id``
    (the largest ``doc_id`` of the group, which stays), ``group_size`` in rows, and
    ``kept``. A null text counts as empty. A null id is smaller than any other, and
    rows that repeat an id with its text are one document and share its verdict.
    An empty table gives no rows.

    ``digest`` (a SHA-256 of the text) only says which texts have to be compared:
    a text with a digest of its own has no copy and isn't moved. Of the others, every
    task first combines the equal texts it holds, salted parts of a group come
    next, and their winners last. Each step goes by the whole text, so texts
    with the same digest stay apart.
    """
    work = Workspace(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", text.alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256) if digest is None else digest)

    digests = work.save(rows.groupBy("digest").agg(F.count("*").alias("n")))
    total = digests.agg(F.sum("n")).first()[0] or 0
    shared = digests.where("n > 1").select("digest")
    compared = flag_likely(rows, F.col("digest"), shared, F.col("digest")).where("likely")
    compared = compared.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    parts = compared.groupBy("digest", "text", "salt").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = parts.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = work.save(groups.where("group_size > 1"))
    mixed = digests.join(groups.groupBy("digest").agg(F.max("group_size").alias("largest")), "digest").where("largest < n")
    mixed = work.save(mixed.select("digest"))

    flagged = flag_likely(rows, F.col("digest"), groups, F.col("digest"))
    alone, copies = flagged.where("NOT likely"), flagged.where("likely").drop("likely")
    parts = [alone.select("doc", "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))]
    if mixed.isEmpty():
        groups, hot = groups.drop("text"), F.col("group_size") > HOT_SHARE * total
        found = copies.join(F.broadcast(groups.where(hot)), "digest", "left")
        parts.append(found.where("group_size IS NOT NULL"))
        rest = found.where("group_size IS NULL").drop("keep_id", "group_size").join(groups.where(~hot), "digest", "left")
    else:
        # Where one digest stands for several texts, texts decide here too.
        rest = copies.join(groups, ["digest", "text"], "left")
    parts.append(rest.withColumns({"keep_id": F.coalesce("keep_id", "doc_id"), "group_size": F.coalesce("group_size", F.lit(1))}))
    marked = reduce(DataFrame.unionByName, [part.select("doc", "doc_id", "digest", "keep_id", "group_size") for part in parts])
    return marked.select("doc", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, and how many documents have that text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_copies(docs)
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
