"""Sharding by virtual slots: records hash to fixed slots, and a small versioned map says which shard holds each slot."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfit.llm.storage import Workspace

SLOTS = 8192
SHARDS = 24
# A map is left alone once its fullest and emptiest shards differ by this share of the mean.
TOLERANCE = 0.001


def first_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """Shard of every slot before anything is known of the data: equal runs of slots."""
    return np.arange(slots) * shards // slots


def rebalance(shard_of: np.ndarray, slot_bytes: np.ndarray, shards: int, tolerance: float = TOLERANCE) -> np.ndarray:
    """An edited copy of a map, with slots moved or swapped until no step brings shards closer in bytes.

    ``shards`` may be more than the map has used so far; new ones start empty.
    Slots that need not move stay where they are.
    """
    shard_of = shard_of.copy()
    load = np.bincount(shard_of, slot_bytes, minlength=shards)
    open_shards = list(range(shards))
    while len(open_shards) > 1:
        heavy = max(open_shards, key=lambda s: load[s])
        light = min(open_shards, key=lambda s: load[s])
        gap = load[heavy] - load[light]
        if gap <= tolerance * load.mean():
            break
        mine = np.flatnonzero(shard_of == heavy)
        theirs = np.flatnonzero(shard_of == light)
        # Moving nothing back is a swap with an empty slot.
        back = np.append(slot_bytes[theirs], 0)
        order = np.argsort(back, kind="stable")
        near = np.searchsorted(back[order], slot_bytes[mine] - gap / 2)
        best = None
        for shift in (-1, 0):
            at = np.clip(near + shift, 0, len(order) - 1)
            moved = slot_bytes[mine] - back[order[at]]
            off = np.where((moved > 0) & (moved < gap), np.abs(moved - gap / 2), np.inf)
            i = int(off.argmin())
            if np.isfinite(off[i]) and (best is None or off[i] < best[0]):
                best = off[i], mine[i], order[at[i]], moved[i]
        if best is None:
            open_shards.remove(heavy)
            continue
        _, slot, other, moved = best
        shard_of[slot] = light
        if other < len(theirs):
            shard_of[theirs[other]] = heavy
        load[heavy] -= moved
        load[light] += moved
    return shard_of


def map_table(spark: SparkSession, shard_of: np.ndarray, slot_bytes: np.ndarray, version: int) -> DataFrame:
    """A map as a table: ``version``, ``slot``, ``shard`` and the bytes seen in the slot."""
    rows = [(version, slot, int(s), int(b)) for slot, (s, b) in enumerate(zip(shard_of, slot_bytes))]
    return spark.createDataFrame(rows, "version int, slot int, shard int, bytes long")


def store_map(table: DataFrame, folder: str) -> None:
    """Add a version to the maps in ``folder``; a version that exists there is never replaced."""
    version = table.first()["version"]
    table.drop("version").coalesce(1).write.mode("error").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> np.ndarray:
    """Shard of every slot in a stored version."""
    rows = spark.read.parquet(f"{folder}/version={version}").orderBy("slot").collect()
    return np.array([r["shard"] for r in rows])


def shard_by_slots(
    docs: DataFrame, shards: int = SHARDS, current: np.ndarray | None = None, slots: int = SLOTS, map_folder: str | None = None, version: int = 1
) -> DataFrame:
    """Assign every record (``doc_id``, ``text``) to one of ``shards`` shards of nearly equal bytes.

    A record's virtual slot is a hash of its id and text. Bytes are summed per
    slot, the ``current`` map (or the first one) is edited to even out the
    shards, and kept as ``version`` in ``map_folder`` if one is given.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 for the id),
    ``text_crc32``, ``shard``, ``place`` (the record's number in its shard, from
    0 without gaps), ``virtual_slot`` and ``map_version``. A null text has no
    bytes; equal records share a slot but have places of their own; other columns
    are ignored; an empty table gives no rows.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))
    # The upper bits of this id number the partition of the input that the record came in.
    rows = work.save(rows.withColumn("row", F.monotonically_increasing_id()))

    # One sum per slot: as many rows at any input size.
    slot_bytes = np.zeros(slots)
    for slot, total in rows.groupBy("virtual_slot").agg(F.sum("size")).collect():
        slot_bytes[slot] = total
    shard_of = rebalance(first_map(shards, slots) if current is None else current, slot_bytes, shards)
    table = map_table(spark, shard_of, slot_bytes, version)
    if map_folder:
        store_map(table, map_folder)

    slot_map = table.select(F.col("slot").alias("virtual_slot"), "shard", F.col("version").alias("map_version"))
    placed = rows.join(F.broadcast(slot_map), "virtual_slot").withColumn("part", F.shiftright("row", 33))
    # Places are counted within each part of the input and continued from part to part.
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    starts = counts.select("shard", "part", before.alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return placed.join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + number - 1).alias("place"), "virtual_slot", "map_version"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, over 24 shards with sizes near equal."""
    placed = shard_by_slots(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
