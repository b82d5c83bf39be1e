"""Near-duplicate documents by MinHash with tensored banding, every link confirmed on full shingle sets."""

from __future__ import annotations

from functools import cache
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm.components import connected_components
from shardfit.llm.membership import flag_likely
from shardfit.llm.storage import Workspace
from shardfit.llm.words import mixed, word_hashes
from shardfit.session import ship_package

# Two collections of band hashes, each over ROWS minhashes. A table key joins one hash of either, so that few
# minhashes make many tables. There are as many bands as it takes for two documents right at the wanted similarity
# to share no key in one of MISSED cases; more similar ones are missed far less often.
ROWS = 4
MISSED = 3500
# So much of a group is compared at once; a larger one is cut into blocks.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 1000
# Shingles that one task gets at a time, unless a block has more.
BIN_SHINGLES = 4_000_000


def bands_for(percent: int) -> int:
    """Bands in each collection for links at a similarity of ``percent``."""
    agree = min(percent / 100, 0.999) ** ROWS
    return ceil(log(1 / MISSED / 2) / log(1 - agree))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; a shorter text is one shingle, one without words has none."""
    hashes, _ = word_hashes((text or b"").lower())
    if len(hashes) < width:
        name = xxhash.xxh3_64_intdigest(hashes.tobytes())
        return np.array([name] if len(hashes) else [], np.uint64)
    count = len(hashes) - width + 1
    shingles = hashes[:count]
    for place in range(1, width):
        shingles = mixed(shingles) + hashes[place : place + count]
    return np.unique(mixed(shingles))


@cache
def _multipliers(count: int) -> np.ndarray:
    drawn = np.random.default_rng(11).integers(1, 1 << 63, (count, 1), np.uint64)
    return drawn * np.uint64(2) + np.uint64(1)


def min_hashes(shingles: np.ndarray, bands: int) -> np.ndarray:
    """The minhashes behind both collections of ``bands``."""
    multipliers = _multipliers(2 * bands * ROWS)
    lowest = np.full(len(multipliers), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        np.minimum(lowest, (shingles[start : start + 4096] * multipliers).min(axis=1), out=lowest)
    return lowest


def band_hashes(shingles: np.ndarray, bands: int) -> np.ndarray:
    """The hashes of both collections of ``bands``, one after the other."""
    rows = min_hashes(shingles, bands).reshape(2 * bands, ROWS)
    hashes = np.arange(2 * bands, dtype=np.uint64)
    for place in range(ROWS):
        hashes = mixed(hashes) + rows[:, place]
    return mixed(hashes).view(np.int64)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it reaches over pairs of which 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1
    owner, shingle = owner[shared], shingle[shared]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    shingle = np.cumsum(np.diff(shingle, prepend=shingle[:1]) != 0)
    both = np.zeros((len(sets), len(sets)))
    width = max(1, 8_000_000 // len(sets))
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, width):
        part = slice(*np.searchsorted(shingle, [start, start + width]))
        has = np.zeros((len(sets), min(width, int(shingle[-1]) + 1 - start)), np.float32)
        has[owner[part], shingle[part] - start] = 1
        both += has @ has.T
    near = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(near, True)
    root = np.arange(len(sets))
    while True:
        lower = np.where(near, root, len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def likely_linked(sketches: np.ndarray, roots: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of minhashes may belong to a link with another one of a different root.

    The share of equal minhashes estimates the similarity. A pair is ruled out at five
    standard deviations below ``percent``, which a true link reaches about once in a million times.
    """
    count = sketches.shape[1]
    least = count * percent / 100 - 5 * sqrt(count * percent * (100 - percent)) / 100
    found = np.zeros(len(sketches), bool)
    size = max(1, 8_000_000 // sketches.size)
    for start in range(0, len(sketches), size):
        part = slice(start, start + size)
        equal = np.count_nonzero(sketches[part, None] == sketches, axis=2)
        found[part] = ((equal >= least) & (roots[part, None] != roots)).any(axis=1)
    return found


def linked_groups(sets: list[np.ndarray], groups: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it reaches over links within ``groups`` (numbers of sets, in order).

    Full sets are compared only where minhashes allow a link that isn't known from a group before.
    """
    roots = np.arange(len(sets))
    sketches = np.array([min_hashes(s, bands_for(percent)).astype(np.uint8) for s in sets])
    for members in groups:
        members = members[likely_linked(sketches[members], roots[members], percent)]
        if not len(members):
            continue
        firsts = members[linked([sets[i] for i in members], percent)]
        for a, b in zip(members.tolist(), firsts.tolist()):
            if roots[a] != roots[b]:
                roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    return roots


def text_checksums(text: str) -> list[Column]:
    """Two checksums that together name a text."""
    return [F.xxhash64(text).alias("text_hash"), F.crc32(F.col(text).cast("binary")).alias("text_crc")]


def signatures(docs: DataFrame, width: int, count: int) -> DataFrame:
    """Set size, a 128-bit name of the set, and ``count`` band hashes in each collection of each document (null if it has no words)."""

    def sign(batches):
        for batch in batches:
            sizes, names, bands = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_hashes(shingles, count) if len(shingles) else None)
            kept = [batch.column(i) for i in range(3)]
            made = [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(kept + made, ["row_id", "text_hash", "text_crc", "n_shingles", "set_name", "bands"])

    rows = docs.select("row_id", "text_hash", "text_crc", "text")
    kind = docs.schema["row_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"row_id {kind}, text_hash long, text_crc long, n_shingles long, set_name binary, bands array<long>")


def _meeting(work: Workspace, nodes: DataFrame, count: int) -> DataFrame:
    """Groups of nodes with a common table key: ``node``, ``key``, ``blocks`` (into how many the group is cut), ``bin`` (where it is compared).

    Keys with the same nodes make one group. Groups with the same first node are mostly
    copies of one text, so they are compared in one place, as far as a task can hold them.
    """
    # Only documents that meet another in both collections can meet one in a table.
    for half in (0, count):
        keys = nodes.select("node", F.explode(F.slice("bands", half + 1, count)).alias("key"))
        shared = work.save(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
        found = flag_likely(keys, F.col("key"), shared, F.col("key")).where("likely").join(shared, "key", "left_semi")
        nodes = work.save(nodes.join(found.select("node").distinct(), "node"))
    first, second = F.slice("bands", 1, count), F.slice("bands", count + 1, count)
    tables = F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))
    keys = nodes.select("node", "n_shingles", F.explode(tables).alias("key"))

    groups = keys.groupBy("key").agg(
        F.min("node").alias("first"), F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.bit_xor(F.xxhash64("node")).alias("nodes")
    )
    groups = groups.where("n > 1").groupBy("first", "n", "shingles", "nodes").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.greatest(F.col("shingles") / BLOCK_SHINGLES, F.col("n") / BLOCK_DOCUMENTS)).cast("int")
    groups = work.save(groups.select("key", "first", "shingles", blocks.alias("blocks")))
    whole = groups.where("blocks = 1").groupBy("first").agg(F.sum("shingles").alias("all_shingles"))
    bins = (groups.where("blocks = 1").agg(F.sum("shingles")).first()[0] or 0) // BIN_SHINGLES + 1
    parts = F.ceil(F.col("all_shingles") / BIN_SHINGLES)
    shared_bin = F.when(parts > 1, F.xxhash64("first", F.pmod("key", parts))).otherwise(F.pmod(F.xxhash64("first"), F.lit(bins)))
    groups = work.save(groups.join(whole, "first", "left").select("key", "blocks", shared_bin.alias("bin")))
    return flag_likely(keys.select("node", "key"), F.col("key"), groups, F.col("key")).where("likely").drop("likely").join(groups, "key")


def _confirmed(work: Workspace, docs: DataFrame, meeting: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between nodes, found by comparing all that share a table key, on full sets wherever minhashes allow a link.

    A large group is cut into blocks, and every two blocks meet in one place.
    A text is sent once to each place where it is compared.
    """
    members = meeting.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.expr("filter(sequence(0, blocks - 1), x -> x != block OR blocks = 1)")))
    pair = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    members = members.select("node", pair.alias("pair"), F.when(F.col("blocks") > 1, pair).otherwise(F.col("bin")).alias("bin"))
    members = members.groupBy("bin", "node").agg(F.collect_list("pair").alias("pairs"))
    # The row chosen for a node names its text; copies of the text are not looked up.
    keys = ["row_id", "text_hash", "text_crc"]
    wanted = nodes.join(meeting.select("node").distinct(), "node")
    wanted = work.save(wanted.select("node", *[F.col(k).alias(f"own_{k}") for k in keys]))
    same = " AND ".join(f"{k} <=> own_{k}" for k in keys)
    likely = flag_likely(docs, F.col("text_hash"), wanted, F.col("own_text_hash")).where("likely")
    texts = likely.join(wanted, F.expr(same)).select("node", "text").dropDuplicates(["node"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("node").combine_chunks()
        nodes, lists = group["node"].to_numpy(), group["pairs"].combine_chunks()
        sets = [shingle_set(text.as_py(), width) for text in group["text"]]
        pairs, owners = lists.flatten().to_numpy(), np.repeat(np.arange(len(sets)), lists.value_lengths().to_numpy())
        order = np.argsort(pairs, kind="stable")
        roots = linked_groups(sets, np.split(owners[order], np.flatnonzero(np.diff(pairs[order])) + 1), percent)
        far = roots != np.arange(len(sets))
        return pa.table({"node": nodes[far], "root": nodes[roots[far]]})

    return members.join(texts, "node").groupBy("bin").applyInArrow(compare, "node long, root long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words stand between ASCII white space, with A-Z in lower case. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that can
    be reached over links), ``first_copy``, true for one row of each group, and
    two checksums of the text, ``text_hash`` and ``text_crc``.
    Texts that are null or have no words are linked with nothing. Repeated rows
    are copies of each other, and one of them is the first. Null ids count last.
    Other columns are ignored; an empty table gives no rows.

    Documents with equal sets are one node. All nodes that share a table key are
    compared, and every link is confirmed on full sets. Texts are shuffled only for that.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark)
    text = F.col("text").cast("binary")
    docs = docs.select(F.col("doc_id").alias("row_id"), *text_checksums("text"), text.alias("text"))
    bands = bands_for(percent)
    signed = work.save(signatures(docs, width, bands))

    row = F.struct("row_id", "text_hash", "text_crc", "n_shingles", "bands")
    nodes = signed.where("set_name IS NOT NULL").groupBy("set_name").agg(F.min(row).alias("row"))
    nodes = work.save(nodes.select("set_name", F.monotonically_increasing_id().alias("node"), "row.*"))
    meeting = work.save(_meeting(work, nodes.select("node", "n_shingles", "bands"), bands))
    roots = connected_components(work, work.save(_confirmed(work, docs, meeting, nodes, width, percent)))

    groups = nodes.select("set_name", "node").join(roots, "node", "left").select(F.col("set_name").alias("name"), F.coalesce("root", "node").alias("group"))
    rows = signed.select("row_id", "text_hash", "text_crc", "n_shingles", "set_name", F.monotonically_increasing_id().alias("place"))
    rows = work.save(rows.join(groups, F.col("set_name") == F.col("name"), "left").drop("set_name", "name"))
    order = F.struct(F.col("row_id").isNull(), F.col("row_id"), F.col("place"))
    firsts = rows.where("group IS NOT NULL").groupBy("group").agg(F.min(order).alias("first"))
    firsts = firsts.select("group", F.col("first.row_id").alias("component_id"), F.col("first.place").alias("first_place"))
    found = rows.join(firsts, "group", "left")
    return found.select(
        F.col("row_id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("group").isNull(), F.col("row_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("group").isNull() | (F.col("place") == F.col("first_place"))).alias("first_copy"),
        "text_hash",
        "text_crc",
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group that :func:`near_duplicate_groups` finds, with all columns of ``docs``.

    It is the one with the smallest ``doc_id``. Documents without words stay.
    Rows that repeat an id and its text are one document.
    """
    kept = near_duplicate_groups(docs, width, percent).where("first_copy").select(F.col("doc_id").alias("kept_id"), "text_hash", "text_crc").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), *[c.alias(f"own_{i}") for i, c in enumerate(text_checksums("text"))])
    same = "own_id <=> kept_id AND own_0 = text_hash AND own_1 <=> text_crc"
    found = rows.join(kept, F.expr(same), "left_semi")
    return found.dropDuplicates(["own_id", "own_0", "own_1"]).select("doc.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85 on three-word shingles."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
