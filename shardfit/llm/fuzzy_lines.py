"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus."""

from __future__ import annotations

import string
from functools import cache
from operator import ne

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

# Shorter lines are greetings, headings and the like; they repeat by chance and stay.
MIN_WORDS = 5
# Share of words that must agree in place, by edit distance over words.
MIN_SIMILARITY = 0.9
# Buckets in which words and word pairs are counted.
PAIR_BUCKETS = 1 << 20
# Bits of a SimHash, and how many may differ between two lines that are then compared word by word. At a similarity
# of MIN_SIMILARITY about 20 differ, with a standard deviation of 4.
HASH_BITS = 128
DIFFERENT_BITS = 44
# A word is told from others by one of so many letters, the characters from the second number on; so many tell the votes of words apart.
LETTERS, FIRST_LETTER = 1 << 20, 0x10000
VOTERS = 20_000
# Groups in which the words of a line are counted before it is compared word by word.
WORD_GROUPS = 128
# Lines compared at once, and rows that one task gets at a time.
BLOCK_LINES = 1000
BIN_ROWS = 20_000
# Text described at once.
GROUP_BYTES = 250_000
# Digits count as one digit, and ASCII punctuation not at all.
_NORMAL = bytes(ord("0") if 0x30 <= i < 0x3A else i for i in range(256))
_PUNCTUATION = string.punctuation.encode()


def normal_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words without case, punctuation and the values of digits; each word's line, over all texts; each text's first line."""
    plain = [t.decode("utf-8", "replace").lower().encode().translate(_NORMAL, _PUNCTUATION) for t in texts]
    whole = b"\n".join(plain)
    hashes, starts = word_hashes(whole)
    lines = np.searchsorted(np.flatnonzero(np.frombuffer(whole, np.uint8) == ord("\n")), starts)
    return hashes, lines, np.cumsum([0] + [t.count(b"\n") + 1 for t in plain[:-1]])


def features(hashes: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Hashes that also tell a line's first "the" from its second, so that repeats count as often as they stand."""
    names = mixed(hashes + lines.astype(np.uint64))
    order = np.argsort(names, kind="stable")
    places = np.arange(len(names))
    new = np.diff(names[order], prepend=~names[order[:1]]) != 0
    occurrence = np.empty(len(names), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return mixed(hashes + occurrence)


def allowed_edits(longest):
    """Words that may differ between two similar lines, the longer of which has ``longest``."""
    return np.floor(round(1 - MIN_SIMILARITY, 6) * longest).astype(np.int64)


def word_pairs(hashes: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every two neighbouring words of a line, the bucket in which it is counted, and its line."""
    inside = lines[1:] == lines[:-1]
    pairs = mixed(mixed(hashes[:-1]) + hashes[1:])[inside]
    return pairs, (pairs % np.uint64(PAIR_BUCKETS)).astype(np.int64), lines[1:][inside]


def letter_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of words by their letters' numbers."""
    return mixed(letters.astype(np.uint64) + np.uint64(1))


def pair_keys(hashes: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all lines, one after the other, and where each line's begin (and the last one's end).

    An edit of a word changes at most two word pairs. Of lines that are ``k`` edits
    apart, neither has more than ``2 * k`` pairs that the other lacks, so the first
    ``2 * k + 1`` pairs of both, in any order common to all lines, have one in
    common. The order puts rare pairs of rare words first (``ranks`` by bucket), which few lines share.
    """
    sizes = np.diff(np.append(starts, len(hashes)))
    pairs, buckets, lines = word_pairs(hashes, np.repeat(np.arange(len(sizes)), sizes))
    single = ranks[(hashes % np.uint64(PAIR_BUCKETS)).astype(np.int64)]
    inside = np.ones(len(hashes), bool)
    inside[starts] = False
    places = np.flatnonzero(inside)
    common = 2 * ranks[buckets] + single[places] + single[places - 1]
    keys = (common.astype(np.uint64) << np.uint64(56)) | (features(pairs, lines) >> np.uint64(8))
    order = np.lexsort((keys, lines))
    edits = allowed_edits(np.floor(sizes / MIN_SIMILARITY + 1e-6))
    wanted = np.where(edits > 0, np.minimum(2 * edits + 1, sizes - 1), 0)
    first = np.cumsum(sizes - 1) - (sizes - 1)
    taken = np.arange(len(order)) - first[lines] < wanted[lines]
    return keys[order][taken].view(np.int64), np.append(0, np.cumsum(wanted))


@cache
def _votes(counter: type) -> np.ndarray:
    """Each letter's vote for each bit, a counter per bit; eight bytes of counters are added up as one number."""
    signs = np.random.default_rng(7).choice(np.array([-1, 1], np.int16), (VOTERS, HASH_BITS))
    return (signs > 0).astype(counter).view(np.uint64)


def sim_hashes(lines: list[str]) -> np.ndarray:
    """The SimHash of every line (a letter per word): each bit is the majority of its words' votes."""
    found = [np.empty((0, HASH_BITS // 64), np.uint64)]
    for part in (lines[start : start + 100] for start in range(0, len(lines), 100)):
        letters = np.frombuffer("".join(part).encode("utf-32-le"), "<u4")
        sizes = np.array([len(line) for line in part])
        # No counter may overflow into the next.
        counter = next(kind for kind in (np.uint8, np.uint16, np.uint64) if sizes.max() <= np.iinfo(kind).max)
        votes = np.add.reduceat(_votes(counter)[letters % VOTERS], np.cumsum(sizes) - sizes, axis=0).view(counter)
        found.append(np.packbits(votes > sizes[:, None] // 2, axis=1).view(np.uint64))
    return np.concatenate(found)


def word_counts(lines: list[str]) -> np.ndarray:
    """How often each line (a letter per word) has the words of each of WORD_GROUPS groups."""
    letters = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    places = np.repeat(np.arange(len(lines)) * WORD_GROUPS, [len(line) for line in lines]) + letters % WORD_GROUPS
    return np.bincount(places, minlength=len(lines) * WORD_GROUPS).astype(np.int32).reshape(-1, WORD_GROUPS)


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether so many edits turn one line (a letter per word) into the other.

    For each number of edits and each shift between the lines, only the furthest place that
    they reach together is kept (Ukkonen, 1985), so the work grows with the edits and not with the lines' lengths.
    """
    if sum(map(ne, a, b)) + abs(len(a) - len(b)) <= edits:
        return True
    shift = len(b) - len(a)
    if abs(shift) > edits:
        return False
    # Lines that end differently, so that no place is past the end.
    a, b = a + "\0", b + "\1"
    last, size, middle = len(a) - 1, len(b), edits + 1
    reached = [-2] * (2 * middle + 1)
    reached[middle] = -1
    for left in range(edits, -1, -1):
        further = [-2] * len(reached)
        # Shifts that the edits made can reach, and from which those left lead to the lines' ends.
        for by in range(max(left - edits, shift - left), min(edits - left, shift + left) + 1):
            at = middle + by
            place = max(reached[at] + 1, reached[at - 1], reached[at + 1] + 1)
            if 0 <= place <= last and place + by < size:
                while a[place] == b[place + by]:
                    place += 1
                further[at] = place
        if further[middle + shift] == last:
            return True
        reached = further
    return False


def linked_lines(lines: list[str], places: np.ndarray | None = None, groups: np.ndarray | None = None) -> np.ndarray:
    """For each line (a letter per word), the first one that it reaches over similar lines.

    All pairs within a group count: ``groups`` (in order) has the group of each of
    ``places``, which are numbers of lines. By default all lines are one group. Members are compared with
    the next one of their group, then with the one after it, and so on, for all
    groups at once. Passed over are pairs that are already connected, whose SimHashes are far apart, or of which one
    line has more words that the other lacks than may be edited.
    """
    places = np.arange(len(lines)) if places is None else places
    groups = np.zeros(len(places)) if groups is None else groups
    hashes, counts, sizes, roots = sim_hashes(lines), word_counts(lines), np.array([len(line) for line in lines]), np.arange(len(lines))
    firsts, step = np.arange(len(places)), 1
    while True:
        firsts = firsts[: np.searchsorted(firsts, len(places) - step)]
        firsts = firsts[groups[firsts] == groups[firsts + step]]
        if not len(firsts):
            return roots
        a, b = places[firsts], places[firsts + step]
        apart = roots[a] != roots[b]
        a, b = a[apart], b[apart]
        edits = allowed_edits(np.maximum(sizes[a], sizes[b]))
        near = (np.bitwise_count(hashes[a] ^ hashes[b]).sum(axis=1) <= DIFFERENT_BITS) & (abs(sizes[a] - sizes[b]) <= edits)
        a, b, edits = a[near], b[near], edits[near]
        near = abs(counts[a] - counts[b]).sum(axis=1) + abs(sizes[a] - sizes[b]) <= 2 * edits
        for i, j, most in zip(a[near].tolist(), b[near].tolist(), edits[near].tolist()):
            if roots[i] != roots[j] and within_edits(lines[i], lines[j], most):
                roots[roots == max(roots[i], roots[j])] = min(roots[i], roots[j])
        step += 1


def _pair_ranks(nodes: DataFrame) -> np.ndarray:
    """How common the words and word pairs of each bucket are among all different lines, as a power of two."""

    def count(batches):
        counts = np.zeros(PAIR_BUCKETS, np.int64)
        for batch in batches:
            lines = batch.column("letters").to_pylist()
            hashes = letter_hashes(np.frombuffer(b"".join(lines), "<u4") - np.uint32(FIRST_LETTER))
            _, pairs, _ = word_pairs(hashes, np.repeat(np.arange(len(lines)), [len(line) // 4 for line in lines]))
            words = (hashes % np.uint64(PAIR_BUCKETS)).astype(np.int64)
            counts += np.bincount(np.concatenate([pairs, words]), minlength=PAIR_BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    found = nodes.select("letters").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 1")
    found = found.select(F.col("bucket").cast("int"), F.log2("n").cast("byte").alias("rank")).toArrow()
    ranks = np.zeros(PAIR_BUCKETS, np.uint8)
    ranks[found["bucket"].to_numpy()] = found["rank"].to_numpy()
    return ranks


def _described_lines(docs: DataFrame) -> DataFrame:
    """A row per line of at least MIN_WORDS words: where it stands, its name, its words as letters (UTF-32)."""

    def describe(batches):
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch.column("text")]
            parts = np.cumsum([len(t) for t in texts]) // GROUP_BYTES
            for first, last in zip(*(np.searchsorted(parts, np.unique(parts), side) for side in ("left", "right"))):
                yield table(batch.slice(first, last - first), texts[first:last])

    def table(batch, texts):
        hashes, lines, first_lines = normal_words(texts)
        numbers, sizes = np.unique(lines, return_counts=True)
        long = sizes >= MIN_WORDS
        in_long = np.repeat(long, sizes)
        hashes, lines = hashes[in_long], lines[in_long]
        numbers, ends = numbers[long], np.cumsum(sizes[long])
        starts = ends - sizes[long]
        rows = np.searchsorted(first_lines, numbers, "right") - 1
        letters = (FIRST_LETTER + hashes % np.uint64(LETTERS)).astype("<u4").tobytes()
        columns = [batch.column(i).take(pa.array(rows)) for i in range(3)]
        columns += [
            pa.array(numbers - first_lines[rows] + 1, pa.int32()),
            pa.array([xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(starts, ends)], pa.binary()),
            pa.array([letters[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "check", "line", "name", "letters"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key long, check long, line int, name binary, letters binary"
    return docs.select("doc_id", "key", "check", "text").mapInArrow(describe, schema)


def _keys(nodes: DataFrame, ranks: np.ndarray) -> DataFrame:
    """A row per node and key."""

    def find(batches):
        for batch in batches:
            for part in (batch.slice(start, BLOCK_LINES) for start in range(0, batch.num_rows, BLOCK_LINES)):
                lines = part.column("letters").to_pylist()
                letters = np.frombuffer(b"".join(lines), "<u4") - np.uint32(FIRST_LETTER)
                starts = np.cumsum([0] + [len(line) // 4 for line in lines[:-1]])
                keys, key_starts = pair_keys(letter_hashes(letters), starts, ranks)
                nodes = np.repeat(part.column("node").to_numpy(), np.diff(key_starts))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(keys)], ["node", "key"])

    return nodes.select("node", "letters").mapInArrow(find, "node long, key long")


def _similar(work: Workspace, nodes: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Links between different lines that pass the edit distance, from comparing all lines that share a key.

    The lines of a common key are cut into blocks, and every two blocks meet in one
    group. Lines that share several keys with the same others are compared once.
    """
    keys = work.save(_keys(nodes, ranks))
    groups = keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
    groups = work.save(groups.groupBy("n", "members").agg(F.min("key").alias("key")).select("key", "n"))
    meeting = flag_likely(keys, F.col("key"), groups, F.col("key")).where("likely").select("node", "key")
    members = work.save(meeting.join(groups, "key"))
    work.drop(keys, groups)

    bins = members.count() // BIN_ROWS + 1
    dealt = members.withColumn("blocks", F.ceil(F.col("n") / BLOCK_LINES).cast("int"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("filter(sequence(0, blocks - 1), x -> x != block OR blocks = 1)")))
    pair = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    dealt = dealt.select("node", pair.alias("pair"), F.when(F.col("blocks") > 1, pair).otherwise(F.pmod(pair, F.lit(bins))).alias("bin"))

    def compare(group: pa.Table) -> pa.Table:
        order = np.lexsort((group["node"].to_numpy(), group["pair"].to_numpy()))
        nodes, firsts, places = np.unique(group["node"].to_numpy()[order], return_index=True, return_inverse=True)
        lines = [line.decode("utf-32-le") for line in group["letters"].take(pa.array(order[firsts])).to_pylist()]
        roots = linked_lines(lines, places, group["pair"].to_numpy()[order])
        far = roots != np.arange(len(nodes))
        return pa.table({"node": nodes[far], "root": nodes[roots[far]]})

    spelled = flag_likely(nodes.select("node", "letters"), F.col("node"), members, F.col("node")).where("likely").drop("likely")
    links = work.save(dealt.join(spelled, "node").groupBy("bin").applyInArrow(compare, "node long, root long"))
    work.drop(members)
    return links


def _place() -> Column:
    """Where a line stands, in the order in which occurrences are kept."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "line")


def _without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts.to_pylist(), repeated.to_pylist()):
        gone = set(gone or ())
        out.append(text if text is None else "\n".join(line for i, line in enumerate(text.split("\n"), 1) if i not in gone))
    return pa.array(out, pa.string())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep one occurrence of every group of equal or similar lines in ``docs`` (``doc_id``, ``text``).

    Lines of fewer than ``MIN_WORDS`` words always stay, also exact copies. Others
    are compared without case, punctuation and the values of digits. Equal
    ones are one node; nodes are linked if nine tenths of their words agree by edit
    distance, and every such pair is found. Of each connected group the occurrence in
    the smallest ``doc_id``, and there the first, stays; a null id counts last.

    Returns ``doc`` (the input row, whatever its columns), ``clean_text`` and
    ``repeated`` (numbers of the lines left out, from 1; null if there are none).
    Null texts stay null. Rows that repeat in full are one document and are
    treated alike. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark)
    rows = docs.select(F.struct("*").alias("doc")).select("doc", F.col("doc.doc_id").alias("doc_id"), F.col("doc.text").alias("text"))
    rows = rows.withColumns({"key": F.xxhash64("doc_id", "text"), "check": F.crc32(F.col("text").cast("binary"))})
    texts = rows.withColumn("text", F.col("text").cast("binary"))
    lines = work.save(_described_lines(texts))

    nodes = lines.groupBy("name").agg(F.min(F.struct(_place().alias("place"), "letters")).alias("found"), F.count("*").alias("n"))
    nodes = work.save(nodes.select("name", F.monotonically_increasing_id().alias("node"), "found.*", "n"))
    # From here on the nodes have the letters.
    described, lines = lines, work.save(lines.drop("letters"))
    work.drop(described)
    roots = connected_components(work, _similar(work, nodes, _pair_ranks(nodes)))
    roots = work.save(roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct()))
    # Most lines stand in one place and are like no other, so they go no further.
    nodes = flag_likely(nodes, F.col("node"), roots, F.col("node")).where("n > 1 OR likely").select("name", "node", "place")
    nodes = work.save(nodes.join(roots, "node", "left").select("name", "place", F.coalesce("root", "node").alias("group")))
    firsts = nodes.groupBy("group").agg(F.min("place").alias("kept"))
    kept = work.save(nodes.join(firsts, "group").select("name", "kept"))
    repeated = flag_likely(lines, F.col("name"), kept, F.col("name")).where("likely")
    repeated = repeated.select("name", "key", "check", "line", _place().alias("place")).join(kept, "name").where("place != kept")
    repeated = work.save(repeated.groupBy("key", "check").agg(F.sort_array(F.collect_set("line")).alias("repeated")))
    work.drop(lines)
    rows = flag_likely(rows, F.col("key"), repeated, F.col("key"))
    touched = rows.where("likely").drop("doc_id", "text").join(repeated, ["key", "check"], "left").select("doc", "repeated")
    found = touched.unionByName(rows.where("NOT likely").select("doc", F.lit(None).cast("array<int>").alias("repeated")))
    shortened = F.arrow_udf(_without, "string")(F.when(F.col("repeated").isNotNull(), F.col("doc.text")), F.col("repeated"))
    return found.select("doc", F.when(F.col("repeated").isNull(), F.col("doc.text")).otherwise(shortened).alias("clean_text"), "repeated")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that an earlier place in the corpus already has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs)
    return cleaned.select("doc.doc_id", F.col("clean_text").alias("text"), F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated_lines"))
