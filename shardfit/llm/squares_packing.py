"""Packing documents into fixed-length training sequences by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm.storage import Workspace
from shardfit.llm.tokens import encoder, tokenizer_definition
from shardfit.session import ship_package

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces packed together by one task. Each group leaves at most a sequence or so
# part empty, and holds a few bytes per piece.
PIECES_PER_GROUP = 40_000


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for every piece.

    Let N(g) be the number of open sequences with g free places. A piece goes
    where the sum of all N(g) squared becomes smallest, which keeps gaps of many
    sizes at hand; among equals it takes the tightest. Pieces come in order of
    decreasing length, and a sequence is opened only when none has room.
    """
    counts = np.zeros(capacity + 1, np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps = np.flatnonzero(counts[size:]) + size
        if len(gaps):
            # Moving a sequence from gap g to g - size changes the sum by
            # 2 (N(g - size) - N(g) + 1), or by 1 - 2 N(g) when it becomes full.
            change = 2 * (counts[gaps - size] - counts[gaps] + 1)
            if gaps[0] == size:
                change[0] = 1 - 2 * counts[size]
            gap = int(gaps[change.argmin()])
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, number = capacity, opened
            opened += 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_by_gap[gap - size].append(number)
    return sequence, offset


def cut_documents(docs: DataFrame, definition, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of each document: its place in the document, length and checksum of ids."""
    end = np.array([end_id], "<u2").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.frombuffer(words.encode(text.as_py()) + end, "<u2").astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part.tobytes()))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (starts, lengths, sums)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_by_squares(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Place every document (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; only one longer than a sequence is
    cut, into full pieces and a rest. Returns a row per piece: ``doc_id``,
    ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian uint32), ``sequence_id`` and
    ``offset``. A null text is empty, so the document is its end token; repeated
    rows are packed as often as they come; other columns are ignored; an empty
    table gives no rows.

    Texts are read once, where they lie. Only the pieces' numbers are shuffled,
    dealt evenly into groups that are packed apart from each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    stored = Workspace(spark).save(cut_documents(docs, tokenizer_definition(spark, tokenizer_path), capacity, end_id))
    groups = max(1, round(stored.count() / pieces_per_group))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            pieces = pa.Table.from_batches(batches)
            sequence, offset = place_pieces(pieces["length"].to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 32
            pieces = pieces.append_column("sequence_id", pa.array(sequence))
            yield from pieces.append_column("offset", pa.array(offset)).to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.schema.fields)
    return stored.repartition(groups).mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_by_squares(spark.read.parquet(f"{folder}/documents.parquet"))
