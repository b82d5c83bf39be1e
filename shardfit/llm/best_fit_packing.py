"""Packed token-id matrices: best-fit-decreasing with a segment tree over free capacities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm.tokens import encoder, tokenizer_definition
from shardfit.session import ship_package

SEQUENCE_TOKENS = 2048
END_ID = 49407
PAD_ID = 0
# Tokens held in memory at once by a task, two bytes each.
BLOCK_TOKENS = 8_000_000
# Sequences filled less than this wait for the task's next block.
FULL_ENOUGH = 0.999


class FreeCapacities:
    """Segment tree over the numbers of free places 0..capacity; finds the tightest open sequence in O(log capacity)."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._count(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free places, row) of an open sequence with the fewest free places that hold ``size``."""
        node = size + self.leaves
        if not self.open[node]:
            # Climb to the first subtree to the right that holds an open sequence, then go down its left edge.
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return free, self.rows[free].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of the pieces in each sequence; longest pieces first, each to the tightest sequence with room."""
    tree, sequences = FreeCapacities(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = capacity, len(sequences)
            sequences.append([])
        free, row = found
        sequences[row].append(i)
        if free > lengths[i]:
            tree.add(free - lengths[i], row)
    return sequences


def pack_token_matrix(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    pad_id: int = PAD_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Token ids of every document (``doc_id``, ``text``), packed as rows of a matrix ``capacity`` wide.

    A document is its ids and ``end_id``. One longer than a row is cut into full
    pieces and a rest, none of it lost. Returns a row per sequence:

    - ``sequence_id``: unique, not consecutive;
    - ``input_ids``: ``capacity`` ids as little-endian uint16, filled up with ``pad_id``;
    - ``position_ids``: as many uint16, from 0 again at the start of each piece and of the filling;
    - ``cu_seqlens``: 0 and the running sum of the pieces' lengths, as variable-length attention takes it;
    - ``doc_ids``, ``piece_starts``: each piece's document and the number of its tokens before the piece.

    A null text is empty, so the document is its end token. Repeated rows are packed
    as often as they come, other columns are ignored, an empty table gives no rows.

    Nothing is shuffled: each task packs what it reads, a block of ``block_tokens``
    at a time, and passes pieces of part-filled sequences on to its next block.
    """
    if capacity > 1 << 16:
        raise ValueError("positions are stored in 16 bits; capacity can be 65,536 at most")
    spark = docs.sparkSession
    ship_package(spark)
    definition = tokenizer_definition(spark, tokenizer_path)
    end = np.array([end_id], "<u2").tobytes()
    width = 2 * capacity
    positions = np.arange(capacity, dtype="<u2").tobytes()
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["sequence_id", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "piece_starts"]

    def rows(sequences: list[list[tuple]], first: int, kind: pa.DataType) -> pa.RecordBatch:
        ids, places, sums, owners, starts = [], [], [], [], []
        for pieces in sequences:
            ends = np.cumsum([0] + [len(p[2]) // 2 for p in pieces])
            rest = capacity - int(ends[-1])
            ids.append(b"".join(p[2] for p in pieces) + np.full(rest, pad_id, "<u2").tobytes())
            places.append(b"".join(positions[: len(p[2])] for p in pieces) + positions[: 2 * rest])
            sums.append(ends.tolist())
            owners.append([p[0] for p in pieces])
            starts.append([p[1] for p in pieces])
        numbers = np.arange(first, first + len(sequences), dtype=np.int64)
        columns = [pa.array(numbers), pa.array(ids, pa.binary()), pa.array(places, pa.binary())]
        columns += [pa.array(sums, pa.list_(pa.int32())), pa.array(owners, pa.list_(kind)), pa.array(starts, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        made = TaskContext.get().partitionId() << 33
        held: list[tuple] = []
        tokens, kind = 0, None

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, tokens, made
            sequences = [[held[i] for i in s] for s in best_fit_decreasing([len(p[2]) // 2 for p in held], capacity)]
            full = [s for s in sequences if last or sum(len(p[2]) for p in s) >= FULL_ENOUGH * width]
            held = [] if last else [p for s in sequences if sum(len(p[2]) for p in s) < FULL_ENOUGH * width for p in s]
            tokens = sum(len(p[2]) for p in held) // 2
            for i in range(0, len(full), 1000):
                yield rows(full[i : i + 1000], made, kind)
                made += len(full[i : i + 1000])

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                held += [(doc_id, start // 2, ids[start : start + width]) for start in range(0, len(ids), width)]
                tokens += len(ids) // 2
                if tokens >= block_tokens:
                    yield from flush(last=False)
        if held:
            yield from flush(last=True)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(
        pack,
        f"sequence_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<{key}>, piece_starts array<long>",
    )


def token_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids, ready to be read as a training matrix."""
    return pack_token_matrix(spark.read.parquet(f"{folder}/documents.parquet"))
