"""Hard negatives: the rows of other labels that score almost as high as an anchor's positives.

Rows are indexed in a multiway tree. A node has split points, and each row goes down
to the nearest one. Every split point also stores the range of its distances to the
rows of each sibling's subtree. A window of scores around an anchor is a ring of distances
(an annulus), and a subtree is left out if a split point's range shows that no row of it
can lie in the ring.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfit.llm.maxscore import scaled_integers
from shardfit.llm.storage import Workspace
from shardfit.session import ship_package

# The tree is grown on this many rows at most; all rows are then placed in it.
SAMPLE_ROWS = 8192
FAN = 16
# Rows of a leaf and anchors that one task compares.
PART_ROWS = 4096
PART_ANCHORS = 4096
# Sample rows a leaf must have for a further split.
LEAF_SAMPLE = 32
# Distances are rounded; rings are widened by this share.
SLACK = 1e-9
LOWEST, HIGHEST = -(1 << 62), 1 << 62
# Anchors that are sent to their leaves at once.
ROUTED = 512
ROW = "vec_id long, label int, vector array<long>"
WINDOWS = "windows array<struct<name: long, low: long, high: long>>"


@dataclass
class Tree:
    """Nodes of split points. A child is a node's number, or ``~leaf`` with a leaf's number."""

    points: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    ranges: list[np.ndarray] = field(default_factory=list)  # least and largest distance of split point i to subtree j
    root: int = ~0
    leaves: int = 1
    largest: float = 0.0  # largest squared length of a row


def _split_points(rows: np.ndarray, fan: int) -> np.ndarray:
    """Up to ``fan`` rows that are far from each other; one if all rows are equal."""
    chosen = [0]
    nearest = _distances(rows, rows[:1])[:, 0]
    while len(chosen) < fan and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of every row of ``a`` to every row of ``b``."""
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def grow(sample: np.ndarray, leaf_rows: int) -> Tree:
    """A tree whose leaves hold at most ``leaf_rows`` rows of the sample, unless they are equal."""
    tree = Tree(leaves=0)

    def add(rows: np.ndarray) -> int:
        points = _split_points(rows, min(FAN, len(rows) // leaf_rows + 1))
        if len(points) < 2:
            tree.leaves += 1
            return ~(tree.leaves - 1)
        number = len(tree.points)
        tree.points.append(points)
        tree.children.append([])
        nearest = _distances(rows, points).argmin(axis=1)
        tree.children[number] = [add(rows[nearest == j]) for j in range(len(points))]
        return number

    tree.root = add(sample)
    return tree


def descend(tree: Tree, rows: np.ndarray):
    """Yields for every node and leaf its number, the rows in it, their distances to its split points and the nearest one."""
    waiting = [(tree.root, np.arange(len(rows)))]
    while waiting:
        node, own = waiting.pop()
        if node < 0 or not len(own):
            yield node, own, None, None
            continue
        distances = _distances(rows[own], tree.points[node])
        nearest = distances.argmin(axis=1)
        yield node, own, distances, nearest
        waiting += [(child, own[nearest == j]) for j, child in enumerate(tree.children[node])]


def leaves_in_rings(tree: Tree, anchors: np.ndarray, owners: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an anchor and a leaf that may hold a row in one of the anchor's rings.

    Ring ``w`` lies around ``anchors[owners[w]]``, between ``inner[w]`` and ``outer[w]``.
    """
    found = []
    waiting = [(tree.root, np.arange(len(owners)))]
    while waiting:
        node, rings = waiting.pop()
        if node < 0:
            found += [(a, ~node) for a in np.unique(owners[rings])]
            continue
        distances = _distances(anchors, tree.points[node])[owners[rings]]
        possible = np.ones((len(rings), len(tree.children[node])), bool)
        for i, (least, largest) in enumerate(tree.ranges[node]):
            from_point = distances[:, i]
            farthest = from_point + outer[rings]
            closest = np.maximum(from_point - outer[rings], inner[rings] - from_point)
            possible &= (farthest[:, None] >= least) & (closest[:, None] <= largest)
        waiting += [(child, rings[possible[:, j]]) for j, child in enumerate(tree.children[node]) if possible[:, j].any()]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _no_ranges(tree: Tree) -> list[np.ndarray]:
    """For every node, an array by split point, end of the range and subtree, in which nothing has been measured."""
    return [np.repeat([[[np.inf], [-np.inf]]], len(p), axis=0).repeat(len(p), axis=2) for p in tree.points]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; one that is shorter than the longest ends in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(column), width))
    out[np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]] = column.flatten().to_numpy()
    return out


def _lifted(matrix: np.ndarray, largest: float) -> np.ndarray:
    """Rows with one more component that makes them all equally long, so that scores and distances to an anchor agree in order."""
    return np.column_stack([matrix, np.sqrt(np.maximum(largest - (matrix * matrix).sum(axis=1), 0))])


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores, ties to the smaller id."""
    if len(scores) > top:
        near = np.flatnonzero(scores >= np.partition(scores, -top)[-top])
        return near[np.lexsort((ids[near], -scores[near]))[:top]]
    return np.lexsort((ids, -scores))


class RangeTree:
    """All rows of a table, placed in the leaves of a :class:`Tree` and stored with them."""

    def __init__(self, work: Workspace, rows: DataFrame):
        """``rows``: ``vec_id`` (no value twice), ``label`` and ``vector``, none of them null."""
        self.work = work
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        n, width, largest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(squares)).first()
        self.width = width or 0
        # A draw by the id's hash takes about SAMPLE_ROWS rows, so few are sorted for the limit.
        draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
        drawn = rows.where(draw <= F.lit(int(min(1.0, 1.1 * SAMPLE_ROWS / max(n, 1)) * (1 << 30))))
        sample = drawn.orderBy(draw, "vec_id").limit(SAMPLE_ROWS).toArrow()
        self.sample = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["vector"], self.width)
        self.tree = Tree()
        if n:
            leaf_rows = max(LEAF_SAMPLE, PART_ROWS * sample.num_rows // (2 * n))
            self.tree = grow(_lifted(self.sample[2], largest), leaf_rows)
            self.tree.largest = largest
        self.rows = work.save(self._placed(rows))
        sizes = self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
        self.parts = rows.sparkSession.createDataFrame(sizes.collect(), "leaf int, parts int")
        self.tree.ranges = self._ranges()

    def _placed(self, rows: DataFrame) -> DataFrame:
        tree, width = self.tree, self.width

        def place(batches):
            for batch in batches:
                leaf = np.zeros(batch.num_rows, np.int32)
                for node, own, _, _ in descend(tree, _lifted(_matrix(batch.column("vector"), width), tree.largest)):
                    if node < 0:
                        leaf[own] = ~node
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

        return rows.select("vec_id", "label", "vector").mapInArrow(place, f"{ROW}, leaf int")

    def _ranges(self) -> list[np.ndarray]:
        """The least and the largest distance of all rows of each subtree to each split point."""
        tree, width = self.tree, self.width

        def measure(batches):
            ranges = _no_ranges(tree)
            for batch in batches:
                for node, _, distances, nearest in descend(tree, _lifted(_matrix(batch.column("vector"), width), tree.largest)):
                    for j in np.unique(nearest) if distances is not None else ():
                        own, known = distances[nearest == j], ranges[node]
                        known[:, 0, j] = np.minimum(known[:, 0, j], own.min(axis=0))
                        known[:, 1, j] = np.maximum(known[:, 1, j], own.max(axis=0))
            for node, known in enumerate(ranges):
                i, j = np.nonzero(np.isfinite(known[:, 0]))
                columns = [np.full(len(i), node), i, j, known[i, 0, j], known[i, 1, j]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "i", "j", "least", "largest"])

        found = self.rows.select("vector").mapInArrow(measure, "node long, i long, j long, least double, largest double")
        found = found.groupBy("node", "i", "j").agg(F.min("least").alias("least"), F.max("largest").alias("largest"))
        ranges = _no_ranges(tree)
        for node, i, j, least, largest in found.collect():
            ranges[node][i, :, j] = least, largest
        return ranges

    def _routed(self, anchors: DataFrame, top: int, same_label: bool) -> DataFrame:
        """A row for each anchor and each leaf that one of its windows reaches.

        The sample's rows are candidates too. If ``top`` of them lie in a window,
        worse scores can't matter, and the window becomes narrower.
        """
        tree, width, (ids, labels, sample) = self.tree, self.width, self.sample

        def narrowed(scores, low, high):
            inside = scores[(scores >= low) & (scores <= high)]
            return low if len(inside) < top else int(np.partition(inside, -top)[-top])

        def route(batches):
            for batch in (whole.slice(start, ROUTED) for whole in batches for start in range(0, whole.num_rows, ROUTED)):
                vectors = _matrix(batch.column("vector"), width)
                own, label = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                offsets, flat = batch.column("windows").offsets.to_numpy(), batch.column("windows").flatten()
                owners = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
                low, high = flat.field("low").to_numpy(), flat.field("high").to_numpy()
                scores = np.where(((label[:, None] == labels) == same_label) & (own[:, None] != ids), vectors @ sample.T, np.inf)
                low = np.array([narrowed(scores[a], *window) for a, *window in zip(owners, low, high)], np.int64)
                # The squared distance of an anchor to a lifted row is a constant less twice the score.
                squares = ((vectors * vectors).sum(axis=1) + tree.largest)[owners]
                inner, outer = (np.sqrt(np.maximum(squares - 2.0 * bound, 0)) for bound in (high, low))
                lifted = np.column_stack([vectors, np.zeros(len(vectors))])
                who, leaf = leaves_in_rings(tree, lifted, owners, inner * (1 - SLACK) - SLACK, outer * (1 + SLACK) + SLACK)
                windows = pa.StructArray.from_arrays([flat.field("name"), pa.array(low), pa.array(high)], ["name", "low", "high"])
                columns = [*batch.columns[:3], pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), windows)]
                for piece in (slice(start, start + ROUTED) for start in range(0, len(who), ROUTED)):
                    taken = [c.take(pa.array(who[piece])) for c in columns]
                    yield pa.RecordBatch.from_arrays([*taken, pa.array(leaf[piece], pa.int32())], ["vec_id", "label", "vector", "windows", "leaf"])

        return anchors.select("vec_id", "label", "vector", "windows").mapInArrow(route, f"{ROW}, {WINDOWS}, leaf int")

    def search(self, anchors: DataFrame, top: int, same_label: bool) -> DataFrame:
        """The ``top`` rows in every score window of every anchor, of the anchor's label or of all others.

        ``anchors`` has a row's columns and ``windows``, an array of structs of a
        ``name`` (long) and the bounds ``low`` and ``high``, which belong to the window.
        Returns ``anchor_id``, ``name``, ``rank``, ``vec_id`` and ``score``. No anchor is its own partner.
        """
        width = self.width
        routed = self.work.save(self._routed(anchors, top, same_label))
        blocks = routed.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ANCHORS).cast("int").alias("blocks"))
        deal = F.broadcast(self.parts.join(blocks, "leaf").coalesce(1))
        each = lambda name, count: F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias(name)
        one = lambda name, count: F.pmod(F.xxhash64("vec_id"), count).cast("int").alias(name)
        asks = routed.join(deal, "leaf").select("leaf", each("part", "parts"), one("block", "blocks"), "vec_id", "label", "vector", "windows")
        rows = self.rows.join(deal, "leaf").select("leaf", one("part", "parts"), each("block", "blocks"), "vec_id", "label", "vector")

        def compare(asks: pa.Table, rows: pa.Table) -> pa.Table:
            found = [np.empty((0, 4), np.int64)]
            if asks.num_rows and rows.num_rows:
                ids, labels, matrix = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width).T
                vectors = _matrix(asks["vector"], width)
                for anchor, label, vector, windows in zip(asks["vec_id"].to_pylist(), asks["label"].to_pylist(), vectors, asks["windows"].to_pylist()):
                    scores = vector @ matrix
                    allowed = ((labels == label) == same_label) & (ids != anchor)
                    for window in windows:
                        inside = np.flatnonzero(allowed & (scores >= window["low"]) & (scores <= window["high"]))
                        inside = inside[_best(scores[inside], ids[inside], top)]
                        names = np.full((len(inside), 2), (anchor, window["name"]))
                        found.append(np.column_stack([names, ids[inside], scores[inside].astype(np.int64)]))
            return pa.table(list(np.concatenate(found).T), ["anchor_id", "name", "vec_id", "score"])

        keys = ["leaf", "part", "block"]
        found = asks.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(compare, "anchor_id long, name long, vec_id long, score long")
        place = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
        return found.select("anchor_id", "name", "rank", "vec_id", "score")


def _hundredth(product: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return ((product - F.pmod(product, F.lit(100))) / 100).cast("long")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels within a share of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (array of long); scores are
    inner products, exact up to 2**53. The positives are the ``positives`` best other rows of the
    anchor's label, the negatives the ``negatives`` best of other labels whose score
    is between ``low`` and ``high`` percent of the positive's. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null in any of the three columns take no part,
    missing components count as 0, and of rows that repeat an id only the one with
    the smallest label and vector counts. Other columns don't matter. An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    work = Workspace(vectors.sparkSession)
    found = vectors.select("vec_id", F.struct(F.col("label").cast("int").alias("label"), "vector", is_anchor.alias("asks")).alias("row"))
    found = found.where("vec_id IS NOT NULL AND row.label IS NOT NULL AND row.vector IS NOT NULL AND NOT exists(row.vector, x -> x IS NULL)")
    rows = work.save(found.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    tree = RangeTree(work, rows)
    anchors = rows.where("asks").drop("asks")

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("name"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    best = tree.search(anchors.withColumn("windows", everything), positives, same_label=True)
    best = work.save(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    score = F.col("positive_score")
    wanted = best.select(F.col("anchor_id").alias("vec_id"), window(F.col("positive_id"), _hundredth(score * low + 99), _hundredth(score * high)).alias("window"))
    wanted = wanted.where("window.low <= window.high").groupBy("vec_id").agg(F.collect_list("window").alias("windows"))
    near = tree.search(anchors.join(wanted, "vec_id"), negatives, same_label=False)
    near = near.select("anchor_id", F.col("name").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(best, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with every seventh label made wrong, as labels from a classifier are."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = table.select("vec_id", label.alias("label"), scaled_integers("embedding", 256).alias("vector"))
    return mine_hard_negatives(table, F.col("vec_id") % 100 == 0)
