"""Hard negatives: the best-scoring vectors of other labels within a window below each positive.

Vectors get one more number that makes them all equally long. The inner product with an anchor
then falls as the distance grows, so a ball around a vector bounds the scores of everything in it
from above and below. A cover tree is made of such balls, each level about half as wide as the one
above. A search opens the most promising ball first, passes over balls that lie outside all score
windows still open, and computes exact scores in the leaves.

The vectors are dealt into blocks with a tree each, and anchors into parts. A task holds one of
each, so its memory doesn't depend on the size of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from contrail.llm.vector_blocks import matrix, usable_vectors
from contrail.session import materialize

#: Vectors of a block, anchors that meet it at once, and vectors of a leaf.
BLOCK, ANCHORS, LEAF = 8192, 4096, 256
#: Each anchor has this many positives and each of them this many negatives.
POSITIVES, NEGATIVES = 5, 10
#: A negative scores at least and at most these percentages of its positive.
WINDOW = (30, 90)


@dataclass
class Node:
    """A ball around ``centre`` that holds its rows; either children or a leaf's rows are set."""

    centre: np.ndarray
    radius: float
    children: list[Node]
    rows: np.ndarray | None

    def __post_init__(self) -> None:
        self.centres = np.array([child.centre for child in self.children])
        self.radii = np.array([child.radius for child in self.children])


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, width: float | None = None) -> Node:
    """A tree over rows of ``points``: children's centres are more than ``width`` apart and cover their rows within it."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    distance = np.linalg.norm(points[rows] - centre, axis=1)
    radius = float(distance.max())
    if len(rows) <= LEAF or radius == 0:
        return Node(centre, radius, [], rows)
    width = radius / 2 if width is None else min(width, radius / 2)
    children, left = [], rows
    while len(left):
        near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= width
        children.append(left[near])
        left = left[~near]
    if len(children) > len(rows) // 8:  # this level would hold almost every vector alone
        return Node(centre, radius, [], rows)
    return Node(centre, radius, [cover_tree(points, child, width / 2) for child in children], None)


def descend(root: Node, query: np.ndarray, length: float, visit: Callable[[np.ndarray], None], wanted: Callable[[float, float], bool]) -> None:
    """Visit the leaves whose scores may be ``wanted``, the highest possible score first.

    All points are ``length`` long. ``wanted`` gets the least and greatest score that a ball allows
    and is asked again when its turn comes.
    """
    total = float(query @ query) + length**2
    heap = [(-np.inf, 0, -np.inf, root)]
    count = 1
    while heap:
        most, _, least, node = heapq.heappop(heap)
        if not wanted(least, -most):
            continue
        if node.rows is not None:
            visit(node.rows)
            continue
        away = np.linalg.norm(node.centres - query, axis=1)
        # Half a point is a safe margin for rounding, since scores are whole numbers.
        lows = (total - (away + node.radii) ** 2) / 2 - 0.5
        highs = (total - np.maximum(0.0, away - node.radii) ** 2) / 2 + 0.5
        for low, high, child in zip(lows.tolist(), highs.tolist(), node.children):
            if wanted(low, high):
                heapq.heappush(heap, (-high, count, low, child))
                count += 1


def even_length(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors with one more number each that makes all of them as long as the longest."""
    squared = (vectors**2).sum(axis=1)
    longest = squared.max(initial=0.0)
    return np.column_stack([vectors, np.sqrt(longest - squared)]), float(np.sqrt(longest))


class Best:
    """The k highest scores so far, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, dtype=np.int64), np.empty(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        kept = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[kept], scores[kept]

    def may_take(self, score: float) -> bool:
        return len(self.ids) < self.k or score >= self.scores[-1]


def labelled_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector of whole numbers, label) of the rows that take part; equal rows count once."""
    labelled = embeddings.where("label IS NOT NULL")
    vectors = usable_vectors(labelled, "label")
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))).dropDuplicates(["vec_id"])


def numbered(rows: DataFrame, n: int, name: str) -> DataFrame:
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))


def everywhere(rows: DataFrame, n: int, name: str) -> DataFrame:
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def searched(vectors: DataFrame, asked: DataFrame, size: Row, search: Callable, schema: str) -> DataFrame:
    """Run ``search`` for every asked row in every block of the vectors."""
    n_blocks, n_parts, width = max(1, -(-size.n // BLOCK)), max(1, -(-size.asked // ANCHORS)), size.width or 1

    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        names = [part.split()[0] for part in schema.split(", ")]  # all are bigint
        found: list[tuple] = []
        if entries.num_rows and queries.num_rows:
            vectors = matrix(entries["vector"], width)
            points, length = even_length(vectors)
            tree = cover_tree(points)
            ids, labels = entries["vec_id"].to_numpy(), entries["label"].to_numpy()
            anchors = matrix(queries["vector"], width)
            for row, anchor in zip(queries.drop(["vector"]).to_pylist(), anchors):
                found.extend(search(tree, vectors, length, ids, labels, row, anchor))
        return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(names)})

    entries = everywhere(numbered(vectors, n_blocks, "block"), n_parts, "part")
    queries = everywhere(numbered(asked, n_parts, "part"), n_blocks, "block")
    return entries.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(lambda a, b: run(a, b), schema)


def best_positives(tree: Node, vectors: np.ndarray, length: float, ids: np.ndarray, labels: np.ndarray, row: dict, anchor: np.ndarray) -> Iterator[tuple]:
    """(anchor_id, positive_id, positive_score) of the anchor's best rows of its own label in a block."""
    best = Best(POSITIVES)

    def visit(rows: np.ndarray) -> None:
        own = rows[(labels[rows] == row["label"]) & (ids[rows] != row["vec_id"])]
        best.add(ids[own], vectors[own] @ anchor)

    descend(tree, np.append(anchor, 0.0), length, visit, lambda least, most: best.may_take(most))
    return ((row["vec_id"], int(i), int(s)) for i, s in zip(best.ids, best.scores))


def best_negatives(tree: Node, vectors: np.ndarray, length: float, ids: np.ndarray, labels: np.ndarray, row: dict, anchor: np.ndarray) -> Iterator[tuple]:
    """(anchor_id, positive_id, positive_score, negative_id, negative_score) within the windows of all positives."""
    # Whole scores within each window, both ends included.
    windows = [(-(-WINDOW[0] * p["positive_score"] // 100), WINDOW[1] * p["positive_score"] // 100, Best(NEGATIVES)) for p in row["positives"]]

    def visit(rows: np.ndarray) -> None:
        other = rows[labels[rows] != row["label"]]
        scores = vectors[other] @ anchor
        for low, high, best in windows:
            inside = (scores >= low) & (scores <= high)
            best.add(ids[other[inside]], scores[inside])

    def wanted(least: float, most: float) -> bool:
        return any(least <= high and most >= low and best.may_take(min(most, high)) for low, high, best in windows if low <= high)

    descend(tree, np.append(anchor, 0.0), length, visit, wanted)
    for p, (_, _, best) in zip(row["positives"], windows):
        for i, s in zip(best.ids, best.scores):
            yield row["vec_id"], p["positive_id"], p["positive_score"], int(i), int(s)


def ranked(found: DataFrame, keys: list[str], other: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, anchor_step: int = 100, scale: int = 256) -> DataFrame:
    """Up to ten hard negatives for each of the five best positives of every anchor.

    embeddings: vec_id, embedding, label. Numbers become floor(scale * x), and scores are inner
    products of these. Anchors are the rows whose vec_id ``anchor_step`` divides; positives are the
    highest-scoring other rows of their label, negatives those of other labels with 30 to 90 % of
    the positive's score. Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank from 1,
    negative_id, positive_score, negative_score. Rows without label, without vector or with null or
    non-finite numbers take no part, nor do further rows of the same vec_id. Shorter vectors count as
    filled up with zeros.
    """
    vectors = materialize(labelled_vectors(embeddings, scale), "labelled-vectors")
    is_anchor = F.col("vec_id") % anchor_step == 0
    size = vectors.agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("asked"), F.max(F.size("vector")).alias("width")).first()
    anchors = vectors.where(is_anchor)
    found = searched(vectors, anchors, size, best_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    positives = ranked(found, ["anchor_id"], "positive_id", "positive_score", POSITIVES)
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = materialize(anchors.join(windows, "vec_id"), "anchors")
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = searched(vectors, asked, size, best_negatives, schema)
    return ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
