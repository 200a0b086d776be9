"""Approximate search for the largest inner products with an inverted multi-index.

Both halves of a vector are quantised on their own, so K centroids for each half give K * K
cells. The inner product of a query with a cell is the sum of two numbers, one for each
half. A heap walks the cells in the order of that sum until they hold a given share of all
vectors. Only vectors of these cells are compared with the query, on the original numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.vector_blocks import QUERY_STEP, best_matches, best_of, dealt_blocks, matches, matrix, usable_vectors
from contrail.session import materialize

#: Centroids for each half, and the rows that they are fitted on at most.
CENTROIDS, SAMPLED_ROWS = 32, 20_000
#: Share of all vectors that a query is compared with: finds 95 % of the true neighbours of unclustered vectors.
SHARE = 0.6
FIT_STEPS = 12


@dataclass
class Codebook:
    """Centroids of the first and of the second half of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.first.shape[1]], vectors[:, self.first.shape[1] :]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (nearest(x, c) for x, c in zip(self.halves(vectors), (self.first, self.second), strict=True))
        return first * len(self.second) + second


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)


def fit_centroids(vectors: np.ndarray, number: int) -> np.ndarray:
    """Lloyd's k-means from distinct rows picked by a fixed seed."""
    vectors = np.unique(vectors, axis=0)
    centroids = vectors[np.random.default_rng(7).permutation(len(vectors))[:number]].copy()
    for _ in range(FIT_STEPS):
        own = nearest(vectors, centroids)
        for i in np.unique(own):
            centroids[i] = vectors[own == i].mean(axis=0)
    return centroids


def fit_codebook(vectors: DataFrame, centroids: int = CENTROIDS, rows: int = SAMPLED_ROWS) -> Codebook | None:
    """Fit both halves on a repeatable sample of at most ``rows`` vectors; None if there are none."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("vector").toArrow()
    if not sample.num_rows:
        return None
    found = matrix(sample.column(0))
    half = (found.shape[1] + 1) // 2
    return Codebook(fit_centroids(found[:, :half], centroids), fit_centroids(found[:, half:], centroids))


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in the order of first[i] + second[j], highest first, until they hold ``wanted`` vectors."""
    by_first, by_second = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    a, b = (-first[by_first]).tolist(), (-second[by_second]).tolist()
    heap, found, held = [(a[0] + b[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = by_first[i] * len(b) + by_second[j]
        if sizes[cell]:
            found.append(cell)
            held += sizes[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return found


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of rows, always summed in the same order, so that equal vectors tie."""
    terms = left * right
    while terms.shape[1] > 1:
        half = terms.shape[1] // 2
        terms = np.concatenate([terms[:, :half] + terms[:, half : 2 * half], terms[:, 2 * half :]], axis=1)
    return terms[:, 0]


def nearest_neighbours(embeddings: DataFrame, k: int, query_step: int = QUERY_STEP, share: float = SHARE) -> DataFrame:
    """The k vectors with the largest inner product found for every query.

    Queries are the rows whose vec_id ``query_step`` divides; all others, but not the query's own
    vec_id, are candidates. Returns query_id, rank from 1, vec_id, score; ties go to the smaller
    vec_id. Vectors that are null, zero or hold null or non-finite numbers take no part, and rows
    that repeat a vec_id and its vector count once. Vectors shorter than others count as filled up
    with zeros.
    """
    vectors = usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0)).distinct()
    codebook = fit_codebook(vectors)
    if codebook is None:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield part.append_column("cell", pa.array(codebook.cells(matrix(part.column(1), codebook.width)), pa.int32()))

    indexed = materialize(vectors.mapInArrow(assign, "vec_id bigint, vector array<double>, cell int"), "index")
    counts = {r["cell"]: r["count"] for r in indexed.groupBy("cell").count().orderBy("cell").collect()}  # centroids squared at most
    block, places = dealt_blocks(counts, F.col("cell"), F.col("vec_id"))
    sizes = np.zeros(len(codebook.first) * len(codebook.second), dtype=np.int64)
    sizes[list(counts)] = list(counts.values())
    wanted = share * sizes.sum() + k

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            first, second = codebook.halves(matrix(part.column(1), codebook.width))
            cells = [visited_cells(a, b, sizes, wanted) for a, b in zip(first @ codebook.first.T, second @ codebook.second.T, strict=True)]
            blocks = [sorted({b + i for b, n in map(places.__getitem__, own) for i in range(n)}) for own in cells]
            yield pa.record_batch([*part.columns[:2], pa.array(cells, pa.list_(pa.int32())), pa.array(blocks, pa.list_(pa.int32()))],
                                  names=["vec_id", "vector", "cells", "blocks"])

    queries = indexed.where(F.col("vec_id") % query_step == 0).mapInArrow(visit, "vec_id bigint, vector array<double>, cells array<int>, blocks array<int>")

    def search(entries: pa.Table, asked: pa.Table) -> pa.Table:
        ids, cell, vector = entries["vec_id"].to_numpy(), entries["cell"].to_numpy(), matrix(entries["vector"], codebook.width)
        query_ids, query = asked["vec_id"].to_numpy(), matrix(asked["vector"], codebook.width)
        visits = np.zeros((len(query), len(sizes)), dtype=bool)
        for i, own in enumerate(asked["cells"].to_pylist()):
            visits[i, own] = True
        rows, columns = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        best = np.full((len(query), k), -np.inf)  # estimates, to leave out what can't be among the best
        for own in np.unique(cell):
            at, who = np.flatnonzero(cell == own), np.flatnonzero(visits[:, own])
            scores = query[who] @ vector[at].T
            i, j = np.nonzero(scores >= best[who].min(axis=1, keepdims=True) - 1e-9 * (1 + np.abs(scores)))
            rows.append(who[i])
            columns.append(at[j])
            best[who] = np.partition(np.concatenate([best[who], np.where(ids[at] == query_ids[who][:, None], -np.inf, scores)], axis=1), -k, axis=1)[:, -k:]
        i, j = np.concatenate(rows), np.concatenate(columns)
        other = ids[j] != query_ids[i]
        i, j = i[other], j[other]
        score = np.concatenate([inner_products(query[i[a : a + 100_000]], vector[j[a : a + 100_000]]) for a in range(0, max(1, len(i)), 100_000)])
        kept = best_of(i, ids[j], score, k)
        return matches(query_ids[i[kept]], ids[j[kept]], score[kept], pa.float64())

    return best_matches(indexed.withColumn("block", block), queries, search, k, "double")


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest vectors of every twentieth vector."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), k=20)
