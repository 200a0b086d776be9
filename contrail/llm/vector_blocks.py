"""Searching a set of query vectors against all vectors of a table, block by block.

Vectors are dealt into blocks of a bounded number of rows, queries likewise. A task gets one
block of each and returns the best matches of its queries in its block, so memory doesn't
depend on the size of the table, nor on how many vectors are alike.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of vectors and of a block of queries.
BLOCK, QUERY_BLOCK = 4096, 1024
#: Every row whose id this divides is a query.
QUERY_STEP = 20


def usable_vectors(embeddings: DataFrame, *others: str) -> DataFrame:
    """(vec_id bigint, vector array<double>, other columns) without null or empty vectors and ones that hold null or non-finite numbers."""
    vector = F.col("embedding").cast("array<double>")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"), *others).where(
        F.col("vec_id").isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & ~broken)


def matrix(column: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    width = width or max(sizes, default=0)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def dealt_blocks(counts: dict[int, int], group: Column, by: Column, size: int = BLOCK) -> tuple[Column, dict[int, tuple[int, int]]]:
    """Number the blocks so that small groups in a row share one and a large group has several.

    counts: rows of each group, in the order in which groups may share a block. Returns the block
    of a row, and for each group its first block and the number of its blocks.
    """
    places: dict[int, tuple[int, int]] = {}
    block, held = 0, 0
    for key, n in counts.items():
        if held and held + n > size:
            block, held = block + 1, 0
        pieces = -(-n // size)
        places[key] = (block, pieces)
        held += n
        if pieces > 1:
            block, held = block + pieces, 0
    pairs = [F.lit(x) for key, place in places.items() for x in (key, F.array(*map(F.lit, place)))]
    place = F.element_at(F.create_map(*pairs), group)
    return (place[0] + F.pmod(F.xxhash64(by), place[1])).cast("int"), places


def best_of(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each query, ties to the smaller vec_id."""
    order = np.lexsort((vec_id, -score, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query)
    return order[np.arange(len(order)) - first < k]


def best_matches(entries: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], k: int, score: str) -> DataFrame:
    """The k best matches of every query over all blocks.

    entries: rows with ``block``; queries: rows with vec_id and ``blocks``, the blocks to search.
    search: returns (query_id, vec_id, score) of the best matches between a block of each.
    """
    # Query blocks are numbered by hash; entries are copied to each of them.
    n = max(1, -(-queries.count() // QUERY_BLOCK))
    left = entries.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    right = queries.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn("block", F.explode("blocks")).drop("blocks")
    found = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInArrow(
        lambda a, b: search(a, b), f"query_id bigint, vec_id bigint, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matches(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, kind: pa.DataType) -> pa.Table:
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, kind)})
