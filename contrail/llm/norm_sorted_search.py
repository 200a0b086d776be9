"""Exact search for the largest inner products of whole-number vectors.

Vectors are taken by descending length, so a query is done as soon as its length times
the next vector's can't reach its k-th best score. Rotating all vectors by the singular
vectors of the table puts most of their weight into the first numbers. An inner product over
these alone, plus the product of the remaining lengths (Cauchy-Schwarz), bounds the true one.
Only pairs whose bound reaches the k-th best score are computed in full.

All queries meet the block of the longest vectors first. The k-th score found there tells how
long a vector has to be to enter a query's result, so shorter ones aren't sent to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.vector_blocks import BLOCK, QUERY_BLOCK, QUERY_STEP, best_matches, best_of, dealt_blocks, matches, matrix, usable_vectors
from contrail.session import materialize

#: A number x becomes floor(SCALE * x).
SCALE = 64
#: Vectors compared at once, and the share of the rotated numbers that the first bound uses.
SLICE, LEADING = 512, 0.25
#: Vectors fall into bands of length, this many for each doubling of the squared length.
BANDS = 8


def band_of(squared: Column) -> Column:
    """The band of a squared length; longer vectors have lower bands."""
    return (-F.floor(BANDS * F.log2(squared + 1))).cast("int")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector array<double> of whole numbers, squared length, band)."""
    whole = usable_vectors(embeddings).withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double"))).distinct()
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return whole.withColumn("squared", squared).withColumn("band", band_of(F.col("squared")))


def singular_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table as columns, by falling singular value, from its sums of products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for part in batches:
            rows = matrix(part.column(0), width)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "row"])

    rows = vectors.select("vector").mapInArrow(products, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    sums = rows.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()  # width squared numbers
    table = np.zeros((width, width))
    table[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["value"].to_numpy()
    return np.linalg.eigh(table)[1][:, ::-1]


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, rotation: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vec_id, score) of the k best vectors of each query that score ``least`` or more."""
    order = np.argsort(-(vectors**2).sum(axis=1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    lead = max(1, int(LEADING * vectors.shape[1]))
    turned, asked = vectors @ rotation, queries @ rotation
    length, asked_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    rest, asked_rest = np.linalg.norm(turned[:, lead:], axis=1), np.linalg.norm(asked[:, lead:], axis=1)
    row, vec_id, score = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
    least = least.copy()  # rises to the k-th best score so far
    for at in range(0, len(ids), SLICE):
        part = slice(at, at + SLICE)
        # Scores are whole numbers, so half a point is a safe margin for rounding.
        active = np.flatnonzero(asked_length * length[at] + 0.5 >= least)
        if not len(active):
            break
        bound = asked[active, :lead] @ turned[part, :lead].T + np.outer(asked_rest[active], rest[part]) + 0.5
        open_pairs = bound >= least[active][:, None]
        who, which = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        if not len(who):
            continue
        exact = queries[active[who]] @ vectors[part][which].T
        i, j = np.nonzero((exact >= least[active[who]][:, None]) & (ids[part][which] != query_ids[active[who]][:, None]))
        row, vec_id, score = (np.concatenate(x) for x in ((row, active[who][i]), (vec_id, ids[part][which[j]]), (score, exact[i, j])))
        kept = best_of(row, vec_id, score, k)
        row, vec_id, score = row[kept], vec_id[kept], score[kept]
        full, last = np.unique(row[::-1], return_index=True)
        last = len(row) - 1 - last
        enough = np.bincount(row, minlength=len(queries))[full] == k
        least[full[enough]] = score[last[enough]]
    return row, vec_id, score


def numbers(start: int, ends: dict[int, int], key: Column) -> Column:
    """A row for each number from ``start`` up to, but not including, the end that belongs to the key."""
    end = F.element_at(F.create_map(*(F.lit(x) for pair in ends.items() for x in pair)), key)
    return F.explode(F.when(end > start, F.sequence(F.lit(start), end - 1)))


def largest_inner_products(embeddings: DataFrame, k: int, query_step: int = QUERY_STEP, block_rows: int = BLOCK) -> DataFrame:
    """The k largest inner products of every query with all other vectors, in whole numbers.

    Queries are the rows whose vec_id ``query_step`` divides. Returns query_id, rank from 1, vec_id,
    score; ties go to the smaller vec_id. Vectors that are null or hold null or non-finite numbers
    take no part, and rows that repeat a vec_id and its vector count once. Vectors shorter than
    others count as filled up with zeros. A task holds ``block_rows`` vectors at a time.
    """
    vectors = materialize(whole_vectors(embeddings), "vectors")
    bands = vectors.groupBy("band").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).orderBy("band").collect()
    if not bands:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("bigint").alias("score"))
    width = max(r["width"] for r in bands)
    block, places = dealt_blocks({r["band"]: r["n"] for r in bands}, F.col("band"), F.col("vec_id"), block_rows)
    entries = vectors.withColumn("block", block)
    rotation = singular_vectors(vectors, width)

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        query_ids = asked["vec_id"].to_numpy()
        row, vec_id, score = search_block(
            own["vec_id"].to_numpy(), matrix(own["vector"], width), query_ids, matrix(asked["vector"], width), asked["least"].to_numpy(), rotation, k)
        return matches(query_ids[row], vec_id, score.astype(np.int64), pa.int64())

    queries = vectors.where(F.col("vec_id") % query_step == 0).select("vec_id", "vector", "squared", F.lit(float("-inf")).alias("least"))
    longest = materialize(best_matches(entries.where("block = 0"), queries.withColumn("blocks", F.array(F.lit(0))), search, k, "bigint"), "longest")
    if max(first + n for first, n in places.values()) == 1:
        return longest

    last = bands[-1]["band"]
    # Half a point less allows for rounding, as scores are whole numbers.
    found = longest.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), (F.col("score") - 0.5).alias("least"))
    needed = F.when(F.col("least") > 0, band_of(F.try_divide(F.col("least") * F.col("least"), "squared")))
    asked = queries.drop("least").join(found, "vec_id", "left").withColumn("reach", F.least(F.coalesce(needed, F.lit(last)), F.lit(last)))
    asked = materialize(asked.withColumn("least", F.coalesce("least", F.lit(float("-inf")))), "queries")

    # Queries that reach far share blocks, so that short vectors are sent to those blocks alone.
    reaches = {r["reach"]: r["count"] for r in asked.groupBy("reach").count().orderBy(F.desc("reach")).collect()}  # bands at most
    if not reaches:  # no queries
        return longest
    query_block, query_places = dealt_blocks(reaches, F.col("reach"), F.col("vec_id"), QUERY_BLOCK)
    wanted = {band: max((a + n for reach, (a, n) in query_places.items() if reach >= band), default=0) for band in places}
    reached = {reach: max((a + n for band, (a, n) in places.items() if band <= reach), default=1) for reach in reaches}
    left = entries.where("block > 0").withColumn("query_block", numbers(0, wanted, F.col("band")))
    right = asked.withColumn("query_block", query_block).withColumn("block", numbers(1, reached, F.col("reach")))
    shorter = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return longest.drop("rank").unionByName(shorter).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty largest whole-number inner products of every twentieth vector."""
    return largest_inner_products(spark.read.parquet(f"{folder}/embeddings.parquet"), k=20)
