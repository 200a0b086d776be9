"""How document filters act together: what each removes, repeats or alone finds, in every order.

Four filters look at one text alone. The fifth drops every text that a smaller doc_id holds
already. A counting Bloom sketch settles most texts of that one early: each task counts the
cells of its texts, the sketches are merged, and a text with a cell that nothing else touched is
unique. Only the other texts are shuffled, whole, to find the smallest doc_id of each.

The filters that a document fails make up a mask. Counts per mask add up, so all orders in which
the filters can run follow from at most 32 counts of each part of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import slices
from contrail.session import materialize

#: A: few words, B: few different words, C: many capitals, D: marks of code or markup, E: an earlier copy exists.
FILTERS = "ABCDE"
LEAST_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT = 50, 65, 5
MARKS = re.compile(rb"[#$%&*|]")
NOT_CAPITALS = bytes(set(range(256)) - set(range(65, 91)))
COPY = 1 << FILTERS.index("E")

#: Cells of the sketch (a bit each once merged: 16 MB), cells of a text, and cells of a slice, which are merged together.
#: All are powers of two. More documents than cells only mean more shuffled texts.
CELLS, CELLS_OF_TEXT, SLICE_CELLS = 1 << 27, 4, 1 << 20


def failed_filters(text: bytes) -> int:
    """Mask of the filters A to D that a UTF-8 text fails. Words are split at ASCII white space."""
    words = text.split()
    few = len(words) < LEAST_WORDS
    dull = 100 * len(set(words)) < DISTINCT_PERCENT * len(words)
    capitals = len(text.translate(None, NOT_CAPITALS))
    loud = capitals > 0 and 100 * capitals > CAPITAL_PERCENT * len(text.decode())
    return few | dull << 1 | loud << 2 | (MARKS.search(text) is not None) << 3


def text_key(text: bytes) -> tuple[int, int]:
    """128 bits of a text as two signed numbers."""
    key = xxhash.xxh3_128_digest(text)
    return int.from_bytes(key[:8], "little", signed=True), int.from_bytes(key[8:], "little", signed=True)


def described(documents: DataFrame) -> DataFrame:
    """(doc_id, part, mask, low, high) of every document: its source, the filters A to D that it fails, its text's key."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [t.encode() for t in part["text"].to_pylist()]
            keys = np.array([text_key(t) for t in texts], dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [part["doc_id"], part["part"], pa.array([failed_filters(t) for t in texts], pa.int32()), pa.array(keys[:, 0]), pa.array(keys[:, 1])],
                names=["doc_id", "part", "mask", "low", "high"])

    return rows_of(documents).mapInArrow(describe, "doc_id bigint, part string, mask int, low bigint, high bigint")


def rows_of(documents: DataFrame) -> DataFrame:
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias("part" if name == "source" else name)
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), blank("source"), blank("text"))


def cells_of(low: np.ndarray, high: np.ndarray, cells: int) -> np.ndarray:
    """The cells of each key as rows."""
    with np.errstate(over="ignore"):
        return (low[:, None] + np.arange(CELLS_OF_TEXT) * (high | 1)[:, None]) & (cells - 1)


def shared_cells(facts: DataFrame, cells_in_all: int) -> np.ndarray:
    """One bit for each cell: whether two or more documents touch it."""
    width = min(SLICE_CELLS, cells_in_all)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        touched = [np.sort(cells_of(b["low"].to_numpy(), b["high"].to_numpy(), cells_in_all), axis=1) for b in batches if b.num_rows]
        if not touched:
            return
        cells = np.concatenate(touched)
        again = np.zeros(cells.shape, dtype=bool)
        again[:, 1:] = cells[:, 1:] == cells[:, :-1]  # a text counts once in a cell
        cells, counts = np.unique(cells[~again], return_counts=True)
        starts = np.flatnonzero(np.diff(cells // width, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(cells)]):
            yield pa.record_batch(
                [pa.array([int(cells[start] // width)], pa.int32()), pa.array([(cells[start:end] % width).astype(np.int32)]),
                 pa.array([np.minimum(counts[start:end], 2).astype(np.int8)])], names=["slice", "cells", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, cells, counts in zip(batch["slice"].to_pylist(), batch["cells"], batch["counts"]):
                total = totals.setdefault(number, np.zeros(width, dtype=np.int8))
                at = cells.values.to_numpy()
                total[at] = np.minimum(total[at] + counts.values.to_numpy(), 2)
        for number, total in totals.items():
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([np.packbits(total == 2).tobytes()])], names=["slice", "bits"])

    partial = facts.select("low", "high").mapInArrow(count, "slice int, cells array<int>, counts array<tinyint>")
    merged = partial.repartition("slice").mapInArrow(merge, "slice int, bits binary").toArrow()
    bits = np.zeros((cells_in_all // width, width // 8), dtype=np.uint8)
    for number, piece in zip(merged["slice"].to_pylist(), merged["bits"].to_pylist()):
        bits[number] = np.frombuffer(piece, dtype=np.uint8)
    return bits.reshape(-1)


def may_repeat(shared: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether other documents touch all cells of a key. False is certain, True isn't."""
    cells = cells_of(low, high, 8 * len(shared))
    return ((shared[cells >> 3] >> (7 - (cells & 7))) & 1).all(axis=1)


def with_copies(documents: DataFrame, facts: DataFrame, cells: int = CELLS) -> DataFrame:
    """The facts with filter E in their masks."""
    shared = documents.sparkSession.sparkContext.broadcast(shared_cells(facts, cells))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("open", pa.array(may_repeat(shared.value, b["low"].to_numpy(), b["high"].to_numpy())))

    def open_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            keys = np.array([text_key(t.encode()) for t in b["text"].to_pylist()], dtype=np.int64).reshape(-1, 2)
            kept = pa.record_batch([b["doc_id"], b["text"], pa.array(keys[:, 0]), pa.array(keys[:, 1])], names=["doc_id", "text", "low", "high"])
            yield kept.filter(pa.array(may_repeat(shared.value, keys[:, 0], keys[:, 1])))

    marked = facts.mapInArrow(mark, "doc_id bigint, part string, mask int, low bigint, high bigint, open boolean")
    texts = rows_of(documents).where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(open_texts, "doc_id bigint, text string, low bigint, high bigint")
    # Copies within a task become one row before any text is shuffled.
    first = texts.groupBy("text", "low", "high").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "low", "high", F.lit(True).alias("first"))
    settled = marked.where("NOT open OR doc_id IS NULL")
    repeated = marked.where("open AND doc_id IS NOT NULL").join(first, ["doc_id", "low", "high"], "left")
    repeated = repeated.withColumn("mask", F.when(F.col("first"), F.col("mask")).otherwise(F.col("mask") + COPY))
    return settled.select("doc_id", "part", "mask").unionByName(repeated.select("doc_id", "part", "mask"))


def mask_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): all documents of each mask, and those labelled as good or toxic."""
    flag = lambda name: F.max(F.when(F.col(name) == 1, 1).otherwise(0))
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(flag("quality").alias("good"), flag("toxic").alias("toxic"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return masks.join(known, "doc_id", "left").groupBy("part", "mask").agg(F.count("*").alias("n"), total("good"), total("toxic"))


def in_every_order(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, from the counts of the masks of each part."""
    bit = lambda place: F.expr(f"shiftleft(1, ascii(substring(filter_order, {place}, 1)) - {ord(FILTERS[0])})")
    earlier = sum((F.when(F.col("step") > i, bit(i)).otherwise(0) for i in range(1, len(FILTERS))), F.lit(0))
    orders = " ".join("".join(order) for order in permutations(FILTERS))

    def total(name: str, value: str, where) -> Column:
        chosen = F.filter("masks", where)
        return F.aggregate(chosen, F.lit(0).cast("bigint"), lambda sum_, m: sum_ + m[value]).alias(name)

    own, before = F.col("own"), F.col("before")
    fails = lambda m: m["mask"].bitwiseAND(own) != 0
    reached = lambda m: m["mask"].bitwiseAND(before) == 0
    removed = lambda m: fails(m) & reached(m)
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    n_orders = len(orders.split())
    share = F.aggregate(
        F.filter("masks", fails), F.lit(0).cast("bigint"), lambda sum_, m: sum_ + m["n"] * (n_orders / F.bit_count(m["mask"])).cast("bigint"))
    steps = (
        counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
        .withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("own", bit("step")).withColumn("before", earlier)
    )
    return steps.select(
        "part", "filter_order", "step",
        total("kept", "n", lambda m: m["mask"].bitwiseAND(own.bitwiseOR(before)) == 0),
        total("removed", "n", removed),
        total("redundant", "n", lambda m: fails(m) & ~reached(m)),
        total("unique_fails", "n", lambda m: m["mask"] == own),
        total("good_lost", "good", removed),
        total("toxic_lost", "toxic", removed),
        share.alias("shapley"),
    )


def audit_filters(documents: DataFrame, labels: DataFrame, cells: int = CELLS) -> DataFrame:
    """One row for each source, order of the five filters and step, with long counts of documents.

    documents: doc_id, text, source; labels: doc_id, quality, toxic (1 counts). kept: left after
    the step; removed: dropped by it; redundant: fail its filter but went earlier; unique_fails:
    fail its filter only; good_lost, toxic_lost: removed ones with that label; shapley: what its
    filter removes, summed over all orders. A null text counts as empty, a null source as "". A
    document without doc_id is no copy and has none. No documents give no rows. cells: bits of the
    merged sketch, a power of two from 8; the result doesn't depend on it.
    """
    facts = materialize(described(documents), "filter-facts")
    return in_every_order(mask_counts(with_copies(documents, facts, cells), labels))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
