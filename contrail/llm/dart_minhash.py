"""Near-duplicate documents by DartMinHash signatures, banded joins and an exact check.

A document is a weighted set: its five-word shingles, each weighing as often as it
occurs. Every element owns a region that is as wide as its weight. Darts are thrown into
the region at places that a hash of the element fixes, so equal elements are hit alike in
every document. Each dart carries a rank and a coordinate of the signature; the dart of
the lowest rank in a coordinate stays. Two signatures agree in a coordinate with the
probability of the sets' weighted Jaccard similarity. A document throws only as many
darts as fill its signature, however long it is.

Documents that agree in all coordinates of a band share a bucket. Buckets aren't
expanded into pairs: every member is compared with the bucket's hub, the member that
meets the most others over all buckets. This brings most buckets into one class. In the
others, all members are compared with each other: matrix products count the elements that
they have in common, block by block, so that no task holds a large bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.batches import slices
from contrail.llm.components import connected_components
from contrail.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands of the signature and coordinates in each: a pair at 0.8 shares a band with probability 0.99997.
BANDS, ROWS = 20, 4
COORDINATES = BANDS * ROWS
#: Members of a bucket in one block, and their elements; a task compares two blocks at a time.
BLOCK, BLOCK_ELEMENTS = 1024, 4_000_000
#: Elements that one matrix product counts.
COLUMNS = 4096
#: Darts thrown into a whole document: enough to leave a coordinate empty once in 50 documents.
DARTS = COORDINATES * (np.log(COORDINATES) + 4)
#: Ranks are cut into layers, each twice as high as all below it; the lowest is this high.
LOWEST_LAYER = 1 / 64
WORD = re.compile(r"\w+")


class WordHashes(dict):
    """Hashes of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    out = values ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    out = (out ^ (out >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """Hashes of all five-word shingles; of all words if there are fewer, of the text if there are none."""
    words = WORD.findall(text.lower()) or text.split()
    codes = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE_WORDS, len(codes))
    total = np.zeros(max(0, len(codes) - size + 1) if size else 0, dtype=np.uint64)
    for i in range(size):
        total = mixed(total + codes[i : i + len(total)], i + 1)
    return total


def weighted_elements(found: np.ndarray) -> np.ndarray:
    """One hash for each unit of weight: a shingle that occurs three times gives three."""
    found = np.sort(found)
    starts = np.flatnonzero(np.diff(found, prepend=found[:1] + np.uint64(1)))
    nth = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return np.where(nth > 0, mixed(found + nth.astype(np.uint64), 77), found)


def poisson_steps(mean: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... events."""
    n = np.arange(int(mean + 12 * np.sqrt(mean) + 12))
    return np.cumsum(np.exp(n * np.log(mean) - mean - np.cumsum(np.log(np.maximum(n, 1)))))


def dart_signatures(elements: np.ndarray, owner: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Signatures (rows) of documents that each own some unit-weight elements and weigh ``weight`` in all.

    Coordinates that no dart hit are 0.
    """
    highest = DARTS / np.maximum(weight, 1)
    slots, ranks, darts = [], [], []
    low, high, layer = 0.0, LOWEST_LAYER, 0
    while len(elements):
        # How many darts fall into this layer of an element's region: Poisson, from the element's hash.
        expected = high - low
        steps = poisson_steps(expected)
        number = np.searchsorted(steps, (mixed(elements, 1000 + layer) >> np.uint64(11)) / 2.0**53)
        hit = np.flatnonzero(number)
        thrown = np.repeat(hit, number[hit])
        nth = np.arange(len(thrown)) - np.repeat(np.cumsum(number[hit]) - number[hit], number[hit])
        dart = mixed(elements[thrown] + nth.astype(np.uint64), 2000 + layer)
        rank = low + expected * ((mixed(dart, 3) >> np.uint64(11)) / 2.0**53)
        near = rank < highest[owner[thrown]]
        slots.append(owner[thrown][near] * COORDINATES + (dart[near] % np.uint64(COORDINATES)).astype(np.int64))
        ranks.append(rank[near])
        darts.append(dart[near])
        low, high, layer = high, high * 2, layer + 1
        more = highest[owner] > low
        elements, owner = elements[more], owner[more]
    signature = np.zeros(len(weight) * COORDINATES, dtype=np.uint64)
    if slots:
        slot, rank, dart = map(np.concatenate, (slots, ranks, darts))
        order = np.argsort(-rank, kind="stable")
        signature[slot[order]] = dart[order]  # the lowest rank is written last
    return signature.reshape(-1, COORDINATES)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; 0 where a coordinate of the band is empty."""
    bands = signatures.reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = mixed(keys + bands[:, :, row], row + 11)
    return np.where((bands == 0).any(axis=2), 0, keys).view(np.int64)


def sign_texts(texts: DataFrame) -> DataFrame:
    """(doc, key, content, bands) of texts (doc, key, text): a hash of all words and the band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches):
            found = [shingles(t, hashes) for t in part.column(2).to_pylist()]
            content = [int(mixed(f + np.arange(len(f), dtype=np.uint64), 5).sum().astype(np.int64)) if len(f) else None for f in found]
            weight = np.array([len(f) for f in found])
            elements = np.concatenate([weighted_elements(f) for f in found])
            bands = band_keys(dart_signatures(elements, np.repeat(np.arange(len(found)), weight), weight))
            yield pa.record_batch([part.column(0), part.column(1), pa.array(content, pa.int64()), pa.array(list(bands), pa.list_(pa.int64()))],
                                  names=["doc", "key", "content", "bands"])

    return texts.mapInArrow(sign, "doc bigint, key int, content bigint, bands array<bigint>")


def element_sets(texts: DataFrame) -> DataFrame:
    """(content, elements) of texts (content, text), for exact comparisons."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches):
            sets = [weighted_elements(shingles(t, hashes)).astype(np.uint32).view(np.int32) for t in part.column(1).to_pylist()]
            yield pa.record_batch([part.column(0), pa.array(sets, pa.list_(pa.int32()))], names=["content", "elements"])

    return texts.mapInArrow(collect, "content bigint, elements array<int>")


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity is at least ``threshold``."""
    left = sets.select(F.col("content").alias("a"), F.col("elements").alias("left"))
    right = sets.select(F.col("content").alias("b"), F.col("elements").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(
        common >= threshold * (F.size("left") + F.size("right") - common)
    ).select("a", "b")


def common_elements(elements: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """How many different elements each two owners have in common, as a square matrix."""
    _, column, seen = np.unique(elements, return_inverse=True, return_counts=True)
    shared = seen > 1
    column, owner = (np.cumsum(shared) - 1)[column][shared[column]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((owners, owners), dtype=np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        start, end = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((owners, min(COLUMNS, int(shared.sum()) - first)), dtype=np.float32)
        has[owner[start:end], column[start:end] - first] = 1
        common += has @ has.T
    return common


def joined_components(member: pa.Table, threshold: float) -> pa.Table:
    """Links (a, b) that join the components of members (component, elements) of which any two are similar."""
    lists = member.column("elements").combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(size)), size)
    common = common_elements(lists.flatten().to_numpy(), owner, len(size)).astype(np.float64)
    names, component = np.unique(member.column("component").to_numpy(), return_inverse=True)
    a, b = np.nonzero(common >= threshold * (size[:, None] + size - common))
    near = np.eye(len(names), dtype=bool)
    near[component[a], component[b]] = True
    least = np.arange(len(names))
    while True:
        lower = np.where(near, least, len(names)).min(axis=1)
        if (lower == least).all():
            break
        least = lower
    moved = np.flatnonzero(least != np.arange(len(names)))
    return pa.table({"a": names[moved], "b": names[least[moved]]})


def links_within_buckets(member: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between components that have similar members (bucket, content, component) in one bucket.

    All members of a bucket are compared unless they are of one component already.
    """
    weights = sets.select("content", F.size("elements").alias("weight"))
    split = member.join(weights, "content").groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("weight") / BLOCK_ELEMENTS)).cast("int").alias("blocks"),
        F.min("component").alias("least"), F.max("component").alias("most"),
    ).where("least != most").select("bucket", "blocks")
    dealt = member.join(split, "bucket").withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    # Every block meets every other one, and its own members on the way.
    met = dealt.withColumn("other", F.explode(F.expr("filter(sequence(0, blocks - 1), i -> i != block or blocks = 1)")))
    return met.join(sets, "content").select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "component", "elements",
    ).groupBy("bucket", "low", "high").applyInArrow(lambda table: joined_components(table, threshold), "a bigint, b bigint")


def near_duplicate_classes(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates that every document belongs to.

    Returns doc_id bigint, class_id bigint (the smallest doc_id of the class), copies bigint (rows
    with the very same words), key int (hash of the text, which tells apart rows that repeat a
    doc_id) and first boolean (whether the document stands for its class), one row per input row. Null and blank texts are duplicates of nothing: they stay alone.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc"), F.hash(F.coalesce("text", F.lit(""))).alias("key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    signed = materialize(sign_texts(texts), "signatures")
    contents = materialize(
        signed.where("content is not null").groupBy("content")
        .agg(F.min(F.struct("doc", "key")).alias("of"), F.min("bands").alias("bands"), F.count("*").alias("copies")), "contents")

    member = contents.select("content", F.explode(F.array_distinct("bands")).alias("bucket")).where("bucket != 0")
    sizes = member.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    member = materialize(member.join(sizes, "bucket"), "buckets")
    meets = member.groupBy("content").agg(F.sum("size").alias("meets"))
    hubs = member.join(meets, "content").groupBy("bucket").agg(F.max_by("content", F.struct("meets", "content")).alias("hub"))
    linked = materialize(member.join(hubs, "bucket").select("content", "bucket", "hub"), "candidates")

    wanted = linked.select("content").distinct().join(contents, "content").select("content", "of.doc", "of.key")
    same = (texts["key"] == wanted["key"]) & texts["doc"].eqNullSafe(wanted["doc"])
    sets = materialize(element_sets(texts.join(wanted, same).select("content", "text")), "elements")
    pairs = linked.select(F.col("content").alias("a"), F.col("hub").alias("b")).where("a != b").distinct()
    found = connected_components(materialize(similar(pairs, sets, threshold), "links")).toDF("content", "near_hub")
    near_hub = F.coalesce("near_hub", "content")
    rest = linked.where("content != hub").join(found, "content", "left").select("bucket", "content", near_hub.alias("component"))
    joined = connected_components(materialize(links_within_buckets(rest, sets, threshold), "links")).toDF("near_hub", "component")

    grouped = contents.join(found, "content", "left").withColumn("near_hub", near_hub).join(joined, "near_hub", "left").select(
        "content", F.coalesce("component", "near_hub").alias("component"), "copies", "of")
    classes = grouped.groupBy("component").agg(F.min("of").alias("first"))
    of_content = grouped.join(classes, "component").select("content", "first", "copies")
    alone = F.col("content").isNull()
    return signed.join(of_content, "content", "left").select(
        F.col("doc").alias("doc_id"), F.when(alone, F.col("doc")).otherwise(F.col("first.doc")).alias("class_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"), "key",
        (alone | F.struct("doc", "key").eqNullSafe(F.col("first"))).alias("first"))


def one_of_each_class(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The documents without near-duplicates: of each class, the one with the smallest doc_id stays.

    Rows that repeat both doc_id and text stay once. Columns are those of the input.
    """
    first = near_duplicate_classes(documents, threshold).where("first").select(F.col("doc_id").alias("of_doc"), F.col("key").alias("of_key")).distinct()
    doc, key = F.col("doc_id").cast("bigint"), F.hash(F.coalesce("text", F.lit("")))
    kept = documents.join(first, doc.eqNullSafe(F.col("of_doc")) & (key == F.col("of_key")), "left_semi")
    nth = "nth" + "_" * max(map(len, documents.columns))
    return kept.withColumn(nth, F.row_number().over(Window.partitionBy(doc, key).orderBy(doc))).where(F.col(nth) == 1).drop(nth)


def run_near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id", "copies")
