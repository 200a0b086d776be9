"""Removing lines that many documents share, batch by batch.

What is known about earlier batches is a set of line hashes, held as sorted runs on several
levels. A new batch is anti-joined with the runs: lines that none of them holds are first seen
here and become a run of their own. Once a level has several runs they are merged into one of the
next level, so that a batch never meets more than a few runs for each level.

Batches come by falling doc_id. The document in which a line is first seen is therefore the last
one that holds it, and keeps it. All other holders are followers; a line with followers in two or
more documents is taken out of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import slices, texts_of
from contrail.session import materialize

#: Shorter lines are never taken out.
LEAST_LENGTH = 20
#: Batches that a table is dealt into, and runs of a level that are merged into one of the next.
BATCHES, FAN_IN = 8, 4
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: str) -> bytes | None:
    """128 bits of a line without outer white space, A-Z in lower case; None if it is too short."""
    line = line.strip(WHITE_SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= LEAST_LENGTH else None


def line_keys(documents: DataFrame) -> DataFrame:
    """(doc_id, key) for each different line of a document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys = [list({line_key(line) for line in text.split("\n")} - {None}) for text in part["text"].to_pylist()]
            yield pa.record_batch([part["doc_id"], pa.array(keys, pa.list_(pa.binary()))], names=["doc_id", "keys"])

    found = texts_of(documents).where("doc_id IS NOT NULL").mapInArrow(find, "doc_id bigint, keys array<binary>")
    return found.select("doc_id", F.explode("keys").alias("key"))


class SortedRuns:
    """Disjoint sets of keys as sorted tables; level n holds runs that n merges went into."""

    def __init__(self, fan_in: int = FAN_IN):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, keys: DataFrame) -> DataFrame:
        """Store a run of new keys and return it as stored. Other columns stay with it until it is merged."""
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fan_in:
                break
            merged = reduce(DataFrame.union, [run.select("key") for run in runs])
            self.levels[level] = []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(materialize(merged.repartition("key").sortWithinPartitions("key"), "merged-run"))
        run = materialize(keys.sortWithinPartitions("key"), "run")
        self.levels[0].append(run)
        return run

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows whose key no run holds."""
        runs = [run.select("key") for level in self.levels for run in level]
        return keys.join(reduce(DataFrame.union, runs), "key", "left_anti") if runs else keys


def followers(lines: DataFrame, runs: SortedRuns) -> DataFrame:
    """The (doc_id, key) of a batch of lines that a later document holds too; adds the batch's new keys to the runs."""
    last = lines.groupBy("key").agg(F.max("doc_id").alias("doc_id"))
    new = runs.add(runs.unseen(last))
    return lines.join(new, ["key", "doc_id"], "left_anti")


def repeated_lines(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, key) of the lines to take out: three or more documents hold them, this one isn't the last."""
    ids = documents.agg(F.percentile_approx(F.col("doc_id").cast("bigint"), [i / batches for i in range(1, batches)]).alias("ids")).first()
    limits = sorted(set(ids["ids"] or []))
    batch = sum((F.when(F.col("doc_id") <= limit, 1).otherwise(0) for limit in limits), F.lit(0))
    lines = materialize(line_keys(documents).withColumn("batch", batch), "lines")
    runs = SortedRuns()
    later = [
        materialize(followers(lines.where(F.col("batch") == n).select("key", "doc_id"), runs), "followers") for n in range(len(limits) + 1)
    ]
    found = reduce(DataFrame.union, later)
    # A line with a single follower stays. Joining on the document too keeps a line of many documents from meeting in one task.
    single = found.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last").drop("last")
    return found.join(single, ["key", "doc_id"], "left_anti").select("doc_id", "key")


def without_repeated_lines(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): all documents without the lines that three or more share.

    Lines end at line feeds and are compared without outer ASCII white space and with A-Z in lower
    case. Those of at least 20 characters that three or more documents hold stay in the one with the
    largest doc_id only, however often it holds them. Null text counts as empty, which is one empty
    line. Rows with the same doc_id count as one document, and each loses its lines; rows without
    doc_id keep all. The result doesn't depend on the number of batches.
    """

    def drop(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            texts, counts, dropped = [], [], []
            for text, keys in zip(part["text"].to_pylist(), part["keys"].to_pylist()):
                lines = text.split("\n")
                counts.append(len(lines))
                if keys:
                    gone = set(keys)
                    lines = [line for line in lines if line_key(line) not in gone]
                    text = "\n".join(lines)
                texts.append(text)
                dropped.append(counts[-1] - len(lines))
            yield pa.record_batch(
                [part["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                names=["doc_id", "text", "n_lines", "n_dropped"])

    gone = repeated_lines(documents, batches).groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    return texts_of(documents).join(gone, "doc_id", "left").select("doc_id", "text", "keys").mapInArrow(
        drop, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")


def run_kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document's text without shared lines."""
    kept = without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
