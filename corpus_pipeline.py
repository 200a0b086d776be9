"""From raw documents to packed training sequences.

Each stage gets all documents that the one before it kept, written as a table, and returns
them with its decisions applied. The last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm.dart_minhash import one_of_each_class
from contrail.llm.language_mixture import in_known_languages, learn_profile
from contrail.llm.repeated_passages import without_repeats
from contrail.llm.secret_scan import redact_documents
from contrail.llm.tiered_packing import packed_pieces
from contrail.llm.vocabularies import tokenizer_file
from contrail.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set the language of every document, learned from the labelled ones; documents without any go."""
    return in_known_languages(docs, learn_profile(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_class(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out that an earlier document or place holds already."""
    return without_repeats(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_pieces(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
