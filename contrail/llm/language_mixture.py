"""Language identification by fitting a mixture of languages to each document.

A profile holds, for every language, how likely each letter trigram is. For one
document, expectation-maximisation estimates what share of its words each language
wrote. The set of languages is then chosen: the least used one is dropped and the
mixture fitted again, down to a single language, and the set with the highest
penalised likelihood stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import slices, texts_of

#: Trigrams are hashed into this many buckets: the profile has that many numbers a language.
BUCKETS = 1 << 15
#: Steps of expectation-maximisation for each set of languages.
STEPS = 6
#: Cost in log-likelihood, per language and logarithm of the number of words.
PENALTY = 3.0
UNKNOWN = "und"
#: Small letters of each code point below U+10000, 0 for signs that are no letters.
LETTERS = np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x10000))], dtype=np.uint32)


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Small letters of all texts in a row (0 between words) and the places where the texts start."""
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = LETTERS[np.where(codes < 0x10000, codes, 0)]
    if len(high := np.flatnonzero(codes >= 0x10000)):
        letters[high] = [c if chr(c).isalpha() else 0 for c in codes[high].tolist()]
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return letters, np.concatenate([[1], 1 + np.cumsum(sizes + 1)])


def trigrams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of letters and the bucket of the trigram around each, word ends included."""
    at = np.flatnonzero(letters)
    mixed = letters[at - 1] * np.uint32(0x9E3779B1) + letters[at] * np.uint32(0x85EBCA6B) + letters[at + 1] * np.uint32(0xC2B2AE35)
    return at, (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)


@dataclass
class LanguageProfile:
    """Log-likelihood of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    likelihood: np.ndarray


def learn_profile(labelled: DataFrame) -> LanguageProfile:
    """Count the trigrams of all labelled documents (text, lang) by language.

    Tasks send one row of counts per language and batch; the sums that reach the driver are
    BUCKETS numbers a language. Null texts and labels are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in slices(batches):
            langs = np.array(part.column(1).to_pylist(), dtype=object)
            texts = np.array(part.column(0).to_pylist(), dtype=object)
            for lang in set(langs):
                _, found = trigrams(letters_of(list(texts[langs == lang]))[0])
                total[lang] = total.get(lang, 0) + np.bincount(found, minlength=BUCKETS)
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], names=["lang", "bucket", "n"])

    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = known.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[rows["bucket"], rows["lang"].map(languages.index).astype(int)] += rows["n"]
    return LanguageProfile(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def fit_mixtures(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of the languages (columns) in each document, over the chosen set of languages.

    words: log-likelihood of every word (rows) in each language; first: where each document's
    words start. Every document has a word.
    """
    n_docs, n_languages = len(first), words.shape[1]
    sizes = np.diff(np.append(first, len(words)))
    peak = words.max(axis=1, keepdims=True)
    relative = np.exp(words - peak)
    peaks = np.add.reduceat(peak[:, 0], first, dtype=np.float64)
    shares = np.full((n_docs, n_languages), 1.0 / n_languages, dtype=np.float32)
    best, chosen = np.full(n_docs, -np.inf), shares
    for size in range(n_languages, 0, -1):
        for _ in range(STEPS if size > 1 else 0):
            part = relative * np.repeat(shares, sizes, axis=0)
            part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-30)
            shares = np.add.reduceat(part, first, axis=0) / sizes[:, None].astype(np.float32)
        mixed = np.einsum("wl,wl->w", relative, np.repeat(shares, sizes, axis=0))
        score = peaks + np.add.reduceat(np.log(np.maximum(mixed, 1e-30)), first, dtype=np.float64) - PENALTY * size * np.log(sizes + 1)
        better = score > best
        best = np.where(better, score, best)
        chosen = np.where(better[:, None], shares, chosen)
        if size > 1:  # drop the language with the smallest share among those left
            left = np.where(shares > 0, shares, np.inf)
            dropped = shares.copy()
            dropped[np.arange(n_docs), left.argmin(axis=1)] = 0
            total = dropped.sum(axis=1, keepdims=True)
            shares = np.where(total > 0, dropped / np.maximum(total, 1e-30), shares).astype(np.float32)
    return chosen


def identify(texts: list[str], profile: LanguageProfile) -> list[dict[str, float]]:
    """Languages of each text with their shares, largest first; nothing for texts without letters."""
    letters, starts = letters_of(texts)
    at, found = trigrams(letters)
    if not len(at) or not profile.languages:
        return [{} for _ in texts]
    new_word = np.flatnonzero(np.diff(at, prepend=-1) > 1)
    words = np.add.reduceat(profile.likelihood[found], new_word, axis=0)
    first = np.searchsorted(at[new_word], starts)
    filled = np.flatnonzero(np.diff(first))
    shares = fit_mixtures(words, first[:-1][filled])
    out: list[dict[str, float]] = [{} for _ in texts]
    for i, row in zip(filled, shares, strict=True):
        out[i] = {profile.languages[j]: float(min(1.0, row[j])) for j in np.argsort(-row, kind="stable") if row[j] > 0}
    return out


def identify_languages(documents: DataFrame, profile: LanguageProfile) -> DataFrame:
    """Languages of every whole document, from its text alone.

    Returns doc_id bigint, lang_pred string (the main language; ``und`` if the text is null or
    has no letter), score double (its share of the words, 0 for ``und``), languages
    map<string,double>. One row per input row.
    """
    kind = pa.map_(pa.string(), pa.float64())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = identify(part.column(1).to_pylist(), profile)
            main = [next(iter(f.items()), (UNKNOWN, 0.0)) for f in found]
            yield pa.record_batch([part.column(0), pa.array([m[0] for m in main], pa.string()), pa.array([m[1] for m in main], pa.float64()),
                                   pa.array([list(f.items()) for f in found], kind)], names=["doc_id", "lang_pred", "score", "languages"])

    return texts_of(documents).mapInArrow(predict, "doc_id bigint, lang_pred string, score double, languages map<string,double>")


def in_known_languages(documents: DataFrame, profile: LanguageProfile) -> DataFrame:
    """The documents in which a language was found, with ``lang`` set to the main one; other columns stay.

    Documents without letters go, as their language is ``und``. An empty profile knows no language, so
    all documents stay as they are.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = identify([t or "" for t in part.column(part.schema.get_field_index("text")).to_pylist()], profile)
            at = part.schema.get_field_index("lang")
            main = pa.array([next(iter(f), None) for f in found], part.schema.field(at).type)
            yield part.set_column(at, part.schema.field(at), main).filter(pa.array([bool(f) for f in found]))

    return documents.mapInArrow(keep, documents.schema) if profile.languages else documents


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of learning: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that aren't held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    profile = learn_profile(documents.where(~held_out()))
    return identify_languages(documents, profile).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
