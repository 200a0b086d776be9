"""Secret scans: a keyword automaton, anchored patterns at its hits, embedded checksums.

One Aho-Corasick automaton walks each lower-cased text. A pattern is tried only where
one of its keywords starts. Keys that carry a checksum of their own must pass it.
Long hexadecimal strings have no keyword, so a second walk looks for one: the text with
every hexadecimal digit written as the same sign, in which ``HEX_LENGTH`` signs in a row
are the keyword.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import slices, texts_of

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "checked")
#: Keywords (lower case) of each kind; the pattern is anchored where the keyword starts.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "checked": re.compile(r"(gh[pousr]_|npm_)([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
}
ASSIGNED_LENGTH, ACCESS_LENGTH, HEX_LENGTH = 6, 20, 24
HEX = re.compile(r"[0-9a-f]+")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_SIGNS = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))
LOWER = {i: i + 32 for i in range(65, 91)}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(match: re.Match) -> bool:
    """Whether the last six signs are the base-62 CRC-32 of the thirty before them."""
    value, text = zlib.crc32(match[2].encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        text = BASE62[digit] + text
    return text == match[3]


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in code points, by start, then kind.

    Matches of one kind never overlap; the leftmost wins, also over ones that are then
    found too short or fail their checksum.
    """
    found = []
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals have longer small forms
        lower = text.translate(LOWER)
    until = dict.fromkeys(KEYWORDS, 0)
    for last, (kind, length) in automaton.iter(lower):
        start = last - length + 1
        if start < until[kind] or not (match := PATTERNS[kind].match(text, start)):
            continue
        until[kind] = match.end()
        if (
            len(match[2]) >= ASSIGNED_LENGTH if kind == "assign"
            else match.end() - start >= ACCESS_LENGTH if kind == "access"
            else checksum_holds(match)
        ):
            found.append((start, match.end(), kind))
    # One byte for each code point, so that places agree: '?' is no hexadecimal digit.
    signs = text.encode("latin-1", "replace").translate(HEX_SIGNS)
    at = signs.find(b"\1" * HEX_LENGTH)
    while at >= 0:
        end = HEX.match(text, at).end()
        found.append((at, end, "hex"))
        at = signs.find(b"\1" * HEX_LENGTH, end)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


SPANS = "array<struct<start: int, end: int, kind: string>>"


def scan_documents(documents: DataFrame) -> DataFrame:
    """Secrets in every whole document: doc_id bigint, spans array of (start, end, kind).

    One row per input row. Null and empty texts have no spans; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for part in slices(batches):
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t, automaton)] for t in part.column(1).to_pylist()]
            yield pa.record_batch([part.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    return texts_of(documents).mapInArrow(scan, f"doc_id bigint, spans {SPANS}")


def redact(text: str | None, automaton: ahocorasick.Automaton, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``mark``; overlapping ones by a single mark."""
    if not text:
        return text
    parts, done = [], 0
    for start, end, _ in find_secrets(text, automaton):
        if end <= done:
            continue
        if start >= done:
            parts += [text[done:start], mark]
        done = end
    return "".join([*parts, text[done:]])


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with secrets in ``text`` replaced; rows, null texts and other columns stay as they are."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for part in slices(batches):
            at = part.schema.get_field_index("text")
            texts = pa.array([redact(t, automaton) for t in part.column(at).to_pylist()], part.schema.field(at).type)
            yield part.set_column(at, part.schema.field(at), texts)

    return documents.mapInArrow(clean, documents.schema)


def run_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, counted by kind, with their places as text and a digest of the basic ones."""
    found = scan_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "checked")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        of("checked").alias("n_checked"),
    )
