"""Exact removal of long repeated strings, by prefix-free parsing of the whole corpus.

A string of ``LENGTH`` bytes is repeated if it also starts earlier in the corpus. Sorting
all suffixes would find these strings, but highly repetitive text parses into far fewer
phrases than it has bytes:

1. Parse. A rolling hash runs over every text. In each string of LENGTH bytes, the place
   with the smallest hash is its trigger. Neighbouring strings with the same trigger form a
   phrase. Triggers depend on content alone, so equal passages parse into equal phrases
   wherever they lie.
2. Dictionary. Equal phrases are brought together. All but the first are repeated
   from end to end, without a look at their suffixes.
3. Order. Only where different phrases share a trigger can a string recur inside another
   phrase. The LENGTH-byte prefixes of their suffixes are brought together, each with its
   place in the corpus, and all but the first are repeated.

Tasks combine equal phrases and equal strings before they're sent, so a passage that a
third of all documents share reaches the task that owns it as one entry from each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import loosened, slices, squeezed, texts_of
from contrail.session import materialize

#: Bytes of a string that counts as a passage, and of the strings that the rolling hash covers.
LENGTH, GRAM = 100, 24
WINDOW = LENGTH - GRAM + 1
SIDE = (LENGTH - GRAM) // 2
#: Different phrases with one trigger that a task sends on before it reports them as many.
CROWD = 8
#: Bytes hashed at once; longer texts are parsed in steps.
STEP = 4_000_000
#: Phrases or strings that a task combines before it sends them on.
HELD = 1_500_000
NO_ID = np.iinfo(np.int64).min
PLACE_BITS = np.uint64(23)

#: A phrase or a string: its hashes, its place in the corpus, how many strings it stands for, what is known of it.
ENTRY = np.dtype([("trigger", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("key", "<i4"), ("start", "<i4"), ("count", "<i4"), ("known", "u1")])
OPEN, REPEATED, SHARED, CROWDED, WITNESS = range(5)
SPANS = "doc bigint, key int, start int, count int, known int, trigger bigint"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out += b
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the GRAM and of the 64 bytes from each place."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x94D049BB133111EB)
    for size in (1, 2, 4, 8):
        h = _mix(h[:-size], h[size:])
    gram = _mix(h[: -(GRAM - 16)], h[GRAM - 16 :])
    for size in (16, 32):
        h = _mix(h[:-size], h[size:])
    return gram, h


def string_hashes(h64: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the LENGTH bytes from each of the given places."""
    return _mix(h64[at], h64[at + LENGTH - 64])


def parse(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of joined texts that end at ``ends``: first string, number of strings, trigger and content hash."""
    gram, h64 = _hashes(data)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    least = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)
    size = 1
    while size * 2 <= WINDOW:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (WINDOW - size)], least[WINDOW - size :])
    trigger = (least & low).astype(np.int64)  # of the string that starts at each place
    whole = np.ones(len(trigger) + 1, dtype=bool)  # strings that end in the text where they start
    for end in ends:
        whole[max(0, end - LENGTH + 1) : end] = False
    whole[-1] = False
    new = np.diff(trigger, prepend=-1, append=-1) != 0
    first = np.flatnonzero(whole & (new | ~np.concatenate([[False], whole[:-1]])))
    stop = np.flatnonzero(~whole | new)
    count = stop[np.searchsorted(stop, first, side="right")] - first
    last = first + count - 1 + LENGTH - 64
    content = _mix(_mix(h64[first], h64[(first + last) // 2]), h64[last] + count.astype(np.uint64)) >> np.uint64(16)
    # Any string holds SIDE bytes before its trigger or after it: a byte of a hash of either goes on top.
    at = trigger[first]
    for shift, side in ((56, at - SIDE), (48, at)):
        around = _mix(gram[np.maximum(side, 0)], gram[np.minimum(np.maximum(side, 0) + SIDE, len(gram) - 1)])
        content |= (around >> np.uint64(56)) << np.uint64(shift)
    return first, count, gram[at], content


def _pieces(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as joined bytes of about STEP at most: data, ends, doc, key and the offset of each in its text."""
    data, ends, rows, held = [], [], [], 0
    pack = lambda: (np.frombuffer(b"".join(data), dtype=np.uint8), np.array(ends), *np.array(rows, dtype=np.int64).T)
    for doc, key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2), strict=True):
        raw = text.as_buffer().to_pybytes()
        for start in range(0, max(1, len(raw) - LENGTH + 1), STEP):
            piece = raw[start : start + STEP + LENGTH - 1]
            if len(piece) < LENGTH:
                continue
            data.append(piece)
            held += len(piece)
            ends.append(held)
            rows.append((doc, key, start))
            if held >= STEP // 2:
                yield pack()
                data, ends, rows, held = [], [], [], 0
    if rows:
        yield pack()


def settle(entries: np.ndarray, last: bool) -> None:
    """Note on the entries what they show of each other.

    Of equal ones (trigger and content), all but the first in the corpus are REPEATED. The others
    are CROWDED if their trigger has a crowd of contents, or a WITNESS of one; on the last call they
    are SHARED if another content agrees on either side of the trigger. Rows that stand for the same
    place in the corpus don't repeat each other.
    """
    order = np.argsort(entries["trigger"], kind="stable")
    same = np.diff(entries["trigger"][order]) == 0
    order = order[np.append(same, False) | np.insert(same, 0, False)]
    if not len(order):
        return
    group = entries[order]
    by = np.lexsort([group[c] for c in ("start", "key", "doc", "content", "trigger")])
    order, group = order[by], group[by]
    trigger, content, known = group["trigger"], group["content"], group["known"]
    new_trigger = np.insert(trigger[1:] != trigger[:-1], 0, True)
    new = new_trigger | np.insert(content[1:] != content[:-1], 0, True)
    first = group[np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))]
    later = np.logical_or.reduce([group[c] != first[c] for c in ("doc", "key", "start")])
    starts = np.flatnonzero(new_trigger)
    crowded = (np.add.reduceat(new, starts, dtype=np.int64) > CROWD) | (np.maximum.reduceat(known, starts) == WITNESS)
    crowded = np.repeat(crowded, np.diff(np.append(starts, len(group))))
    shared = np.zeros(len(group), dtype=bool)
    for shift in (56, 48) if last else ():
        side = (content >> np.uint64(shift)) & np.uint64(255)
        by = np.lexsort((content, side, trigger))
        starts = np.flatnonzero(np.insert((np.diff(trigger[by]) != 0) | (np.diff(side[by]) != 0), 0, True))
        ends = np.append(starts[1:], len(by))
        differ = content[by][starts] != content[by][ends - 1]
        shared[by] |= np.repeat(differ, ends - starts)
    entries["known"][order] = np.where(known != OPEN, known, np.select([later, crowded, shared], [REPEATED, CROWDED, SHARED], OPEN))


def _runs(entries: np.ndarray) -> np.ndarray:
    """Join repeated entries whose strings follow each other without a gap."""
    entries = entries[np.lexsort([entries[c] for c in ("start", "key", "doc")])]
    joined = (entries["doc"][1:] == entries["doc"][:-1]) & (entries["key"][1:] == entries["key"][:-1]) & (entries["start"][1:] <= entries["start"][:-1] + entries["count"][:-1])
    starts = np.flatnonzero(np.insert(~joined, 0, True)) if len(entries) else np.array([], dtype=np.int64)
    runs = entries[starts]
    if len(runs):
        runs["count"] = np.maximum.reduceat(entries["start"] + entries["count"], starts) - runs["start"]
    return runs


def _to_send(held: list[np.ndarray], parts: int, owner_by: str) -> pa.RecordBatch:
    """Combine a task's entries; one row for each part that has to see some of them.

    Open entries go to the part that owns their ``owner_by``. Settled ones are only passed on, spread by document.
    """
    entries = np.concatenate(held)
    settle(entries, last=False)
    known = entries["known"]
    crowded = entries[known == CROWDED]
    witnesses = crowded[np.unique(crowded["trigger"], return_index=True)[1]]
    witnesses["known"] = WITNESS
    entries = np.concatenate([entries[known == OPEN], witnesses, crowded, _runs(entries[known == REPEATED])])
    by = np.where(np.isin(entries["known"], (OPEN, WITNESS)), entries[owner_by], entries["doc"].astype(np.uint64))
    owner = (by % np.uint64(parts)).astype(np.int32)
    order = np.argsort(owner, kind="stable")
    entries, owner = entries[order], owner[order]
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    blocks = [b"".join(entries[c][a:b].tobytes() for c in ENTRY.names) for a, b in zip(cuts, [*cuts[1:], len(entries)], strict=True)]
    return pa.record_batch([pa.array(owner[cuts], pa.int32()), pa.array(blocks, pa.binary())], names=["part", "entries"])


def _received(block: bytes) -> np.ndarray:
    entries, at = np.empty(len(block) // ENTRY.itemsize, dtype=ENTRY), 0
    for name in ENTRY.names:
        kind = ENTRY[name]
        entries[name] = np.frombuffer(block, kind, len(entries), at)
        at += kind.itemsize * len(entries)
    return entries


def _settled(table: pa.Table) -> pa.Table:
    """Spans that one part finds repeated, or shared with other phrases."""
    entries = np.concatenate([_received(b) for b in table.column("entries").to_pylist()])
    settle(entries, last=True)
    known = entries["known"]
    out = np.concatenate([entries[np.isin(known, (SHARED, CROWDED))], _runs(entries[known == REPEATED])])
    columns = {c: out[c] for c in ("doc", "key", "start", "count")}
    return pa.table(columns | {"known": out["known"].astype(np.int32), "trigger": out["trigger"].view(np.int64)})


def _combined(entries_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], texts: DataFrame, parts: int, owner_by: str) -> DataFrame:
    """Bring equal entries of all texts together; see SPANS for the result."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches):
            for entries in entries_of(part):
                held.append(entries)
                size += len(entries)
                if size >= HELD:
                    yield _to_send(held, parts, owner_by)
                    held, size = [], 0
        if size:
            yield _to_send(held, parts, owner_by)

    return texts.mapInArrow(send, "part int, entries binary").groupBy("part").applyInArrow(_settled, SPANS)


def _phrases(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    for data, ends, doc, key, offset in _pieces(part):
        first, count, trigger, content = parse(data, ends)
        text = np.searchsorted(ends, first, side="right")
        entries = np.zeros(len(first), dtype=ENTRY)
        entries["trigger"], entries["content"], entries["count"] = trigger, content, count
        entries["doc"], entries["key"] = doc[text], key[text]
        entries["start"] = first - np.insert(ends, 0, 0)[text] + offset[text]
        yield entries


def _strings(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Every string of the phrases named in ``spans``, as an entry of its own.

    Equal strings have the same trigger, so its owner compares them, and what a phrase sends stays
    together. Strings of crowded triggers are dealt one by one instead.
    """
    for doc, key, text, spans in zip(part.column(0), part.column(1), loosened(part.column(2)), part.column(3), strict=True):
        raw = np.frombuffer(text, dtype=np.uint8)
        found = []
        for span in sorted(spans.as_py(), key=lambda s: s["start"]):
            start, count = span["start"], span["count"]
            entries = np.zeros(count, dtype=ENTRY)
            entries["start"] = np.arange(start, start + count)
            entries["content"] = np.int64(span["trigger"]).astype(np.uint64)
            entries["known"] = span["known"]
            found.append(entries)
        entries = np.concatenate(found)
        at = entries["start"]
        low = 0
        while low < len(at):
            high = int(np.searchsorted(at, int(at[low]) + STEP))
            own = at[low:high]
            entries["trigger"][low:high] = string_hashes(_hashes(raw[own[0] : own[-1] + LENGTH])[1], own - own[0])
            low = high
        alone = entries["known"] == CROWDED
        entries["content"][alone] = entries["trigger"][alone]
        entries["doc"], entries["key"], entries["count"], entries["known"] = doc.as_py(), key.as_py(), 1, OPEN
        yield entries


def with_repeats(documents: DataFrame, name: str) -> DataFrame:
    """The documents with the runs of strings that also start earlier, as column ``name``.

    The column holds an array of (start, count): places of bytes in the UTF-8 text and number of
    strings; null where nothing is repeated. The column text comes squeezed. Documents come in the
    order of doc_id, null first; rows of the same doc_id are ordered by a hash of their text, and rows
    that agree in both count as one document. Null texts are empty.
    """
    spark = documents.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc")
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    unique = documents.groupBy(doc).count().where("count > 1").isEmpty()
    key = (F.lit(0) if unique else F.hash(text)).alias("key")  # a constant takes no room in the shuffles
    texts = documents.select(doc, key, text)
    grouped = lambda spans, *columns: spans.groupBy("doc", "key").agg(F.collect_list(F.struct("start", "count", *columns)).alias("spans"))

    phrases = materialize(_combined(_phrases, texts, parts, "trigger"), "phrases")
    repeated = F.col("known") == REPEATED
    unclear = squeezed(texts).join(grouped(phrases.where(~repeated), "known", "trigger"), ["doc", "key"])
    strings = _combined(_strings, unclear, parts, "content").where(repeated)
    repeats = grouped(phrases.where(repeated).unionByName(strings)).toDF(f"{name}_doc", f"{name}_key", name)
    marked = squeezed(documents.select("*", doc.alias(f"{name}_doc"), key.alias(f"{name}_key")))
    return marked.join(repeats, [f"{name}_doc", f"{name}_key"], "left").select(*documents.columns, name)


def cut(raw: bytes, runs: list[dict] | None) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes that stay, and the maximal runs of removed bytes as (start, end)."""
    removed: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["count"] - 1 + LENGTH) for r in runs or []):
        if removed and start <= removed[-1][1]:
            removed[-1] = (removed[-1][0], max(end, removed[-1][1]))
        else:
            removed.append((start, end))
    edges = [0, *(e for span in removed for e in span), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), removed


def removed_repeats(documents: DataFrame) -> DataFrame:
    """What is left of every document: doc_id bigint, n_bytes bigint, removed array of (start, end), kept binary.

    One row per input row; see with_repeats for nulls and repeated rows.
    """
    marked = with_repeats(texts_of(documents), "repeats")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            kept, removed = zip(*map(cut, loosened(part.column(1)), part.column(2).to_pylist()), strict=True)
            sizes = [len(k) + sum(b - a for a, b in r) for k, r in zip(kept, removed, strict=True)]
            spans = [[{"start": a, "end": b} for a, b in r] for r in removed]
            yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "removed", "kept"])

    return marked.mapInArrow(remove, "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages taken out of ``text``; other columns and null texts stay.

    Where a passage starts or ends within a character, the rest of the character goes too.
    """
    name = "repeats" + "_" * max(map(len, documents.columns))
    marked = with_repeats(documents, name)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            at = part.schema.get_field_index("text")
            texts = [None if t is None else cut(t, r)[0].decode(errors="ignore")
                     for t, r in zip(loosened(part.column(at)), part.column(part.num_columns - 1).to_pylist(), strict=True)]
            part = part.set_column(at, pa.field("text", pa.string()), pa.array(texts, pa.string()))
            yield part.select(range(part.num_columns - 1))

    return marked.mapInArrow(remove, documents.schema)


def run_removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many bytes repeat earlier passages, and a digest of what stays."""
    left = removed_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
