"""Packing token streams into training sequences of several context sizes.

Documents longer than the largest context are cut into full windows. What is left of
them, and every shorter document, goes to the tier of the smallest context that holds
it. Long windows are filled first: their gaps take the largest pieces of shorter tiers
that fit, and a cut piece closes the rest. Each shorter tier is then packed into windows
of its own size. Full windows of any tier need no padding; a task pads one window at most.
Sequences are dealt to step groups of equal token counts.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import slices, texts_of
from contrail.llm.vocabularies import byte_level_encoder, tokenizer_file

#: Context sizes in tokens, longest first: powers of two.
CONTEXTS = (1024, 512, 256, 128)
#: Tokens that the sequences of one step group hold together.
STEP_TOKENS = 65_536
END_OF_DOCUMENT = 0

PACKED = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, context int, step_group bigint")


class TieredPacker:
    """Packs the documents of one task; rows are (doc_id, start, length, ids, doc_tokens, sequence, offset, context, group)."""

    def __init__(self, task: int, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS):
        self.contexts, self.step_tokens = contexts, step_tokens
        #: For each context, pieces waiting: (length, order, doc_id, start, ids, doc_tokens), by length.
        self.waiting: dict[int, list[tuple]] = {c: [] for c in contexts}
        self.held = dict.fromkeys(contexts, 0)
        self.sequence = self.group = task << 40
        self.order = self.grouped = 0
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple], context: int) -> None:
        if self.grouped + context > self.step_tokens:
            self.group, self.grouped = self.group + 1, 0
        self.grouped += context
        offset = 0
        for length, _, doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, length, ids, total, self.sequence, offset, context, self.group))
            offset += length
        self.sequence += 1

    def _wait(self, doc_id: int | None, start: int, ids: bytes, total: int) -> None:
        length = len(ids) // 4
        tier = min(c for c in self.contexts if c >= length)
        self.order += 1
        self.held[tier] += length
        insort(self.waiting[tier], (length, self.order, doc_id, start, ids, total), key=lambda p: p[:2])

    def _take(self, tier: int, at: int) -> tuple:
        piece = self.waiting[tier].pop(at)
        self.held[tier] -= piece[0]
        return piece

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Route one document: full windows leave at once, the rest waits in its tier."""
        longest, total = self.contexts[0], len(ids) // 4
        start = 0
        while total - start >= longest:
            self.order += 1
            self._emit([(longest, self.order, doc_id, start, ids[4 * start : 4 * (start + longest)], total)], longest)
            start += longest
        if start < total:
            self._wait(doc_id, start, ids[4 * start :], total)

    def _fill(self, context: int) -> list[tuple]:
        """Take waiting pieces for one window: the largest that fit, then a cut one for the rest."""
        tiers = [c for c in self.contexts if c <= context]
        pieces, room = [], context
        while room and (filled := [c for c in tiers if self.waiting[c]]):
            fits = ((c, bisect_right(self.waiting[c], room, key=lambda p: p[0]) - 1) for c in filled)
            tier, at = next((x for x in fits if x[1] >= 0), (filled[-1], -1))
            piece = self._take(tier, at)
            if piece[0] > room:
                _, order, doc_id, start, ids, total = piece
                piece = (room, order, doc_id, start, ids[: 4 * room], total)
                self._wait(doc_id, start + room, ids[4 * room :], total)
            pieces.append(piece)
            room -= piece[0]
        return pieces

    def pack(self, last: bool = False) -> list[tuple]:
        """Fill windows, the longest context first, and return their pieces.

        Less than a window stays for later; the last call puts it into one padded window.
        """
        for context in self.contexts:
            while self.waiting[context] and sum(self.held[c] for c in self.contexts if c <= context) >= context:
                self._emit(self._fill(context), context)
        if last and (pieces := self._fill(self.contexts[0])):
            self._emit(pieces, self.contexts[0])
        out, self.rows = self.rows, []
        return out


def pack_documents(documents: DataFrame, tokenizer: str, contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """Pack all documents into sequences; one row for each piece of a document.

    ``ids`` are the piece's token ids (little-endian unsigned 32-bit); every document ends
    with the id END_OF_DOCUMENT, so null and empty texts give one token. ``start`` counts the
    document's ids before the piece, ``offset`` those before it in its sequence. Rows that
    repeat a doc_id are packed separately. Other columns are ignored.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = [field.split()[0] for field in PACKED.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = byte_level_encoder(tokenizer), TieredPacker(TaskContext.get().partitionId(), contexts)
        table = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
        for part in slices(batches):
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                packer.add(doc_id, encoder.encode(text) + end)
            if rows := packer.pack():
                yield table(rows)
        if rows := packer.pack(last=True):
            yield table(rows)

    return texts_of(documents).mapInArrow(pack, PACKED)


def packed_pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The packing plan without the ids themselves: a checksum stands for them."""
    packed = pack_documents(documents, tokenizer)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_group",
    )


def run_packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder packed into training sequences, as one row per piece."""
    return packed_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
