"""Arrow helpers shared by the operators that run numpy or text code in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: Characters of text that a task holds at once; a single longer text still goes through whole.
SLICE_CHARS = 4_000_000


def texts_of(documents: DataFrame) -> DataFrame:
    """(doc_id bigint, text string) of a document table: null text is empty, other columns go."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about SLICE_CHARS bytes of ``column`` at most."""
    for batch in batches:
        start, held = 0, 0
        at = batch.schema.get_field_index(column)
        sizes = pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False)
        for i, size in enumerate(sizes):
            size = 0 if size != size else int(size)
            if i > start and held + size > SLICE_CHARS:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)


def squeezed(frame: DataFrame, column: str = "text") -> DataFrame:
    """The frame with a text column as compressed UTF-8, to shuffle whole texts at half their size; see loosened."""
    schema = StructType([StructField(f.name, BinaryType()) if f.name == column else f for f in frame.schema])

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for part in slices(batches, column):
            at = part.schema.get_field_index(column)
            small = [None if t is None else press.compress(t.encode()) for t in part.column(at).to_pylist()]
            yield part.set_column(at, pa.field(column, pa.binary()), pa.array(small, pa.binary()))

    return frame.mapInArrow(squeeze, schema)


def loosened(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 texts of a squeezed column, one at a time."""
    expand = zstandard.ZstdDecompressor()
    for value in column:
        raw = value.as_py()
        yield None if raw is None else expand.decompress(raw)
