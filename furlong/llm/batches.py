"""Small helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; a null counts as an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def text_slices(batch: pa.RecordBatch, text: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts a batch into runs of whole rows that hold about ``limit`` bytes of text each.

    A text longer than ``limit`` is a slice of its own and is never cut.
    """
    texts = texts_of(batch.column(text))
    first, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t) > limit:
            yield batch.slice(first, i - first), texts[first:i]
            first, held = i, 0
        held += len(t)
    if first < len(texts):
        yield batch.slice(first), texts[first:]


def binary_array(data, offsets) -> pa.Array:
    """An Arrow binary array over one buffer; row i is ``data[offsets[i]:offsets[i + 1]]``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype("int32")), pa.py_buffer(data)])


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are no more, the same ones in every run: those whose key hashes low."""
    total = rows.count()
    if total <= size:
        return rows
    steps = 1 << 40
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(steps)) < size * steps // total)
