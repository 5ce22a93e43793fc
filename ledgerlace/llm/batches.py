"""Helpers for passing text to Arrow UDFs as UTF-8 bytes in size-limited batches."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Vectorized operations need a few dozen times their input size in memory, so slice batches to this size.
SLICE_BYTES = 2 * 1024**2


def to_utf8_bytes(col_name: str) -> Column:
    """Encode a column as UTF-8. Nulls become empty and invalid sequences become the replacement character."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).cast("binary")


def flatten_bytes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at ``offsets`` into a binary array; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.BinaryArray, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    start = 0
    while start < len(texts):
        _, offsets = flatten_bytes(texts[start:])
        stop = start + max(1, int(np.searchsorted(offsets, max_bytes, "right")) - 1)
        yield slice(start, stop)
        start = stop


def map_slices(
    col_name: str,
    func: Callable[[Iterator[pa.BinaryArray]], Iterator[pa.Array]],
    return_type: pa.DataType,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to each task's iterator of batch slices. It must produce one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[row_slice]
            for texts in batches
            for row_slice in iter_slices(texts, max_bytes)
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))(to_utf8_bytes(col_name))


def map_texts(
    col_name: str, func: Callable[[bytes], Any], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text."""

    def apply(slices: Iterator[pa.BinaryArray]) -> Iterator[pa.Array]:
        for texts in slices:
            yield pa.array([func(text) for text in texts.to_pylist()], return_type)

    return map_slices(col_name, apply, return_type)
