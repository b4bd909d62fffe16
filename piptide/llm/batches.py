"""Helpers for processing Arrow batches with NumPy, in slices that bound a task's memory regardless of input size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20
# For operations that allocate several numeric values per input byte.
SMALL_SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the sizes of contiguous segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = (
        [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if len(values)
        else []
    )
    return map(slice, boundaries, boundaries[1:])


def spans(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding each slice's last item, is below `limit`."""
    return runs(sizes_to_offsets(sizes)[:-1] // limit)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets without copying the data. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _text_spans(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return spans(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about `max_bytes` bytes of `text`. Individual texts are never split."""
    return (
        batch[span]
        for batch in batches
        for span in _text_spans(batch["text"], max_bytes)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column
) -> Column:
    """Apply `func` as an Arrow UDF with one result per text. Only the texts and the results are serialized."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        # Reused Python workers would otherwise hold Arrow memory from earlier tasks while NumPy allocates more.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [func(texts[span]) for span in _text_spans(texts, SMALL_SLICE_BYTES)]
        )

    # Mark the UDF nondeterministic so Spark doesn't inline it into filters or push it below the rebalancing shuffle.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(text_col)
