"""NumPy views of Arrow string arrays, and operations on ragged arrays.

A ragged array has one variable-length run of values per row, stored as a flat array plus
``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with their offsets."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32, count)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from ``data`` and its byte ``offsets``."""
    offset_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive, balanced slices of up to about ``max_bytes``, never splitting a value."""
    return (
        values[row_slice]
        for row_slice in partition_runs(to_raw_bytes(values)[1], max_bytes)
    )


def rebatch(batches: Iterable[Batch], min_bytes: int) -> Iterator[Batch]:
    """Rebatch arrays, or record batches with a ``text`` column, to 1-2 times ``min_bytes``."""
    buffer: list[Batch] = []

    def flush_buffer() -> Batch:
        concat = (
            pa.concat_arrays if isinstance(buffer[0], pa.Array) else pa.concat_batches
        )
        combined = concat(buffer)
        buffer.clear()
        pa.default_memory_pool().release_unused()
        return combined

    # Python workers are reused across tasks and would otherwise retain their peak memory.
    release_memory()
    for batch in batches:
        texts = batch if isinstance(batch, pa.Array) else batch["text"]
        for row_slice in partition_runs(to_raw_bytes(texts)[1], min_bytes):
            buffer.append(batch[row_slice])
            if sum(chunk.nbytes for chunk in buffer) >= min_bytes:
                yield flush_buffer()
    if buffer:
        yield flush_buffer()
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS, since Arrow and NumPy cannot reuse each other's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def partition_runs(offsets: np.ndarray, size: int) -> list[slice]:
    """Partition the runs into consecutive slices of up to about ``size`` values each."""
    split_points = np.linspace(
        0, offsets[-1], -(-int(offsets[-1]) // size), endpoint=False
    )
    boundaries = sorted(
        {0, *np.searchsorted(offsets, split_points).tolist(), len(offsets) - 1}
    )
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets (a prefix sum starting at 0)."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start
