"""Helpers for text batches stored as flat NumPy arrays, where row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice holds at most ``max_bytes`` of ``column`` plus one value."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
            // max_bytes
        )
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row of ``values``."""
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * item_bytes)
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    ).cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row in ascending order and deduplicate it. Return the values and their new offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_run_start = run_start_mask(values)
    is_run_start[offsets[offsets < len(values)]] = True
    return values[is_run_start], sizes_to_offsets(is_run_start)[offsets]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ``values`` in ascending order. Return each element's code and each code's first-occurrence index."""
    sort_indices = np.argsort(values)
    is_run_start = run_start_mask(values[sort_indices])
    codes = np.empty(len(values), np.int64)
    codes[sort_indices] = np.cumsum(is_run_start) - 1
    return codes, np.minimum.reduceat(sort_indices, np.flatnonzero(is_run_start))
