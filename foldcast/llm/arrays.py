"""NumPy helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd 64-bit multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split the items into consecutive slices whose total weight, excluding the last item, is below `limit`."""
    batch_ids = sizes_to_offsets(weights)[:-1] // limit
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*batch_starts, len(weights)]))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the values found in `value_set`. Hashing is much faster than the sort-based `np.isin`."""
    return pc.is_in(pa.array(values), value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two unsigned 64-bit hashes into one. The result depends on the argument order."""
    mixed = left * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(32))


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window in log(window_size) steps. The two subwindows combined in a step may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions inside any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group the values into one list per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def to_byte_buffer(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and the offsets of the strings within it."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a byte buffer and offsets. This is the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
