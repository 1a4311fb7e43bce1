"""Conversions between Arrow batches and the NumPy matrices used in tasks, which have shape (columns, rows)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def as_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a (columns, rows) matrix, with nulls as NaN."""
    arrays = [batch[name].to_numpy(zero_copy_only=False) for name in columns]
    return np.array(arrays).reshape(len(columns), batch.num_rows)


def iter_group_matrices(
    batches: Iterable[pa.RecordBatch], key: str, columns: Sequence[str]
) -> Iterator[tuple[int, np.ndarray]]:
    """Group each batch by an integer key and yield (key value, matrix) pairs in the `as_matrix` layout."""
    for batch in batches:
        keys = batch[key].to_numpy()
        values = as_matrix(batch, columns)
        for key_value in np.unique(keys).tolist():
            yield key_value, values.compress(keys == key_value, axis=1)


def split_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by an integer key and yield (key value, matching rows) pairs."""
    for batch in batches:
        keys = batch[key].to_numpy()
        for key_value in np.unique(keys).tolist():
            yield key_value, batch.filter(keys == key_value)


def chunk_by_key(
    batches: Iterable[pa.RecordBatch], key: str, chunk_size: int
) -> Iterator[tuple[int, pa.Table]]:
    """Split by a low-cardinality key like `split_by_key`, buffering the output into tables of `chunk_size` rows.

    Only the last chunk for each key value may be smaller.
    """
    buffers = defaultdict(list)
    counts = defaultdict(int)
    for key_value, batch in split_by_key(batches, key):
        buffers[key_value].append(batch)
        counts[key_value] += len(batch)
        while counts[key_value] >= chunk_size:
            table = pa.Table.from_batches(buffers[key_value])
            yield key_value, table[:chunk_size]
            buffers[key_value], counts[key_value] = (
                table[chunk_size:].to_batches(),
                len(table) - chunk_size,
            )
    yield from (
        (key_value, pa.Table.from_batches(buffer))
        for key_value, buffer in buffers.items()
        if counts[key_value]
    )


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a (list length, rows) matrix, with nulls as NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).T


def matrix_to_list_array(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, len(values), dtype=np.int32), values.T.ravel()
    )


def zero_fill_non_finite(values: np.ndarray) -> np.ndarray:
    """Replace NaN and infinite values with 0."""
    return np.where(np.isfinite(values), values, 0)
