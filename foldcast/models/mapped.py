"""Read-only, memory-mapped arrays for data that is reused across many passes.

Spark resends a cached partition from the JVM to Python for every task. For a memory-mapped array it sends only the
file path, and the OS page cache keeps as much of the contents in memory as fits.
"""

import mmap
import uuid
from collections.abc import Callable

import numpy as np

ArrayStore = Callable[[np.ndarray], np.ndarray]


class MappedArray(np.ndarray):
    """A read-only array that is pickled by file path. Views and other derived arrays are pickled by value."""

    path: str | None = None

    def __reduce_ex__(self, protocol: int):
        if self.path is None:
            return np.asarray(self).__reduce_ex__(protocol)
        return _open_mapped_array, (self.path, self.dtype.str, self.shape)


def to_mapped(folder: str, array: np.ndarray) -> MappedArray:
    """Write a non-empty array to a new file and memory-map it. `folder` must be mounted on all executors."""
    path = f"{folder}/{uuid.uuid4().hex}"
    with open(path, "xb") as file:
        file.write(np.ascontiguousarray(array))
    return _open_mapped_array(path, array.dtype.str, array.shape)


def _open_mapped_array(path: str, dtype: str, shape: tuple[int, ...]) -> MappedArray:
    with open(path, "rb", buffering=0) as file:
        array = MappedArray(
            shape, dtype, mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        )
    array.path = path
    return array
