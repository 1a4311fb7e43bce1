"""Cache tokenizer results so that each distinct word is processed once instead of on every occurrence.

Texts are split at boundaries that no token can span. The resulting fragments repeat heavily, so each Python
worker keeps a bounded cache of their results.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldcast.llm.arrays import from_byte_buffer, to_byte_buffer
from foldcast.llm.texts import decoded

MEMO_ENTRIES = 400_000
MAX_CACHED_FRAGMENT_BYTES = 48
FRAGMENT_BATCH_SIZE = 1024


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against ``TOKENIZER_DIR``, if that variable is set."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()


class FragmentProcessor:
    """Split texts into fragments and apply `process_batch`, which maps a list of them to values of Arrow type `kind`.

    `find_boundaries` maps a byte array to a boolean mask of the bytes before which a text may be split.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        process_batch: Callable[[list[str]], Iterable],
        kind: pa.DataType,
    ):
        self._find_cuts = find_boundaries
        self._solve = process_batch
        self._kind = kind
        self._known = pa.array([], pa.binary())
        self._remembered = pa.array([], kind)

    def solve(self, texts: pa.BinaryArray) -> tuple[pa.Array, np.ndarray]:
        """Return the per-fragment results in order, and each text's offset into them."""
        data, offsets = to_byte_buffer(texts)
        boundaries = np.append(self._find_cuts(data), True)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        encoded = from_byte_buffer(data, boundaries).dictionary_encode()
        return self._results(encoded.dictionary).take(encoded.indices), np.searchsorted(
            boundaries, offsets
        )

    def ids(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Results must be packed 32-bit ids."""
        packed, text_offsets = self.solve(texts)
        data, byte_offsets = to_byte_buffer(packed)
        return data.view("<u4"), byte_offsets[text_offsets] // 4

    def _results(self, distinct: pa.BinaryArray) -> pa.Array:
        """Return each distinct fragment's result, computing cache misses and caching those that are short enough."""
        hit_positions = pc.index_in(self._known, value_set=distinct)
        result_indices = np.full(len(distinct), -1)
        result_indices[hit_positions.drop_null().to_numpy()] = np.flatnonzero(
            hit_positions.is_valid()
        )
        misses = distinct.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            list(decoded(misses[i : i + FRAGMENT_BATCH_SIZE]))
            for i in range(0, len(misses), FRAGMENT_BATCH_SIZE)
        )
        results = pa.concat_arrays(
            [
                self._remembered,
                *(pa.array(self._solve(batch), self._kind) for batch in batches),
            ]
        )

        is_cacheable = pc.less_equal(
            pc.binary_length(misses), MAX_CACHED_FRAGMENT_BYTES
        )
        # Evict the newest entries first, because the oldest ones are the most frequent words.
        retained = slice(max(0, MEMO_ENTRIES - len(misses)))
        self._remembered = pa.concat_arrays(
            [
                self._remembered[retained],
                results[len(self._known) :].filter(is_cacheable),
            ]
        )
        self._known = pa.concat_arrays(
            [self._known[retained], misses.filter(is_cacheable)]
        )
        return results.take(result_indices)
