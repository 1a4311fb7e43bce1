"""Bins each feature at the exact quantiles of a fold's training rows.

Float32 values are mapped to order-preserving integer keys, and a radix select finds the quantiles of all features and
folds together, four bits per pass. Tasks return only counts, no rows are sampled, and the result does not depend on
partitioning.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from foldcast.models.passes import Block, add_up

MAX_BINS = 256
_RADIX_BITS = 4
_SIGN_BIT = np.uint32(1 << 31)


class BinningKey(NamedTuple):
    """Identifies a set of bin edges by fold and number of bins."""

    fold_no: int
    bins: int


def compute_quantile_edges(
    blocks: RDD, row_counts: Mapping[BinningKey, int], num_features: int
) -> dict[BinningKey, np.ndarray]:
    """Return ``bins - 1`` ascending edges per feature for each binning key.

    A value that spans several quantiles gets its own bin. `row_counts` gives the number of training rows in each
    key's fold.
    """
    ranks = {
        key: num_rows * np.arange(1, key.bins) // key.bins
        for key, num_rows in row_counts.items()
    }
    prefixes = {key: np.zeros((num_features, key.bins - 1), np.uint32) for key in ranks}
    for shift in range(32 - _RADIX_BITS, -1, -_RADIX_BITS):
        counts_below = add_up(blocks, partial(_count_below_candidates, prefixes, shift))
        digits = {
            key: (counts_below[key] <= ranks[key][:, None]).sum(
                axis=-1, dtype=np.uint32
            )
            for key in prefixes
        }
        prefixes = {
            key: prefix | digits[key] << shift for key, prefix in prefixes.items()
        }
    return {
        key: _separate_duplicate_edges(_from_sortable_keys(sort_keys))
        for key, sort_keys in prefixes.items()
    }


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of its feature's edges that are below it."""
    return np.array(
        [
            bin_edges.searchsorted(values).astype(np.uint8)
            for values, bin_edges in zip(features, edges)
        ]
    )


def _count_below_candidates(
    found: Mapping[BinningKey, np.ndarray], shift: int, blocks: Iterable[Block]
) -> Iterator:
    """Count the training values below each candidate: a bit prefix in `found` extended by one nonzero digit."""
    digits = np.arange(1, 1 << _RADIX_BITS, dtype=np.uint32) << shift
    for block in blocks:
        binning_keys = [
            key for key in found if block.trains and key.fold_no == block.fold_no
        ]
        sorted_cols = (
            [np.sort(_to_sortable_keys(col)) for col in block.features]
            if binning_keys
            else []
        )
        for key in binning_keys:
            yield key, np.array(
                [
                    col.searchsorted(prefix[:, None] | digits)
                    for col, prefix in zip(sorted_cols, found[key])
                ]
            )


def _to_sortable_keys(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint32)
    return np.where(bits & _SIGN_BIT, ~bits, bits | _SIGN_BIT)


def _from_sortable_keys(keys: np.ndarray) -> np.ndarray:
    return np.where(keys & _SIGN_BIT, keys ^ _SIGN_BIT, ~keys).view(np.float32)


def _separate_duplicate_edges(edges: np.ndarray) -> np.ndarray:
    is_duplicate = np.pad(edges[:, :-1] == edges[:, 1:], [(0, 0), (0, 1)])
    return np.where(is_duplicate, np.nextafter(edges, np.finfo(np.float32).min), edges)
