"""Task-local geometry for a distributed 2D nearest neighbour search using Chebyshev distance (the maximum norm).

Point arrays have shape (2, n), with one row per axis.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_MAX_BATCH_ELEMENTS = 1 << 13


class Cells(NamedTuple):
    """A k-d tree that partitions the plane into cells. Nodes are stored in level order."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Fit a tree that splits the sample evenly into 2^`depth` cells.

        Splitting on the axis with the larger interquartile range keeps lines of tied values together.
        """
        subsets, axes, cuts = [sample], [], []
        for node in range(2**depth - 1):
            subset = subsets[node] if subsets[node].size else np.zeros((2, 1))
            q1, median, q3 = np.quantile(subset, [0.25, 0.5, 0.75], axis=1)
            axes.append(axis := np.argmax(q3 - q1))
            cuts.append(median[axis])
            subsets += [
                subset[:, subset[axis] < median[axis]],
                subset[:, subset[axis] >= median[axis]],
            ]
        return cls(np.array(axes), np.array(cuts))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        node = np.zeros(points.shape[1], int)
        indices = np.arange(points.shape[1])
        for _ in range(len(self.cuts).bit_length()):
            node += (
                node
                + 1
                + (
                    points.take(self.axes.take(node) * len(indices) + indices)
                    >= self.cuts.take(node)
                )
            )
        return node - len(self.cuts)

    def encloses(self, cell: int, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a mask of the points in `cell` whose search radius overlaps no other cell."""
        padded_radius = np.where(radius > 0, _pad_radius(points, radius), 0)
        low = points - padded_radius
        high = points + padded_radius
        is_interior = np.ones(len(radius), bool)
        node = cell + len(self.cuts)
        while node:
            node, is_right = divmod(node - 1, 2)
            is_interior &= (
                low[self.axes[node]] >= self.cuts[node]
                if is_right
                else high[self.axes[node]] < self.cuts[node]
            )
        return is_interior

    def touched(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point and cell indices for every cell that a point's search radius overlaps.

        A point with radius 0 matches only its own cell.
        """
        padded_radius = np.where(radius > 0, _pad_radius(points, radius), 0)
        low = points - padded_radius
        high = points + padded_radius
        indices = np.arange(len(radius))
        node = np.zeros(len(radius), int)
        for _ in range(len(self.cuts).bit_length()):
            left = low[self.axes[node], indices] < self.cuts[node]
            right = high[self.axes[node], indices] >= self.cuts[node]
            indices = np.append(indices[left], indices[right])
            node = np.append(2 * node[left] + 1, 2 * node[right] + 2)
        return indices, node - len(self.cuts)


def _pad_radius(points: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Pad the radius so rounding error cannot exclude a point exactly on the boundary."""
    return radius + 1e-15 * (radius + np.abs(points))


class _StripIndex:
    """A spatial index that splits one axis into strips of `width` points and sorts each strip along the other axis."""

    def __init__(
        self, points: np.ndarray, sort_orders: np.ndarray, width: int, offset: int = 0
    ):
        (along, across), (along_order, across_order) = points, sort_orders
        strip = np.empty(len(along), np.uint16)
        strip[across_order] = (np.arange(len(along)) + offset) // width
        order = along_order[np.argsort(strip[along_order], kind="stable")]
        self.along = along[order]
        self.across = across[order]
        self.strip = strip[order]
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))
        bounds = np.concatenate(
            [[-np.inf], across[across_order[width - offset :: width]], [np.inf]]
        )
        self.room = np.minimum(
            self.across - bounds[self.strip], bounds[self.strip + 1] - self.across
        )

    def covered(self, points: np.ndarray, half_window: int) -> np.ndarray:
        """Return the radius around each point that is fully covered by scanning `half_window` entries on each side."""
        if 4 * len(points) < len(self.along):
            positions = self.places[points]
            coverage = self.room[positions]
            for edges in (positions - half_window, positions + half_window):
                clipped = edges.clip(0, len(self.along) - 1)
                in_strip = (clipped == edges) & (
                    self.strip[clipped] == self.strip[positions]
                )
                np.minimum(
                    coverage,
                    np.abs(self.along[clipped] - self.along[positions]),
                    out=coverage,
                    where=in_strip,
                )
            return coverage
        gaps = np.where(
            self.strip[half_window:] == self.strip[:-half_window],
            self.along[half_window:] - self.along[:-half_window],
            np.inf,
        )
        coverage = self.room.copy()
        for side in (coverage[half_window:], coverage[:-half_window]):
            np.minimum(side, gaps, out=side)
        return coverage[self.places[points]]

    def kth_distance(self, points: np.ndarray, half_window: int, k: int) -> np.ndarray:
        """Return each point's distance to its k-th nearest neighbour among the `half_window` entries on each side."""
        along, across = (
            np.pad(coords, half_window, constant_values=np.inf)
            for coords in (self.along, self.across)
        )
        positions = self.places[points]
        if len(points) < _MAX_BATCH_ELEMENTS // 8:
            windows = [
                sliding_window_view(coords, 2 * half_window + 1)
                for coords in (along, across)
            ]
            results = []
            for batch in np.array_split(
                positions, 1 + len(points) * half_window // _MAX_BATCH_ELEMENTS
            ):
                x, y = (window[batch] for window in windows)
                distances = np.maximum(
                    np.abs(x - x[:, half_window, None]),
                    np.abs(y - y[:, half_window, None]),
                )
                results.append(np.partition(distances, k, axis=1)[:, k])
            return np.concatenate(results)
        # For large inputs, vectorize over points in index order, one window offset at a time, tracking the k nearest.
        query_mask = np.zeros(len(self.along), bool)
        results = np.empty(len(self.along))
        query_mask[positions] = True
        for batch in np.array_split(
            np.flatnonzero(query_mask), 1 + len(points) // _MAX_BATCH_ELEMENTS
        ):
            x = self.along[batch]
            y = self.across[batch]
            nearest = [np.inf] * k
            for offset in (
                *range(half_window),
                *range(half_window + 1, 2 * half_window + 1),
            ):
                distances = np.maximum(
                    np.abs(along[offset:].take(batch) - x),
                    np.abs(across[offset:].take(batch) - y),
                )
                for rank in range(k - 1):
                    nearest[rank], distances = np.minimum(
                        nearest[rank], distances
                    ), np.maximum(nearest[rank], distances)
                nearest[-1] = np.minimum(nearest[-1], distances)
            results[batch] = nearest[-1]
        return results[positions]


def find_kth_neighbor_distances(points: np.ndarray, k: int) -> np.ndarray:
    """Return each point's exact k-th nearest neighbour distance, or infinity if there are fewer than k other points.

    Each point is searched in the strip index that covers the largest radius around it. The result is final if the
    neighbour lies within that radius; unresolved points are retried with the window size doubled.
    """
    num_points = points.shape[1]
    sort_orders = np.argsort(points)
    strip_indexes = [
        _StripIndex(points, sort_orders, num_points),
        _StripIndex(points[::-1], sort_orders[::-1], num_points),
    ]
    for width in (2 * isqrt(num_points), 8 * isqrt(num_points)):
        strip_indexes += [
            _StripIndex(points, sort_orders, width),
            _StripIndex(points, sort_orders, width, width // 2),
        ]
    distances, unresolved, half_window = (
        np.empty(num_points),
        np.arange(num_points),
        5 * k,
    )
    while len(unresolved):
        coverage = np.array(
            [index.covered(unresolved, half_window) for index in strip_indexes]
        )
        best_index = coverage.argmax(axis=0)
        for index_no in np.unique(best_index):
            selected = unresolved[best_index == index_no]
            distances[selected] = strip_indexes[index_no].kth_distance(
                selected, half_window, k
            )
        unresolved, half_window = (
            unresolved[distances[unresolved] > coverage.max(axis=0)],
            2 * half_window,
        )
    return distances


def find_nearest_distances(
    points: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return each query's distances to up to `k` points, including its nearest neighbours within `radius`.

    Each query scans the band its radius spans along one axis, choosing the axis with fewer points in the band.
    """
    sorted_by_axis = [points[:, order] for order in np.argsort(points)]
    padded_radius = _pad_radius(queries, radius)
    starts, ends = (
        np.array(
            [
                sorted_by_axis[axis][axis].searchsorted(bounds[axis], side)
                for axis in range(2)
            ]
        )
        for bounds, side in (
            (queries - padded_radius, "left"),
            (queries + padded_radius, "right"),
        )
    )
    bands = (
        sorted_by_axis[axis][:, starts[axis, i] : ends[axis, i]]
        for i, axis in enumerate((ends - starts).argmin(0))
    )
    return [
        np.sort(np.abs(band - query[:, None]).max(axis=0))[:k].copy()
        for band, query in zip(bands, queries.T)
    ]
