"""Distributed k-NN mutual information: the first estimator of Kraskov, Stögbauer and Grassberger (2004).

For each fold and interaction candidate, the rows form a *plane*: a 2D point set of feature product and target. The
estimate is computed exactly over all points, although each task holds only a bounded subset of a plane:

1. Partition the plane into cells and find each point's third nearest neighbour within its own cell.
2. Replicate points whose radius crosses a cell boundary to every overlapping cell, and merge the resulting distances.
3. Range-partition each axis. The number of points within a radius along an axis is the difference between the global
   ranks of the interval's two endpoints, each computed in the range that contains it.

Points are packed into *chunks*: binary values that each hold many points for the same cell or range. Spark then
shuffles and sorts one row per chunk; one row per point would cost more than the search itself.

Planes are processed in batches, and each batch's stored and shuffled data is released before the next. Disk usage
therefore depends on the batch size, or the size of a single plane if larger, rather than on the number of planes.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldcast.functions.expressions import array_of, switch_case, finite_or_zero
from foldcast.functions.statistics import digamma
from foldcast.operators.batches import as_matrix, zero_fill_non_finite, split_by_key
from foldcast.operators.binned_information import InteractionCandidate
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    project,
    top_n_per_group,
)
from foldcast.operators.plane import (
    Cells,
    find_kth_neighbor_distances,
    find_nearest_distances,
)
from foldcast.operators.scaling import compute_fold_statistics
from foldcast.session import scratch, ship_package, shuffle_width

NUM_NEIGHBORS = 3
CELL_POINTS = 250_000
WAVE_POINTS_PER_TASK = 1_000_000
# Keep stored chunks small, since Spark reads thousands of them at a time.
STORED_CHUNK_POINTS = 64
MIN_DEPTH = 2
# About a million cells. Limits each plane's partitioner, which is collected and broadcast, to tens of megabytes.
MAX_DEPTH = 20
SAMPLE_PER_CELL = 64
_JITTER_SCALE = 1e-10
_POINTS_SCHEMA = "plane bigint, x double, y double"
_QUERY_POINTS_SCHEMA = "plane bigint, point_no double, x double, y double"
# For each point, `points` holds x and y, and `radii` holds the radius and an ID that is unique within the plane.
_SEARCH_RESULTS_SCHEMA = "plane bigint, points binary, radii binary"
# `marks` holds (value, radius) if the interval lies within one range, and (value, lower, upper, point ID) otherwise.
_ENDPOINTS_SCHEMA = (
    "plane bigint, axis bigint, range_no bigint, whole boolean, marks binary"
)
_RANKS_SCHEMA = "plane bigint, axis bigint, range_no bigint, size bigint, point_no bigint, side bigint, rank bigint, n bigint"


class _Plane(NamedTuple):
    """Metadata for one fold and candidate, with the parameters that scale each axis to unit variance and near-zero mean."""

    fold_no: int
    probe: InteractionCandidate
    size: int
    scales: np.ndarray
    shifts: np.ndarray

    @property
    def depth(self) -> int:
        return min(MAX_DEPTH, max(MIN_DEPTH, (self.size // CELL_POINTS).bit_length()))


class _SpatialPartitioner(NamedTuple):
    """Cell and range boundaries for a plane. They are fitted on a sample and only affect how work is distributed."""

    cells: Cells
    range_cuts: np.ndarray


def neighbor_information(
    training: DataFrame, probes: Sequence[InteractionCandidate]
) -> dict[int, dict[InteractionCandidate, float]]:
    """Estimate mutual information in nats for each ``fold_no`` and candidate, clipped below at 0.

    Missing values are treated as 0. Tie-breaking jitter is derived from the row IDs, so results are deterministic.
    """
    ship_package(training.sparkSession)
    jitter_exprs = {
        f"_noise_{axis}": f"xxhash64(obs_id, '{axis}') * {_JITTER_SCALE / 2**63}D"
        for axis in "xy"
    }
    columns = sorted({name for probe in probes for name in probe})
    with scratch(training.sparkSession) as store:
        rows = store(project(training, ["fold_no", "obs_id", *columns], jitter_exprs))
        planes, folds = _find_planes(rows, probes)
        mutual_info = {fold_no: dict.fromkeys(probes, 0.0) for fold_no in folds}
        for batch in _batch_planes(
            planes, WAVE_POINTS_PER_TASK * shuffle_width(rows.sparkSession)
        ):
            for plane_no, nats in _estimate(rows, batch):
                mutual_info[batch[plane_no].fold_no][batch[plane_no].probe] = max(
                    0.0, nats
                )
    return mutual_info


def _batch_planes(planes: Sequence[_Plane], points: int) -> list[list[_Plane]]:
    """Group consecutive planes into batches of at most `points` points. An oversized plane gets its own batch."""
    batches, remaining = [], 0
    for plane in planes:
        if plane.size > remaining:
            batches.append([])
            remaining = points
        batches[-1].append(plane)
        remaining -= plane.size
    return batches


def _estimate(rows: DataFrame, planes: Sequence[_Plane]) -> list[Row]:
    """Return the index and estimated mutual information of each plane in a batch."""
    layouts = rows.sparkSession.sparkContext.broadcast(_fit_partitioners(rows, planes))
    # Sum as decimals so the total does not depend on summation order.
    digamma_sum = f"double(sum(CAST({digamma('within')} AS decimal(16, 13)) * n))"
    mi_expr = f"{digamma(str(NUM_NEIGHBORS))} + {digamma('(sum(n) / 2)')} - {digamma_sum} / (sum(n) / 2)"
    try:
        with scratch(rows.sparkSession) as store:
            counts_df = _counts_within(
                _with_knn_radii(rows, planes, layouts, store), layouts, store
            )
            return group_and_aggregate(
                counts_df, ["plane"], {"nats": mi_expr}
            ).collect()
    finally:
        layouts.destroy()


def _find_planes(
    rows: DataFrame, probes: Sequence[InteractionCandidate]
) -> tuple[list[_Plane], list[int]]:
    """Return the planes with enough points and nonzero variance on both axes, along with all fold numbers."""
    axes_expr = array_of(
        finite_or_zero(term)
        for a, b, target in probes
        for term in (f"{a} * {b}", target)
    )
    fold_stats = compute_fold_statistics(rows, F.expr(axes_expr))
    planes = []
    for fold_no, (size, means, stddevs) in fold_stats.items():
        # Round off the trailing digits, which depend on summation order.
        scales = np.array([float(f"{stddev:.8g}") for stddev in stddevs]).reshape(-1, 2)
        for probe, mean, scale in zip(probes, means.reshape(-1, 2), scales):
            if size > NUM_NEIGHBORS and scale.all():
                planes.append(
                    _Plane(
                        fold_no,
                        probe,
                        size,
                        scale[:, None],
                        np.rint(mean / scale)[:, None],
                    )
                )
    return planes, list(fold_stats)


def _to_points(
    planes: Sequence[_Plane], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fold_no, batch in split_by_key(batches, "fold_no"):
        jitter = as_matrix(batch, ["_noise_x", "_noise_y"])
        for plane_no, plane in enumerate(planes):
            if plane.fold_no == fold_no:
                a, b, target = as_matrix(batch, plane.probe)
                x, y = (
                    zero_fill_non_finite(np.array([a * b, target])) / plane.scales
                    - plane.shifts
                    + jitter
                )
                yield _build_record_batch(plane=plane_no, x=x, y=y)


def _build_record_batch(**columns: np.ndarray | float) -> pa.RecordBatch:
    return pa.record_batch(
        dict(
            zip(
                columns,
                map(np.ascontiguousarray, np.broadcast_arrays(*columns.values())),
            )
        )
    )


def _pack_chunks(
    starts: np.ndarray, key_columns: dict, **payloads: np.ndarray
) -> pa.RecordBatch:
    """Pack points into one row per start offset. Each payload has shape (fields, points) and becomes a binary column."""
    batch = _build_record_batch(
        **{
            name: np.broadcast_to(value, len(starts))
            for name, value in key_columns.items()
        }
    )
    for name, fields in payloads.items():
        offsets = (np.append(starts, fields.shape[1]) * 8 * len(fields)).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.stack(fields, axis=1).ravel()),
        ]
        batch = batch.append_column(
            name, pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        )
    return batch


def _unpack_chunks(parcels: pa.Array | pa.ChunkedArray, fields: int = 2) -> np.ndarray:
    return np.ascontiguousarray(
        np.frombuffer(b"".join(parcels.to_pylist())).reshape(-1, fields).T
    )


def _group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort points by destination, the distinct destinations, and each group's start offset."""
    sizes = np.bincount(destinations)
    order = destinations.astype(np.min_scalar_type(len(sizes))).argsort(kind="stable")
    return order, np.flatnonzero(sizes), (sizes.cumsum() - sizes)[sizes > 0]


def _fit_partitioners(
    rows: DataFrame, planes: Sequence[_Plane]
) -> dict[int, _SpatialPartitioner]:
    def fit_partitioner(sample: pa.Table) -> pa.Table:
        points = as_matrix(sample, "xy")
        depth = planes[sample["plane"][0].as_py()].depth
        layout = _SpatialPartitioner(
            Cells.fit(points, depth),
            np.quantile(points, np.arange(1, 2**depth) / 2**depth, axis=1).T,
        )
        return pa.table(
            {"plane": sample["plane"][:1], "layout": [pickle.dumps(layout)]}
        )

    strides = {
        plane.fold_no: str(max(1, plane.size // (SAMPLE_PER_CELL << plane.depth)))
        for plane in planes
    }
    sample_df = rows.filter(
        f"pmod(xxhash64(obs_id), {switch_case('fold_no', strides)}) = 0"
    )
    points_df = sample_df.mapInArrow(partial(_to_points, planes), _POINTS_SCHEMA)
    layouts_df = points_df.groupBy("plane").applyInArrow(
        fit_partitioner, "plane bigint, layout binary"
    )
    return {plane: pickle.loads(layout) for plane, layout in layouts_df.collect()}


def _with_knn_radii(
    rows: DataFrame, planes: Sequence[_Plane], layouts: Broadcast, store: Callable
) -> DataFrame:
    """Return all points in chunks, each point with the distance to its k-th nearest neighbour in the whole plane."""

    def partition_by_cell(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _to_points(planes, batches):
            plane = batch["plane"][0].as_py()
            points = as_matrix(batch, "xy")
            order, cells, starts = _group_by_destination(
                layouts.value[plane].cells.home(points)
            )
            yield _pack_chunks(
                starts,
                {"plane": plane, "cell": cells},
                points=points.take(order, axis=1),
            )

    def find_local_neighbors(key: tuple, parcels: pa.Table) -> pa.Table:
        (plane, cell), points = (part.as_py() for part in key), _unpack_chunks(
            parcels["points"]
        )
        radius = find_kth_neighbor_distances(points, NUM_NEIGHBORS)
        radii = np.array([radius, cell * 2**32 + np.arange(len(radius))])
        is_interior = layouts.value[plane].cells.encloses(cell, points, radius)
        batches = []
        for is_resolved in (True, False):
            indices = np.flatnonzero(is_interior == is_resolved)
            starts = np.arange(0, len(indices), STORED_CHUNK_POINTS)
            key_columns = {"cell": cell, "settled": is_resolved, "plane": plane}
            batches.append(
                _pack_chunks(
                    starts,
                    key_columns,
                    points=points.take(indices, axis=1),
                    radii=radii.take(indices, axis=1),
                )
            )
        return pa.Table.from_batches(batches)

    def replicate_to_overlapping_cells(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for plane, batch in split_by_key(batches, "plane"):
            points = _unpack_chunks(batch["points"])
            radii = _unpack_chunks(batch["radii"])
            point_indices, overlapping_cells = layouts.value[plane].cells.touched(
                points, radii[0]
            )
            order, cells, starts = _group_by_destination(overlapping_cells)
            indices = point_indices[order]
            yield _pack_chunks(
                starts,
                {"cell": cells, "plane": plane},
                points=points[:, indices],
                radii=radii[:, indices],
            )

    def find_boundary_neighbors(
        key: tuple, cell: pa.Table, queries: pa.Table
    ) -> pa.Table:
        # Request one extra neighbour, since a point matches itself in its own cell.
        points, (radius, point_ids) = _unpack_chunks(queries["points"]), _unpack_chunks(
            queries["radii"]
        )
        distances = find_nearest_distances(
            _unpack_chunks(cell["points"]), points, radius, NUM_NEIGHBORS + 1
        )
        result = pa.table(
            _build_record_batch(
                plane=key[0].as_py(), point_no=point_ids, x=points[0], y=points[1]
            )
        )
        return result.append_column(
            "distances", pa.array(distances, pa.list_(pa.float64()))
        )

    def repack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for plane, batch in split_by_key(batches, "plane"):
            payloads = {
                "points": as_matrix(batch, "xy"),
                "radii": as_matrix(batch, ["radius", "point_no"]),
            }
            yield _pack_chunks(
                np.arange(0, len(batch), STORED_CHUNK_POINTS),
                {"plane": plane},
                **payloads,
            )

    point_columns = ["plane", "point_no", "x", "y"]
    points_by_cell = rows.mapInArrow(
        partition_by_cell, "plane bigint, cell bigint, points binary"
    ).groupBy("plane", "cell")
    local_knn_df = store(
        points_by_cell.applyInArrow(
            find_local_neighbors,
            f"cell bigint, settled boolean, {_SEARCH_RESULTS_SCHEMA}",
        )
    )
    queries_df = local_knn_df.filter("NOT settled").mapInArrow(
        replicate_to_overlapping_cells, f"cell bigint, {_SEARCH_RESULTS_SCHEMA}"
    )
    candidates_by_cell = local_knn_df.select("plane", "cell", "points").groupBy(
        "plane", "cell"
    )
    cogrouped = candidates_by_cell.cogroup(queries_df.groupBy("plane", "cell"))
    distances_df = cogrouped.applyInArrow(
        find_boundary_neighbors, f"{_QUERY_POINTS_SCHEMA}, distances array<double>"
    )
    nearest_df = top_n_per_group(
        project(distances_df, point_columns, {"radius": "explode(distances)"}),
        "radius",
        NUM_NEIGHBORS + 1,
        point_columns[:2],
    )
    boundary_knn_df = nearest_df.filter(f"rank_no = {NUM_NEIGHBORS + 1}").mapInArrow(
        repack, _SEARCH_RESULTS_SCHEMA
    )
    return (
        local_knn_df.filter("settled")
        .select(boundary_knn_df.columns)
        .union(boundary_knn_df)
    )


def _counts_within(points: DataFrame, layouts: Broadcast, store: Callable) -> DataFrame:
    """Compute a histogram of marginal neighbour counts for each plane.

    ``within`` is the number of points inside a point's radius along one axis, including the point itself, and ``n``
    is the frequency of that count.
    """
    endpoints_df = points.mapInArrow(
        partial(_route_to_ranges, layouts), _ENDPOINTS_SCHEMA
    )
    range_keys = ["plane", "axis", "range_no"]
    ranks_df = store(
        endpoints_df.groupBy(*range_keys).applyInArrow(_rank_in_range, _RANKS_SCHEMA)
    )
    offset_expr = "sum(size) OVER (PARTITION BY plane, axis ORDER BY range_no) - size"
    offsets_df = with_expr_columns(
        ranks_df.select(*range_keys, "size").distinct(), {"before": offset_expr}
    )
    aggregates = {"within": "sum(side * (before + rank))", "n": "1L"}
    cross_range_df = group_and_aggregate(
        ranks_df.filter("side != 0").join(offsets_df, range_keys),
        ["plane", "axis", "point_no"],
        aggregates,
    )
    return cross_range_df.select("plane", *aggregates).union(
        ranks_df.filter("side = 0 AND n > 0").select("plane", "rank", "n")
    )


def _route_to_ranges(
    layouts: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each value and its interval endpoints to their ranges, combining those in the same range into one record."""
    for plane, batch in split_by_key(batches, "plane"):
        radius, point_ids = _unpack_chunks(batch["radii"])
        for axis, (values, cuts) in enumerate(
            zip(_unpack_chunks(batch["points"]), layouts.value[plane].range_cuts)
        ):
            # Shrink the radius slightly so rounding error cannot include the neighbour that defines it.
            inner_radius = np.maximum(
                0, radius - 2 * np.spacing(np.abs(values) + radius)
            )
            value_ranges = cuts.searchsorted(values, "right")
            bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
            is_contained = (values - inner_radius >= bounds.take(value_ranges)) & (
                values + inner_radius < bounds[1:].take(value_ranges)
            )
            pack = partial(_pack_range_chunks, plane, axis)
            spanning = np.flatnonzero(~is_contained)
            yield pack(
                True,
                value_ranges[is_contained],
                np.array([values[is_contained], inner_radius[is_contained]]),
            )
            coords = np.array(
                [
                    values[spanning],
                    values[spanning] - inner_radius[spanning],
                    values[spanning] + inner_radius[spanning],
                ]
            )
            coord_ranges = cuts.searchsorted(coords, "right")
            for coord_no, range_ids in enumerate(coord_ranges):
                should_emit = (range_ids != coord_ranges[0]) | (coord_no == 0)
                fields = np.vstack(
                    [
                        np.where(coord_ranges == range_ids, coords, np.nan),
                        point_ids[spanning],
                    ]
                )
                yield pack(False, range_ids[should_emit], fields[:, should_emit])


def _pack_range_chunks(
    plane: int, axis: int, whole: bool, homes: np.ndarray, marks: np.ndarray
) -> pa.RecordBatch:
    order, ranges, starts = _group_by_destination(homes)
    key_columns = {"plane": plane, "axis": axis, "range_no": ranges, "whole": whole}
    return _pack_chunks(starts, key_columns, marks=marks.take(order, axis=1))


def _rank_in_range(parcels: pa.Table) -> pa.Table:
    """Compute endpoint ranks and neighbour counts within one range.

    Rows with ``side`` -1 or 1 hold the local ``rank`` of the lower or upper endpoint of an interval that spans ranges.
    Rows with ``side`` 0 hold a histogram of neighbour counts for the intervals fully contained in this range.
    """
    is_contained = parcels["whole"].to_numpy()
    contained = _unpack_chunks(parcels["marks"].filter(is_contained))
    # Sort the queries so each binary search can start where the previous one ended.
    centres, radius = contained.take(contained[0].argsort(), axis=1)
    values, low, high, point_ids = _unpack_chunks(
        parcels["marks"].filter(~is_contained), fields=4
    )
    sorted_values = np.sort(
        np.append(centres, values[~np.isnan(values)]), kind="stable"
    )
    side = np.isnan(low).astype(int) - np.isnan(high)
    rank = np.where(
        side > 0,
        sorted_values.searchsorted(high, "right"),
        sorted_values.searchsorted(low),
    )
    range_columns = {
        name: parcels[name][0].as_py() for name in ("plane", "axis", "range_no")
    } | {"size": len(sorted_values)}
    endpoint_ranks = _build_record_batch(
        **range_columns, point_no=point_ids.astype(np.int64), side=side, rank=rank, n=1
    )
    counts = sorted_values.searchsorted(
        centres + radius, "right"
    ) - sorted_values.searchsorted(centres - radius)
    unique_counts, frequencies = np.unique(counts, return_counts=True)
    # Append an empty bin so the range's size is emitted even if it has no other output rows.
    histogram = _build_record_batch(
        **range_columns,
        point_no=0,
        side=0,
        rank=np.append(unique_counts, 0),
        n=np.append(frequencies, 0),
    )
    return pa.Table.from_batches([endpoint_ranks.filter(side != 0), histogram])
