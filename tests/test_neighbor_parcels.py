"""Tests for nearest-neighbor search on 2D point sets large enough to exercise the bulk code paths."""

import numpy as np
import pyarrow as pa
import pytest

from foldcast.operators import neighbors
from foldcast.operators.plane import Cells, find_kth_neighbor_distances


@pytest.mark.parametrize("shape", ["normal", "standard_cauchy"])
def test_kth_neighbor_distances_match_brute_force_on_large_input(shape):
    points = getattr(np.random.default_rng(0), shape)(size=(2, 12_000))
    points[0, :2_000] *= 1e-10
    expected = [
        np.partition(np.abs(points - point[:, None]).max(axis=0), 3)[3]
        for point in points.T
    ]
    np.testing.assert_array_equal(find_kth_neighbor_distances(points, 3), expected)


def test_cell_encloses_exactly_the_points_whose_radius_overlaps_no_other_cell():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2, 2_000)).round(1)
    radius = rng.choice([0, 0.1, 0.25, np.inf], 2_000)
    cells = Cells.fit(points, 4)
    cell_ids = cells.home(points)
    in_single_cell = np.bincount(cells.touched(points, radius)[0]) == 1
    point_indices, overlapping_cells = cells.touched(points, np.zeros(2_000))
    np.testing.assert_array_equal(cell_ids[point_indices], overlapping_cells)
    for cell, mask in enumerate(cell_ids == np.arange(16)[:, None]):
        np.testing.assert_array_equal(
            cells.encloses(cell, points[:, mask], radius[mask]), in_single_cell[mask]
        )


def test_neighbor_counting_uses_far_fewer_spark_rows_than_points(spark, monkeypatch):
    x, y = np.random.default_rng(2).normal(size=(2, 20_000)).cumsum(axis=0)
    table = pa.table(
        {
            "fold_no": np.ones(len(x), int),
            "obs_id": range(len(x)),
            "a": x,
            "b": np.ones(len(x)),
            "y": y,
        }
    )
    row_counts = []
    original_counts_within = neighbors._counts_within

    def counts_within_spy(points_df, *args):
        row_counts.append(points_df.count())
        return original_counts_within(points_df, *args)

    monkeypatch.setattr(neighbors, "_counts_within", counts_within_spy)
    actual = neighbors.neighbor_information(
        spark.createDataFrame(table), [("a", "b", "y")]
    )
    assert actual[1]["a", "b", "y"] == pytest.approx(np.log(2) / 2, abs=0.02)
    assert 0 < sum(row_counts) < len(x) / 20
