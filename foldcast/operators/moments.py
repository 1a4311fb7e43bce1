"""Compute second moments for many column pairs at once.

Exploding every row into one row per pair would multiply the data volume. Instead, each task accumulates matrix
products over its Arrow batches and emits one row of partial sums per pair, which Spark then merges. Each column is
shifted by a typical value, its *pivot*, to keep the sums numerically stable for columns far from zero.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldcast.operators.batches import iter_group_matrices
from foldcast.operators.frames import group_and_aggregate, with_expr_columns, project
from foldcast.operators.ordering import partition_into_blocks
from foldcast.operators.trailing import iter_batches_with_lookback
from foldcast.schema import to_ddl, double_fields
from foldcast.session import ship_package

# Sum name -> exponents of x and y in the summed product.
_MOMENT_EXPONENTS = {
    "n": (0, 0),
    "x": (1, 0),
    "y": (0, 1),
    "xx": (2, 0),
    "yy": (0, 2),
    "xy": (1, 1),
}
_PARTIAL_SUMS_SCHEMA = {
    "first": "bigint",
    "second": "bigint",
    **double_fields(["pivot_x", "pivot_y", *_MOMENT_EXPONENTS]),
}
# Variation below this fraction of the sum of squares is rounding error, so the column is treated as constant.
_VARIANCE_TOLERANCE = "1e-12D"


def _compute_shifted_powers(values: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return powers 0, 1 and 2 of ``value - pivot``, or 0 for missing values. Initialises NaN pivots in place."""
    valid_mask = ~np.isnan(values)
    for column_no in np.flatnonzero(np.isnan(pivots) & valid_mask.any(axis=1)):
        pivots[column_no] = np.quantile(
            values[column_no, valid_mask[column_no]], 0.5, method="lower"
        )
    shifted = np.where(valid_mask, values - pivots[:, None], 0)
    return np.stack([valid_mask, shifted, shifted * shifted])


def _sum_cross_products(powers: np.ndarray) -> list[np.ndarray]:
    """Compute the sums defined in `_MOMENT_EXPONENTS` for every pair of columns."""
    valid_mask, shifted, _ = powers
    if valid_mask.all():
        count, sum_x, sum_xx = powers.sum(axis=2, keepdims=True).repeat(
            len(valid_mask), axis=2
        )
    else:
        count, sum_x, sum_xx = powers @ valid_mask.T
    return [count, sum_x, sum_x.T, sum_xx, sum_xx.T, shifted @ shifted.T]


def compute_pair_sums(
    df: DataFrame, columns: Sequence[str], group_expr: str = "0"
) -> DataFrame:
    """Compute partial sums for `merge_sums` over pairwise-complete rows, for column indices ``first`` <= ``second``.

    `group_expr` is a low-cardinality integer expression, such as the fold number, and is output as ``group_no``.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pivots = defaultdict(lambda: np.full(len(columns), np.nan))
        sums = defaultdict(
            lambda: np.zeros((len(_MOMENT_EXPONENTS), len(columns), len(columns)))
        )
        for group_no, values in iter_group_matrices(batches, "group_no", columns):
            sums[group_no] += _sum_cross_products(
                _compute_shifted_powers(values, pivots[group_no])
            )
        for group_no, group_sums in sums.items():
            (first, second), group_pivots = (
                np.nonzero(np.triu(group_sums[0])),
                pivots[group_no],
            )
            pair_fields = [
                np.full(len(first), group_no),
                first,
                second,
                group_pivots[first],
                group_pivots[second],
            ]
            yield pa.record_batch(
                [*pair_fields, *group_sums[:, first, second]],
                ["group_no", *_PARTIAL_SUMS_SCHEMA],
            )

    ship_package(df.sparkSession)
    return project(df, columns, {"group_no": group_expr}).mapInArrow(
        aggregate_partition, f"group_no bigint, {to_ddl(_PARTIAL_SUMS_SCHEMA)}"
    )


def compute_lag_sums(
    df: DataFrame,
    columns: Sequence[str],
    max_lag: int,
    order_by: Sequence[str],
    series_keys: Sequence[str],
) -> DataFrame:
    """Compute partial sums pairing the column at index ``first`` with itself at lag ``second`` within each series."""
    x_exponents, y_exponents = np.transpose(list(_MOMENT_EXPONENTS.values()))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pivots = np.full(len(columns), np.nan)
        sums = np.zeros((len(columns), max_lag + 1, 3, 3))
        for batch, values, depth in iter_batches_with_lookback(
            batches, columns, max_lag
        ):
            powers = _compute_shifted_powers(values, pivots).swapaxes(0, 1)
            depth = depth[max_lag:]
            current = powers[:, :, max_lag:] * batch["_own"].to_numpy(
                zero_copy_only=False
            )
            for lag in range(1, min(max_lag, depth.max(initial=0)) + 1):
                current[:, :, np.flatnonzero(depth == lag - 1)] = 0
                sums[:, lag] += current @ powers[:, :, max_lag - lag : -lag].mT
        column_no, lag = np.nonzero(sums[:, :, 0, 0])
        lag_sums = sums[column_no, lag][:, x_exponents, y_exponents].T
        yield pa.record_batch(
            [column_no, lag, pivots[column_no], pivots[column_no], *lag_sums],
            list(_PARTIAL_SUMS_SCHEMA),
        )

    ship_package(df.sparkSession)
    blocks = partition_into_blocks(
        df.select(*series_keys, *order_by, *columns), order_by, series_keys, max_lag
    )
    return blocks.select(*columns, "_own", "_depth").mapInArrow(
        aggregate_partition, to_ddl(_PARTIAL_SUMS_SCHEMA)
    )


def merge_sums(
    partial_sums: DataFrame, key: Sequence[str] = ("first", "second")
) -> DataFrame:
    """Merge partial sums into ``pair_count``, ``mean_x``, population ``covariance`` and ``correlation`` per key.

    If either column is constant, the covariance is exactly 0 and the correlation is null. A row that is null
    except for its key is allowed, and preserves that key in the result.
    """
    key_window = f"OVER (PARTITION BY {', '.join(key)})"
    with_offsets = with_expr_columns(
        partial_sums,
        {
            f"d{side}": f"pivot_{side} - max_by(pivot_{side}, n) {key_window}"
            for side in "xy"
        },
    )
    totals = group_and_aggregate(
        with_offsets,
        key,
        {
            "n": "sum(n)",
            "mean_x": "sum(x + n * pivot_x) / sum(n)",
            "x": "sum(x + n * dx)",
            "y": "sum(y + n * dy)",
            "xx": "sum(xx + 2 * dx * x + n * dx * dx)",
            "yy": "sum(yy + 2 * dy * y + n * dy * dy)",
            "xy": "sum(xy + dx * y + dy * x + n * dx * dy)",
            "noise_x": f"{_VARIANCE_TOLERANCE} * sum(xx + n * dx * dx)",
            "noise_y": f"{_VARIANCE_TOLERANCE} * sum(yy + n * dy * dy)",
        },
    )
    centred = with_expr_columns(
        totals, {"xx": "xx - x * x / n", "yy": "yy - y * y / n", "xy": "xy - x * y / n"}
    )
    has_variance = "xx > noise_x AND yy > noise_y"
    return project(
        centred,
        key,
        {
            "pair_count": "bigint(coalesce(n, 0))",
            "mean_x": "mean_x",
            "covariance": f"IF({has_variance}, xy / n, 0D)",
            "correlation": f"IF({has_variance}, greatest(-1D, least(1D, xy / sqrt(xx) / sqrt(yy))), NULL)",
        },
    )


class Moments(NamedTuple):
    """A group's row count, column means and population covariances. Covariances of a constant column are exactly 0."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray


def compute_group_moments(
    df: DataFrame, columns: Sequence[str], group_expr: str = "0"
) -> dict[int, Moments]:
    """Compute the moments of each non-empty group in a single scan. `columns` must not contain nulls."""
    pair_stats = (
        merge_sums(
            compute_pair_sums(df, columns, group_expr), ("group_no", "first", "second")
        )
        .toArrow()
        .to_pandas()
    )
    moments_by_group = {}
    for group_no, pairs in pair_stats.groupby("group_no"):
        first = pairs["first"].to_numpy()
        second = pairs["second"].to_numpy()
        means = np.zeros(len(columns))
        covariance = np.zeros((len(columns), len(columns)))
        means[first] = pairs["mean_x"]
        covariance[first, second] = covariance[second, first] = pairs["covariance"]
        moments_by_group[int(group_no)] = Moments(
            int(pairs["pair_count"].max()), means, covariance
        )
    return moments_by_group
