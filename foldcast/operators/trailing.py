"""Rolling window statistics for time series.

Spark recomputes a sliding window frame for every row, so a 96-row window costs 96 aggregate updates per row and
statistic. Here Spark still partitions, shuffles and sorts the blocks, but each Arrow batch computes its windows
with about log2(96) merges of smaller windows. Merging means and sums of squared deviations, instead of subtracting
running sums, keeps runs of constant values exact and makes results independent of batch and block boundaries.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldcast.operators.batches import as_matrix
from foldcast.operators.ordering import partition_into_blocks
from foldcast.schema import to_ddl, double_fields
from foldcast.session import ship_package

STATISTICS = ("count", "mean", "std", "range", "past")


def iter_batches_with_lookback(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str], lookback: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(batch, values, depth)`` for each batch from `partition_into_blocks`.

    Both arrays are prefixed with the `lookback` rows preceding the batch.
    """
    values = np.full((len(columns), lookback), np.nan)
    depth = np.zeros(lookback, dtype=np.int64)
    for batch in batches:
        start = len(depth) - lookback
        values = np.hstack([values[:, start:], as_matrix(batch, columns)])
        depth = np.concatenate(
            [np.minimum(depth[start:], np.arange(lookback)), batch["_depth"].to_numpy()]
        )
        yield batch, values, depth


def _shift(
    values: np.ndarray, offset: int, depth: np.ndarray, fill_value: float
) -> np.ndarray:
    shifted = np.roll(values, offset, axis=1)
    shifted[:, np.flatnonzero(depth < offset)] = fill_value
    return shifted


class _Windows(NamedTuple):
    """Mergeable aggregation state for the window ending at each row."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def earlier(self, offset: int, depth: np.ndarray) -> "_Windows":
        fill_values = (0.0, 0.0, 0.0, np.nan, np.nan)
        return _Windows(
            *(
                _shift(field, offset, depth, fill_value)
                for field, fill_value in zip(self, fill_values)
            )
        )

    def merge(self, other: "_Windows") -> "_Windows":
        """Merge two aggregation states using the pairwise update of Chan, Golub and LeVeque."""
        count = self.count + other.count
        delta = other.mean - self.mean
        mean_shift = delta * (other.count / np.maximum(count, 1))
        m2 = self.squares + other.squares + delta * (mean_shift * self.count)
        return _Windows(
            count,
            self.mean + mean_shift,
            m2,
            np.fmin(self.low, other.low),
            np.fmax(self.high, other.high),
        )


def _aggregate_windows(
    values: np.ndarray, depth: np.ndarray, size: int, skip: int
) -> dict[str, np.ndarray]:
    """Aggregate windows of `size` rows by repeated doubling, adding one row for each set bit of `size`."""
    not_null = ~np.isnan(values)
    single_row = _Windows(
        not_null.astype(float),
        np.where(not_null, values, 0),
        np.zeros_like(values),
        values,
        values,
    )
    windows, length = single_row, 1
    for bit in f"{size:b}"[1:]:
        windows = windows.merge(windows.earlier(length, depth))
        length = 2 * length
        if bit == "1":
            windows = windows.merge(single_row.earlier(length, depth))
            length = length + 1
    if skip:
        windows = windows.earlier(skip, depth)
    return {
        "count": windows.count,
        "mean": np.where(windows.count > 0, windows.mean, np.nan),
        "std": np.sqrt(
            windows.squares / np.where(windows.count > 1, windows.count - 1, np.nan)
        ),
        "range": windows.high - windows.low,
    }


def compute_window_statistics(
    values: np.ndarray, depth: np.ndarray, window: int, skip: int = 0, lag: int = 0
) -> dict[str, np.ndarray]:
    """Compute all `STATISTICS` for consecutive rows. `depth` counts each row's preceding rows in the same series."""
    return _aggregate_windows(values, depth, window, skip) | {
        "past": _shift(values, lag, depth, np.nan)
    }


def with_trailing_statistics(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str],
    *,
    window: int = 1,
    skip: int = 0,
    lag: int = 0,
    weight: str = "1",
    distinct: Sequence[str] = (),
) -> DataFrame:
    """Add ``_position`` and a ``_<column>_<statistic>`` column for each requested column and statistic.

    The window holds up to `window` rows of the series and ends `skip` rows before the current row. Nulls count
    toward the window size but are excluded from ``count``, ``mean``, ``std`` (sample standard deviation) and
    ``range``. ``past`` is the value `lag` rows earlier. Undefined statistics are null.
    See `partition_into_blocks` for `weight` and `distinct`.

    All input columns are serialized through Arrow, so select only the required columns first.
    """
    if not set(statistics) <= set(STATISTICS):
        raise ValueError(f"The known statistics are {', '.join(STATISTICS)}.")
    lookback = max(window - 1 + skip, lag)
    base_fields = dict(df.dtypes) | {"_position": "bigint"}
    schema = base_fields | double_fields(
        f"_{column}_{name}" for name in statistics for column in columns
    )

    def add_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values, depth in iter_batches_with_lookback(
            batches, columns, lookback
        ):
            stats = compute_window_statistics(values, depth, window, skip, lag)
            arrays = [
                pa.array(col[lookback:], from_pandas=True)
                for name in statistics
                for col in stats[name]
            ]
            yield pa.record_batch(
                [*(batch[name] for name in base_fields), *arrays], list(schema)
            ).filter(batch["_own"])

    ship_package(df.sparkSession)
    return partition_into_blocks(
        df, order_by, partition_by, lookback, weight, distinct
    ).mapInArrow(add_statistics, to_ddl(schema))
