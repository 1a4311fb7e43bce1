"""Exact quantiles for multiple columns, computed by iterative histogram refinement instead of sorting.

The first scan counts values in the bins of a fixed grid to locate the bin containing each target rank.
Each later scan subdivides only those bins, until the rank is the first or last in its bin or the bin holds a
single distinct value. Only counts are shuffled, duplicate values are aggregated immediately, and each scan
narrows the bins by roughly 1,000x or more, so even a very large table needs only three or four scans.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from math import ceil, floor
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.expressions import equal_width_bin
from foldcast.operators.frames import (
    group_and_aggregate,
    unpivot_columns,
    with_expr_columns,
)
from foldcast.session import create_local_df

# Maximum number of histogram rows returned by one refinement scan.
CELL_BUDGET = 1 << 19


class _ValueRange(NamedTuple):
    """The values of one column from `low` to `high`, where `start` is the rank of the first value."""

    column: int
    low: float
    high: float
    start: int


def _grid_cell_expr(value: str) -> str:
    """Return a SQL expression that maps a value to a monotonic bin index.

    All doubles fit into about 400,000 bins, and typical columns occupy a few thousand. Square roots are much
    cheaper than logarithms, so logarithms are used only for large magnitudes.
    """
    magnitude = f"abs({value})"
    return f"int(signum({value}) * IF({magnitude} < 65536, sqrt(sqrt({magnitude})) * 1024, 16384 + ln({magnitude}) * 256))"


def _collect_histograms(binned_df: DataFrame) -> dict[int, pd.DataFrame]:
    counts_df = group_and_aggregate(
        binned_df,
        ["range_no", "cell"],
        {"size": "count(*)", "low": "min(value)", "high": "max(value)"},
    )
    return dict(
        list(counts_df.toArrow().to_pandas().sort_values("cell").groupby("range_no"))
    )


def _subdivide_ranges(
    values: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[int, pd.DataFrame]:
    """Compute an equal-width histogram within each range."""
    bounds_df = create_local_df(
        values.sparkSession,
        [
            (range_no, value_range.column, value_range.low, value_range.high)
            for range_no, value_range in enumerate(ranges)
        ],
        "range_no int, column_no int, low double, high double",
    )
    candidates_df = values.join(
        F.broadcast(with_expr_columns(bounds_df, {"cell": _grid_cell_expr("low")})),
        ["column_no", "cell"],
    )
    bin_expr = equal_width_bin(
        "value", "low", "high", max(2, CELL_BUDGET // len(ranges))
    )
    return _collect_histograms(
        with_expr_columns(
            candidates_df.where("value BETWEEN low AND high"), {"cell": bin_expr}
        )
    )


def _find_order_statistics(
    values: DataFrame,
    histograms: Mapping[int, pd.DataFrame],
    ranks: Mapping[int, Iterable[int]],
) -> dict[tuple[int, int], float]:
    """Return the value at each target rank of each column, starting from the fixed-grid histograms."""
    order_stats = {}
    searches = [
        (_ValueRange(column, -np.inf, np.inf, 0), ranks[column], histogram)
        for column, histogram in histograms.items()
    ]
    while searches:
        unresolved = defaultdict(list)
        for value_range, target_ranks, histogram in searches:
            counts, lows, highs = (
                histogram[name].to_numpy() for name in ("size", "low", "high")
            )
            start_ranks = value_range.start + counts.cumsum() - counts
            for rank in target_ranks:
                bin_idx = np.searchsorted(start_ranks, rank, side="right") - 1
                if rank == start_ranks[bin_idx] or lows[bin_idx] == highs[bin_idx]:
                    order_stats[value_range.column, rank] = float(lows[bin_idx])
                elif rank == start_ranks[bin_idx] + counts[bin_idx] - 1:
                    order_stats[value_range.column, rank] = float(highs[bin_idx])
                else:
                    unresolved[
                        _ValueRange(
                            value_range.column,
                            lows[bin_idx],
                            highs[bin_idx],
                            start_ranks[bin_idx],
                        )
                    ].append(rank)
        refined = _subdivide_ranges(values, list(unresolved)) if unresolved else {}
        searches = [
            (value_range, target_ranks, refined[range_no])
            for range_no, (value_range, target_ranks) in enumerate(unresolved.items())
        ]
    return order_stats


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return linearly interpolated quantiles for each column with non-null values. Values must be finite or null."""
    values = with_expr_columns(
        unpivot_columns(rows, columns).where("value IS NOT NULL"),
        {"cell": _grid_cell_expr("value")},
    )
    histograms = _collect_histograms(values.withColumnRenamed("column_no", "range_no"))
    positions_by_column = {
        column: [p * (int(histogram["size"].sum()) - 1) for p in probabilities]
        for column, histogram in histograms.items()
    }
    ranks = {
        column: {round_fn(pos) for pos in positions for round_fn in (floor, ceil)}
        for column, positions in positions_by_column.items()
    }
    order_stats = _find_order_statistics(values, histograms, ranks)

    def interpolate(column: int, pos: float) -> float:
        lower = order_stats[column, floor(pos)]
        upper = order_stats[column, ceil(pos)]
        return lower + (upper - lower) * (pos - floor(pos))

    return {
        columns[column]: [interpolate(column, pos) for pos in positions]
        for column, positions in positions_by_column.items()
    }
