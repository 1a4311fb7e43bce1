"""Spike features: columns in which individual values account for a large fraction of the rows."""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from foldcast.functions.expressions import number, text
from foldcast.operators.frames import (
    group_and_aggregate,
    unpivot_columns,
    with_expr_columns,
    lookup_by_column_no,
    project,
    stack_variants,
    top_n_per_group,
)
from foldcast.operators.splits import fraction_to_count
from foldcast.session import create_local_df

SPIKE_SHARE = 0.1


def _normalize_negative_zero(x: str) -> str:
    return f"({x} + 0D)"


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float = SPIKE_SHARE
) -> DataFrame:
    """Find every value that occurs in more than `min_fraction` of the rows, using one scan and a fixed-size sketch.

    The sketch's count error is under 5% of the threshold, so values below 90% of it are never returned.
    """
    k = ceil(1 / min_fraction) + 2
    top_k_exprs = {
        x: f"approx_top_k({_normalize_negative_zero(x)}, {k}, {100 * k})"
        for x in columns
    }
    sketches_df = stack_variants(
        df,
        [],
        (
            {"feature_name": text(x), "top": top_k_exprs[x], "row_count": "count(*)"}
            for x in columns
        ),
    )
    estimates_df = sketches_df.selectExpr(
        "feature_name", "inline(top) AS (spike_value, estimated_count)", "row_count"
    )
    return estimates_df.filter(
        f"spike_value IS NOT NULL AND estimated_count > {number(0.95 * min_fraction)} * row_count"
    )


def count_top_values(df: DataFrame, columns: Sequence[str], top: int) -> DataFrame:
    """Return each column's `top` most frequent values with exact counts. Ties go to the smaller value."""
    values_df = project(
        unpivot_columns(df, columns).dropna(),
        ["column_no"],
        {"spike_value": _normalize_negative_zero("value")},
    )
    counts_df = group_and_aggregate(
        values_df, values_df.columns, {"value_count": "count(*)"}
    )
    top_values_df = top_n_per_group(
        counts_df, "value_count DESC, spike_value", top, ["column_no"]
    )
    return with_expr_columns(
        top_values_df, {"feature_name": lookup_by_column_no(columns, "string")}
    )


def find_spike_values(
    df: DataFrame, columns: Sequence[str], top: int, min_fraction: float = SPIKE_SHARE
) -> DataFrame:
    """Return the `top` most frequent values of each column whose mode occurs in more than `min_fraction` of the rows.

    The result is exact. The sketch is only used to prune columns, which avoids shuffling the continuous ones.
    """
    candidates = find_frequent_values(df, columns, min_fraction).collect()
    if not candidates:
        schema = "feature_name string, rank_no int, spike_value double, value_count bigint, row_share double"
        return create_local_df(df.sparkSession, [], schema)
    row_count = candidates[0].row_count
    counts_df = count_top_values(
        df, sorted({candidate.feature_name for candidate in candidates}), top
    )
    return (
        with_expr_columns(
            counts_df, {"peak": "max(value_count) OVER (PARTITION BY column_no)"}
        )
        .filter(f"peak > {fraction_to_count(row_count, min_fraction)}")
        .selectExpr(
            "feature_name",
            "rank_no",
            "spike_value",
            "value_count",
            f"value_count / {row_count} AS row_share",
        )
    )


def with_spike_flags(
    df: DataFrame, columns: Sequence[str], spikes_df: DataFrame
) -> DataFrame:
    """Add ``x_is_spike`` for each column x: 1 if x matches a value from `find_spike_values`, otherwise 0."""
    literals_by_column = defaultdict(list)
    for spike in spikes_df.collect():
        literals_by_column[spike.feature_name].append(number(spike.spike_value))
    flag_exprs = {
        x: f"IF({_normalize_negative_zero(x)} IN ({', '.join(literals)}), 1, 0)"
        for x, literals in literals_by_column.items()
    }
    return with_expr_columns(
        df, {f"{x}_is_spike": flag_exprs.get(x, "0") for x in columns}
    )
