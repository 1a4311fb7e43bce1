"""Outlier detection using the interquartile range (IQR) rule."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from foldcast.functions.expressions import number
from foldcast.operators.frames import (
    unpivot_columns,
    lookup_by_column_no,
    project,
    top_n_per_group,
)
from foldcast.operators.quantiles import exact_quantiles

IQR_MULTIPLIER = 1.5
# A value must exceed a fence by this margin, so rounding error alone cannot make it an outlier.
TOLERANCE = 1e-9
HIGH_OUTLIER_PCT = 5

_FENCE_COLUMNS = ("lower_fence", "upper_fence")


class Quartiles(NamedTuple):
    """Quartiles of a column. All fields are None if the column has no values."""

    q1: float | None = None
    median_value: float | None = None
    q3: float | None = None

    @property
    def lower_fence(self) -> float | None:
        return (
            None if self.q1 is None else self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    @property
    def upper_fence(self) -> float | None:
        return (
            None if self.q3 is None else self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)
        )


def _quartile_attribute_exprs(
    quartiles: Mapping[str, Quartiles], attributes: Sequence[str]
) -> dict[str, str]:
    """Build expressions that look up the given `Quartiles` attributes for each unpivoted row's source column."""
    return {
        name: lookup_by_column_no(
            (getattr(stats, name) for stats in quartiles.values()), "double"
        )
        for name in attributes
    }


def build_outlier_conditions(quartiles: Mapping[str, Quartiles]) -> tuple[str, str]:
    """Build the low and high outlier predicates for rows unpivoted from the columns in `quartiles`."""
    lower, upper = _quartile_attribute_exprs(quartiles, _FENCE_COLUMNS).values()
    return (
        f"value < {lower} - {number(TOLERANCE)}",
        f"value > {upper} + {number(TOLERANCE)}",
    )


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    quantiles = exact_quantiles(df, columns, (0.25, 0.5, 0.75))
    return {column: Quartiles(*quantiles.get(column, ())) for column in columns}


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 4_000
) -> dict[str, Quartiles]:
    """Estimate each column's quartiles in a single scan, with a relative rank error of at most 1 / `accuracy`."""
    percentile_exprs = (
        f"approx_percentile({column}, array(0.25D, 0.5D, 0.75D), {accuracy})"
        for column in columns
    )
    return {
        column: Quartiles(*values or ())
        for column, values in zip(columns, df.selectExpr(*percentile_exprs).first())
    }


def build_outlier_aggregates(quartiles: Mapping[str, Quartiles]) -> dict[str, str]:
    """Build additional aggregates for `describe_columns`: quartiles, fences, outlier counts and whiskers."""
    quartile_exprs, (is_low, is_high) = _quartile_attribute_exprs(
        quartiles, [*Quartiles._fields, *_FENCE_COLUMNS]
    ), build_outlier_conditions(quartiles)
    inlier_value = f"IF({is_low} OR {is_high}, NULL, value)"
    return {
        **quartile_exprs,
        "outlier_count": f"count_if({is_low}) + count_if({is_high})",
        "low_outliers": f"count_if({is_low})",
        "high_outliers": f"count_if({is_high})",
        "whisker_low": f"least(min({inlier_value}), {quartile_exprs['q1']})",
        "whisker_high": f"greatest(max({inlier_value}), {quartile_exprs['q3']})",
    }


def rank_outliers(stats_df: DataFrame, column_count: int) -> DataFrame:
    """Rank columns by the outlier count from `build_outlier_aggregates`, and add it as a percentage of all rows."""
    outlier_pct = "coalesce(try_divide(100D * outlier_count, row_count), 0D)"
    summary_df = stats_df.selectExpr(
        "column_name",
        "lower_fence",
        "upper_fence",
        "outlier_count",
        f"{outlier_pct} AS outlier_pct",
        f"{outlier_pct} > {HIGH_OUTLIER_PCT} AS is_high",
    )
    return top_n_per_group(summary_df, "outlier_count DESC, column_name", column_count)


def compute_boxplot_stats(stats_df: DataFrame, top_n: int = 4) -> DataFrame:
    """Return box plot statistics for the `top_n` columns with the most outliers, per `build_outlier_aggregates`."""
    top_columns_df = top_n_per_group(
        stats_df.filter("value_count > 0"), "outlier_count DESC, column_name", top_n
    )
    return top_columns_df.select(
        "column_name",
        "rank_no",
        "whisker_low",
        *Quartiles._fields,
        "whisker_high",
        "low_outliers",
        "high_outliers",
    )


def find_outlier_values(
    df: DataFrame, quartiles: Mapping[str, Quartiles], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per outlier value, with `id_columns`, ``column_name``, ``cell_value`` and ``side``."""
    is_low, is_high = build_outlier_conditions(quartiles)
    return project(
        unpivot_columns(df, quartiles, id_columns).filter(f"{is_low} OR {is_high}"),
        id_columns,
        {
            "column_name": lookup_by_column_no(quartiles, "string"),
            "cell_value": "value",
            "side": f"IF({is_low}, 'low', 'high')",
        },
    )
