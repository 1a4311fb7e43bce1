"""Data profiling: table size and time range, missing values and column distributions."""

from collections.abc import Collection, Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from foldcast.functions.expressions import equal_width_bin
from foldcast.operators.frames import (
    group_and_aggregate,
    unpivot_columns,
    with_expr_columns,
    join_lookup,
    lookup_by_column_no,
    project,
    top_n_per_group,
)
from foldcast.operators.ordering import with_prior_max
from foldcast.operators.outliers import Quartiles, build_outlier_aggregates
from foldcast.operators.quantiles import exact_quantiles
from foldcast.schema import SERIES_KEYS
from foldcast.session import create_local_df, materialize

_EXTENT_AGGREGATES = {
    "min_value": "min(value)",
    "max_value": "max(value)",
    "mean_value": "avg(value)",
}


def profile_table(df: DataFrame, measure_cols: Sequence[str]) -> DataFrame:
    """Return one row with the table's size, time range and counts of complete, tied and late-arriving rows.

    A row is late if its series already had a higher tick when it arrived. Duplicates count only in ``row_count``.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in measure_cols)
    deduped_df = group_and_aggregate(
        df,
        ["series_id", "obs_id", "tick"],
        {"row_count": "count(*)", "complete_rows": f"max(int({is_complete}))"},
    )
    flagged_df = with_expr_columns(
        with_prior_max(deduped_df, "seen_tick", "tick", ["obs_id"], SERIES_KEYS),
        {"distinct_rows": "1", "late_rows": "IF(tick < seen_tick, 1, 0)"},
    )
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("row_count", "distinct_rows", "complete_rows", "late_rows")
    }
    series_stats_df = group_and_aggregate(
        flagged_df,
        SERIES_KEYS,
        {
            **sums,
            "first_tick": "min(tick)",
            "last_tick": "max(tick)",
            "ticks": "count(DISTINCT tick)",
        },
    )
    return group_and_aggregate(
        series_stats_df,
        [],
        {
            "row_count": sums["row_count"],
            "distinct_rows": sums["distinct_rows"],
            "series_count": "count(*)",
            "first_tick": "min(first_tick)",
            "last_tick": "max(last_tick)",
            "complete_rows": sums["complete_rows"],
            "tied_rows": "coalesce(sum(distinct_rows - ticks), 0)",
            "late_rows": sums["late_rows"],
        },
    )


def describe_columns(
    df: DataFrame, columns: Collection[str], extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per column, even for empty input, with summary statistics and any `extra_aggs` over ``value``.

    Runs in a single scan, and Spark prunes unused aggregates.
    """
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode(sequence(0, {len(columns) - 1})) AS column_no"
    )
    long_df = unpivot_columns(df, columns, ["true AS is_row"]).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    agg_exprs = {
        "column_name": lookup_by_column_no(columns, "string"),
        "row_count": "count(is_row)",
        "value_count": "count(value)",
        "std_value": "stddev_samp(value)",
        **_EXTENT_AGGREGATES,
    }
    return group_and_aggregate(
        long_df, ["column_no"], {**agg_exprs, **(extra_aggs or {})}
    )


def describe_with_outliers(
    df: DataFrame, quartiles: Mapping[str, Quartiles]
) -> DataFrame:
    return describe_columns(df, quartiles, build_outlier_aggregates(quartiles))


def missing_values(described: DataFrame, column_count: int) -> DataFrame:
    """Return the null count and percentage for each column that has nulls, sorted by descending count."""
    missing_df = project(
        described.filter("value_count < row_count"),
        ["column_name"],
        {
            "missing_count": "row_count - value_count",
            "missing_pct": "100D * (row_count - value_count) / row_count",
        },
    )
    return top_n_per_group(missing_df, "missing_count DESC, column_name", column_count)


def summarize_columns(described: DataFrame, column_count: int) -> DataFrame:
    """Select count, mean, sample standard deviation, min, quartiles and max from `describe_with_outliers` output."""
    stat_cols = (
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *Quartiles._fields,
        "max_value",
    )
    return (
        described.select("column_name", *stat_cols)
        .orderBy("column_name")
        .limit(column_count)
    )


def compute_histograms(
    df: DataFrame,
    group_cols: Sequence[str],
    num_bins: int,
    stats_df: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width histogram of ``value`` per group, including empty bins and the group's ``mean_value``.

    A constant group gets a range of width 1 around its value. If each group's ``min_value``, ``max_value`` and
    ``mean_value`` are already known, pass them as `stats_df` to save a scan.
    """
    df = df.filter("value IS NOT NULL")
    if stats_df is None:
        stats_df = materialize(group_and_aggregate(df, group_cols, _EXTENT_AGGREGATES))
    margin = "IF(min_value = max_value, 0.5D, 0D)"
    ranges_df = project(
        stats_df.filter("min_value IS NOT NULL"),
        [*group_cols, "mean_value"],
        {"low": f"min_value - {margin}", "high": f"max_value + {margin}"},
    )
    binned_df = with_expr_columns(
        join_lookup(df, ranges_df, group_cols),
        {"bin_no": equal_width_bin("value", "low", "high", num_bins)},
    )
    counts_df = group_and_aggregate(
        binned_df, [*group_cols, "bin_no"], {"value_count": "count(*)"}
    )
    all_bins_df = ranges_df.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin_no"
    )
    return project(
        all_bins_df.join(counts_df, [*group_cols, "bin_no"], "left"),
        [*group_cols, "bin_no"],
        {
            "bin_low": f"low + bin_no * (high - low) / {num_bins}",
            "bin_high": f"low + (bin_no + 1) * (high - low) / {num_bins}",
            "value_count": "coalesce(value_count, 0)",
            "mean_value": "mean_value",
        },
    )


def compute_column_histograms(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int = 50,
    described: DataFrame | None = None,
) -> DataFrame:
    """Run `compute_histograms` on each column that has non-null values.

    Pass the output of `describe_columns` as `described` to reuse its min, max and mean.
    """
    histograms_df = compute_histograms(
        unpivot_columns(df, columns), ["column_no"], num_bins, described
    )
    name_expr = f"{lookup_by_column_no(columns, 'string')} AS column_name"
    return histograms_df.selectExpr(
        name_expr, "bin_no", "bin_low", "bin_high", "value_count"
    )


def compute_qq_points(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Compare each target's 99 percentiles with those of a normal distribution of equal mean and standard deviation."""
    percents = range(1, 100)
    quantiles = exact_quantiles(df, targets, [percent / 100 for percent in percents])
    moments_df = describe_columns(df, targets).select(
        "column_name", "mean_value", "std_value"
    )
    points = []
    for target, mean, std in moments_df.collect():
        for percent, quantile in zip(percents, quantiles.get(target, ())):
            z_score = NormalDist().inv_cdf(percent / 100)
            points.append(
                (
                    target,
                    percent,
                    quantile,
                    z_score,
                    None if std is None else mean + z_score * std,
                )
            )
    return create_local_df(
        df.sparkSession,
        points,
        "target_name string, percent_no int, sample_quantile double, normal_quantile double, expected_quantile double",
    )
