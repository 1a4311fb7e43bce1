"""Profile a training table and write the profiling reports."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from foldcast.operators import correlation, distributions, outliers, regimes, spikes
from foldcast.operators.frames import group_and_aggregate
from foldcast.schema import FEATURES, NUMERIC_COLUMNS, TARGETS, TIME_ORDER
from foldcast.session import run_in_parallel, materialize
from foldcast.sources.files import write_json, write_table
from foldcast.sources.inputs import read_history

TOP_FEATURES = 5


def run_profile(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write one Parquet table per report and return the key findings to review before modelling.

    Rows are not deduplicated. Related reports share scans, and independent report groups run in parallel.
    """
    rows = read_history(spark, source)
    write_json(spark, f"{output}/schema.json", dict(rows.dtypes))

    def write_reports(
        builder: Callable[[DataFrame], dict[str, DataFrame]],
    ) -> dict[str, DataFrame]:
        return {
            name: write_table(report_df, f"{output}/{name}")
            for name, report_df in builder(rows).items()
        }

    builders = (_columns, _glimpses, _spikes, _correlations, _drift)
    report_groups = run_in_parallel(
        spark,
        {builder.__name__: partial(write_reports, builder) for builder in builders},
    )
    reports = {
        name: report_df
        for group in report_groups.values()
        for name, report_df in group.items()
    }
    return write_table(_summarize_findings(reports).coalesce(1), f"{output}/findings")


def _columns(rows: DataFrame) -> dict[str, DataFrame]:
    stats_df = materialize(
        distributions.describe_with_outliers(
            rows, outliers.exact_quartiles(rows, NUMERIC_COLUMNS)
        )
    )
    missing_numeric_count = stats_df.selectExpr("sum(row_count - value_count)").first()[
        0
    ]
    missing_cells = f"({missing_numeric_count} + count_if(tick IS NULL))"
    total_cells = f"count(*) * {len(NUMERIC_COLUMNS) + 1}"
    extent_aggregates = {
        "row_count": "count(*)",
        "first_tick": "min(tick)",
        "last_tick": "max(tick)",
        "missing_pct": f"try_divide(100D * {missing_cells}, {total_cells})",
    }
    return {
        "extent": group_and_aggregate(rows, [], extent_aggregates),
        "missing_values": distributions.missing_values(stats_df, len(NUMERIC_COLUMNS)),
        "column_summary": distributions.summarize_columns(
            stats_df, len(NUMERIC_COLUMNS)
        ),
        "histograms": distributions.compute_column_histograms(
            rows, NUMERIC_COLUMNS, described=stats_df
        ),
        "outliers": outliers.rank_outliers(stats_df, len(NUMERIC_COLUMNS)),
        "boxplots": outliers.compute_boxplot_stats(stats_df),
    }


def _glimpses(rows: DataFrame) -> dict[str, DataFrame]:
    return {
        "first_rows": rows.orderBy(*TIME_ORDER).limit(10),
        "normal_quantiles": distributions.compute_qq_points(rows, TARGETS),
    }


def _spikes(rows: DataFrame) -> dict[str, DataFrame]:
    return {"spikes": spikes.find_spike_values(rows, FEATURES, top=5)}


def _correlations(rows: DataFrame) -> dict[str, DataFrame]:
    feature_correlations = correlation.FeatureCorrelations.of(
        rows, FEATURES
    ).materialized()
    return {
        "target_correlation": correlation.target_correlation(rows),
        "feature_target_correlations": feature_correlations.with_targets(),
        "feature_correlations": feature_correlations.between_features(),
    }


def _drift(rows: DataFrame) -> dict[str, DataFrame]:
    block_stats_df = materialize(
        regimes.compute_block_statistics(rows, TARGETS, FEATURES[:5])
    )
    return {
        "blocks": block_stats_df,
        "shifts": regimes.detect_mean_shift(block_stats_df, TARGETS),
    }


def _summarize_findings(reports: Mapping[str, DataFrame]) -> DataFrame:
    # Each rule is (finding, source report, filter condition, subject expression, amount expression).
    rules = [
        ("rows", "extent", "true", "'all'", "row_count"),
        ("missing_pct", "extent", "true", "'all'", "missing_pct"),
        ("target_corr", "target_correlation", "true", "'all'", "correlation"),
        ("spike", "spikes", "rank_no = 1", "feature_name", "100 * row_share"),
        (
            "top_feature",
            "feature_target_correlations",
            f"rank_no <= {TOP_FEATURES} AND mean_abs_corr IS NOT NULL",
            "feature_name",
            "mean_abs_corr",
        ),
        ("outliers", "outliers", "is_high", "column_name", "outlier_pct"),
        ("shift", "shifts", "shifted", "target_name", "max_mean - min_mean"),
        (
            "high_corr",
            "feature_correlations",
            "is_high",
            "feature_1 || ',' || feature_2",
            "abs(correlation)",
        ),
    ]
    finding_dfs = (
        reports[report_name]
        .filter(condition)
        .selectExpr(f"'{finding}'", subject, f"double({amount})")
        for finding, report_name, condition, subject, amount in rules
    )
    return reduce(DataFrame.union, finding_dfs).toDF("finding", "subject", "amount")
