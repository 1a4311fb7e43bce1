"""Queries for profiling the labelled observations.

Value statistics include duplicate rows so that the initial profile reflects the data as received. Queries that
depend on row order within a series deduplicate first.
"""

from pyspark.sql import DataFrame, SparkSession

from foldcast.jobs.profile import run_profile
from foldcast.operators import correlation, distributions, outliers, regimes, spikes
from foldcast.operators.correlation import FeatureCorrelations
from foldcast.schema import FEATURES, NUMERIC_COLUMNS, TARGETS
from foldcast.session import make_temp_path
from foldcast.sources.tables import (
    read_distinct_observations,
    observations,
    get_table_path,
)


def profile_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every profile report and return the key findings."""
    return run_profile(
        spark,
        get_table_path(data_dir, "observations"),
        make_temp_path(spark, "profile"),
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the table's row counts, time range and out-of-order arrivals."""
    return distributions.profile_table(observations(spark, data_dir), NUMERIC_COLUMNS)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features and targets that have missing values by descending null count."""
    stats_df = distributions.describe_columns(
        observations(spark, data_dir), NUMERIC_COLUMNS
    )
    return distributions.missing_values(stats_df, len(NUMERIC_COLUMNS))


def _compute_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = observations(spark, data_dir)
    return distributions.describe_with_outliers(
        df, outliers.exact_quartiles(df, NUMERIC_COLUMNS)
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each feature and target."""
    return distributions.summarize_columns(
        _compute_column_stats(spark, data_dir), len(NUMERIC_COLUMNS)
    )


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each feature and target."""
    return distributions.compute_column_histograms(
        observations(spark, data_dir), NUMERIC_COLUMNS
    )


def normal_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for each target to reveal heavy tails."""
    return distributions.compute_qq_points(observations(spark, data_dir), TARGETS)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between the two targets."""
    return correlation.target_correlation(observations(spark, data_dir))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their mean absolute correlation with the targets."""
    return FeatureCorrelations.of(
        observations(spark, data_dir), FEATURES
    ).with_targets()


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations and flag highly correlated pairs."""
    return FeatureCorrelations.of(
        observations(spark, data_dir), FEATURES, partners=()
    ).between_features()


def feature_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's autocorrelation at lags up to two seasonal periods; peaks indicate seasonality."""
    return correlation.compute_autocorrelation(
        read_distinct_observations(spark, data_dir), FEATURES
    )


def feature_group_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each feature is seasonal and which target it correlates with most strongly."""
    return correlation.infer_feature_groups(
        read_distinct_observations(spark, data_dir), FEATURES
    )


def spike_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each feature whose mode accounts for over 10% of rows."""
    return spikes.find_spike_values(observations(spark, data_dir), FEATURES, top=5)


def approximate_spike_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in over 10% of rows, using a sketch to avoid counting every distinct value."""
    return spikes.find_frequent_values(observations(spark, data_dir), FEATURES)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by the number of values outside their interquartile range (IQR) fences."""
    return outliers.rank_outliers(
        _compute_column_stats(spark, data_dir), len(NUMERIC_COLUMNS)
    )


def boxplot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the four columns with the most outliers."""
    return outliers.compute_boxplot_stats(_compute_column_stats(spark, data_dir))


def outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value outside its column's IQR fences with its row keys, dropping duplicate records."""
    df = observations(spark, data_dir)
    outliers_df = outliers.find_outlier_values(
        df,
        outliers.exact_quartiles(df, NUMERIC_COLUMNS),
        ["obs_id", "series_id", "tick"],
    )
    return outliers_df.select(
        "obs_id", "column_name", "series_id", "tick", "cell_value", "side"
    ).distinct()


def approximate_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles, their IQR fences and exact counts outside those fences in two scans."""
    df = observations(spark, data_dir)
    stats_df = distributions.describe_with_outliers(
        df, outliers.approximate_quartiles(df, NUMERIC_COLUMNS)
    )
    return stats_df.select(
        "column_name",
        "value_count",
        "q1",
        "median_value",
        "q3",
        "lower_fence",
        "upper_fence",
        "outlier_count",
    )


def block_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target means and standard deviations, plus means of the first five features, per 1,000-row block."""
    return regimes.compute_block_statistics(
        observations(spark, data_dir), TARGETS, FEATURES[:5]
    )


def regime_shift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the range of each target's block means exceeds its average block standard deviation."""
    return regimes.detect_mean_shift(
        regimes.compute_block_statistics(observations(spark, data_dir), TARGETS),
        TARGETS,
    )


def volatile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day as 'volatile' or 'regular' by the mean absolute first difference of feature `a`."""
    return regimes.classify_day_regimes(read_distinct_observations(spark, data_dir))
