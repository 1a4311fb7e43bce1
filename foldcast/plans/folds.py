"""Queries for ordering observations, building leakage-free splits, and validating the splits."""

from pyspark.sql import DataFrame, SparkSession

from foldcast.operators import splits
from foldcast.operators.correlation import screen_features
from foldcast.operators.forecast_log import audit_leakage
from foldcast.operators.frames import project, stack_variants
from foldcast.operators.ordering import RankIndex, with_row_position
from foldcast.operators.scaling import (
    assemble_zero_filled_array,
    fit_scaling,
    standardize,
)
from foldcast.operators.splits import Split
from foldcast.schema import FEATURES, SERIES_KEYS, TIME_ORDER
from foldcast.sources.tables import read_distinct_observations, forecasts, observations


def row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's position in time order, both globally and within its series."""
    keys_df = read_distinct_observations(spark, data_dir).select(
        "obs_id", "series_id", "tick"
    )
    return with_row_position(
        with_row_position(keys_df, "row_pos", TIME_ORDER),
        "series_pos",
        TIME_ORDER,
        SERIES_KEYS,
    )


def purged_fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bounds of the three walk-forward folds with ordering, purge gap and overlap checks."""
    df = read_distinct_observations(spark, data_dir)
    rank_index = RankIndex(df, TIME_ORDER)
    return splits.check_folds(
        df, Split.by_shares(rank_index, splits.WALK_FORWARD), rank_index.size
    )


def fold_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's split role in every walk-forward fold that includes it."""
    rank_index = RankIndex(read_distinct_observations(spark, data_dir), TIME_ORDER)
    split = Split.by_column(
        "row_pos",
        splits.build_folds_from_fractions(rank_index.size, splits.WALK_FORWARD),
    )
    return split.assign(rank_index.numbered("row_pos")).select(
        "fold_no", "obs_id", "row_pos", "split_role"
    )


def sized_fold_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fold bounds adapted to the row count, per series and for the whole table (as series 0)."""
    scopes = [
        {"whole_table": "false", "series_id": "series_id"},
        {"whole_table": "true", "series_id": "0L"},
    ]
    stacked_df = stack_variants(
        read_distinct_observations(spark, data_dir), TIME_ORDER, scopes
    )
    bounds_df = splits.AdaptiveFolds().per_series(stacked_df, list(scopes[0]))
    return bounds_df.select(*scopes[0], "fold_no", "row_count", *bounds_df.columns[4:])


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the last 15% of rows in time order as 'holdout' and the rest as 'train'."""
    df = read_distinct_observations(spark, data_dir)
    split = splits.split_rows(df, splits.HOLDOUT)
    role_expr = f"IF({split.condition(split.folds[0], 'train')}, 'train', 'holdout')"
    return project(df, ["obs_id", "series_id", "tick"], {"split_role": role_expr})


def explicit_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign split roles under two predefined fold schemes: row fractions and day ranges."""
    df = read_distinct_observations(spark, data_dir)
    schemes = {
        "percent": splits.split_rows(df, splits.WALK_BACKWARD),
        "days": Split.by_column("day_no", splits.DAY_FOLDS),
    }
    percent_folds_df, day_folds_df = (
        split.assign(df).selectExpr(
            f"'{name}' AS scheme", "fold_no", "obs_id", "split_role"
        )
        for name, split in schemes.items()
    )
    return percent_folds_df.union(day_folds_df)


def forecast_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each logged fit's training data ends at least ten days before its validation data starts."""
    return audit_leakage(forecasts(spark, data_dir), observations(spark, data_dir))


def fold_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each fold's raw features using statistics from its training rows only."""
    df = read_distinct_observations(spark, data_dir)
    split = splits.split_rows(df)
    scaling_params = fit_scaling(
        split.assign(df, ["train"]), assemble_zero_filled_array(FEATURES)
    )
    return standardize(split.assign(df), FEATURES, scaling_params).select(
        "fold_no", "obs_id", "split_role", *FEATURES
    )


def correlation_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features with an absolute correlation of at least 0.1 with either target on each fold's training rows."""
    df = read_distinct_observations(spark, data_dir)
    return screen_features(
        splits.split_rows(df).assign(df, ["train"]), FEATURES, list(splits.WALK_FORWARD)
    )
