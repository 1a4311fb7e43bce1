"""Ablation study that measures the contribution of each group of engineered features."""

from pyspark.sql import DataFrame, SparkSession

from foldcast.jobs.baseline import TrainingData
from foldcast.models.ablation import build_ablation_sets, score_feature_sets
from foldcast.operators.frames import group_and_aggregate
from foldcast.session import create_local_df
from foldcast.settings import (
    DEFAULT_FEATURE_SPEC,
    DEFAULT_FOLD_CONFIG,
    FeatureSpec,
    FoldConfig,
)
from foldcast.sources.files import write_table

_SCORES_SCHEMA = (
    "feature_set string, fold_no int, train_rows bigint, val_rows bigint, r2_y1 double, r2_y2 double, mean_r2 double, "
    "r2_change double"
)
_SUMMARY_AGGREGATES = {
    "fold_count": "count(*)",
    "r2_mean": "avg(mean_r2)",
    "r2_std": "stddev_samp(mean_r2)",
    "change_mean": "avg(r2_change)",
    "change_std": "stddev_samp(r2_change)",
}


def run_ablation(
    spark: SparkSession,
    source: str,
    output: str,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    folds: FoldConfig = DEFAULT_FOLD_CONFIG,
) -> DataFrame:
    """Cross-validate a ridge regression on all features, on raw features only, and without each engineered group.

    Returns one row per feature set and purged fold; a negative ``r2_change`` means the removed features were useful.
    Features are fitted on each fold's training rows only. Writes the fitted features to ``features.json``, the scores
    to ``fold_scores``, and each set's mean and standard deviation across folds to ``summary``.
    """
    data = TrainingData(spark, source, spec, folds)
    scores = []
    data.check_folds()
    if data.folds:
        matrix, fitted_features = data.features(data.folds, output)
        scores = score_feature_sets(matrix, build_ablation_sets(fitted_features))
    scores_df = write_table(
        create_local_df(spark, scores, _SCORES_SCHEMA).coalesce(1),
        f"{output}/fold_scores",
    )
    write_table(
        group_and_aggregate(scores_df, ["feature_set"], _SUMMARY_AGGREGATES),
        f"{output}/summary",
    )
    return scores_df
