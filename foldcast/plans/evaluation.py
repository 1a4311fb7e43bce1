"""Queries that evaluate models using their logged forecasts and tree dumps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldcast.jobs.forecast_store import run_store_update
from foldcast.jobs.stored_forecasts import CORE_MODELS, run_quality_gates
from foldcast.operators import diversity, importance, scoring
from foldcast.operators.forecast_log import (
    out_of_fold,
    get_latest_forecasts_per_fit,
    filter_valid_forecasts,
    join_labels,
)
from foldcast.session import make_temp_path
from foldcast.sources.tables import forecasts, observations, tree_splits


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return join_labels(
        out_of_fold(forecasts(spark, data_dir)),
        observations(spark, data_dir),
        extra_columns,
    )


def _compute_fit_scores(
    spark: SparkSession, data_dir: str, stages: Sequence[str]
) -> DataFrame:
    labelled_df = join_labels(
        get_latest_forecasts_per_fit(forecasts(spark, data_dir), stages),
        observations(spark, data_dir),
    )
    return scoring.score(labelled_df, ["model_name", "fold_no", "stage"])


def oof_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the forecast log into a new out-of-fold store one fold at a time and return the store's contents."""
    return run_store_update(
        forecasts(spark, data_dir), make_temp_path(spark, "out-of-fold")
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's out-of-fold R2, RMSE and joint loss."""
    return scoring.score(_load_labelled_predictions(spark, data_dir), ["model_name"])


def train_validation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and validation R2 per model and fold. A large gap indicates overfitting."""
    return scoring.detect_overfitting(
        _compute_fit_scores(spark, data_dir, ["train", "val"])
    )


def cv_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's cross-validation scores.

    Includes the mean and standard deviation across folds, the higher-scoring target, and whether the model meets
    the baseline threshold.
    """
    return scoring.summarize_folds(_compute_fit_scores(spark, data_dir, ["val"]))


def oof_coverage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's out-of-fold coverage and its score with and without zero-filling missing predictions."""
    return scoring.compute_coverage(
        out_of_fold(forecasts(spark, data_dir)), observations(spark, data_dir)
    )


def series_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2 per series and model, and flag the best model for each series."""
    scores_df = scoring.score(
        _load_labelled_predictions(spark, data_dir, ["series_id"]),
        ["series_id", "model_name"],
    )
    return scoring.with_best_model(
        scores_df.drop("rmse_y1", "rmse_y2", "joint_loss"), ["series_id"]
    )


def residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and a 30-bin residual histogram per model and target."""
    return scoring.compute_residual_histograms(
        _load_labelled_predictions(spark, data_dir)
    )


def diagnostic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 baseline forecasts with their labels, for plotting."""
    labelled_df = _load_labelled_predictions(spark, data_dir)
    return scoring.sample_residuals(
        labelled_df.filter(labelled_df["model_name"] == CORE_MODELS[0])
    )


def utility_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's trading utility for a strategy that trades on every positive prediction."""
    return scoring.compute_trading_utility(
        _load_labelled_predictions(spark, data_dir, ["trade_weight"])
    )


def importance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features across both targets per model and fold, with their cumulative importance share."""
    return importance.select_top_features(
        importance.compute_feature_importances(tree_splits(spark, data_dir))
    )


def importance_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the importance share of seasonal features among the top 15 features per model and fold."""
    return importance.compute_group_shares(
        importance.compute_feature_importances(tree_splits(spark, data_dir))
    )


def model_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between model predictions. Only diverse models benefit from blending."""
    forecasts_df = forecasts(spark, data_dir)
    return diversity.compute_pairwise_correlations(
        out_of_fold(forecasts_df),
        diversity.collect_model_names(filter_valid_forecasts(forecasts_df)),
    )


def ensemble_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pairwise correlation across all models and assign a diversity band."""
    forecasts_df = forecasts(spark, data_dir)
    return diversity.summarize_diversity(
        out_of_fold(forecasts_df),
        diversity.collect_model_names(filter_valid_forecasts(forecasts_df)),
    )


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five pass/fail quality gates for the three core models."""
    return run_quality_gates(
        forecasts(spark, data_dir),
        observations(spark, data_dir),
        make_temp_path(spark, "gates"),
    )
