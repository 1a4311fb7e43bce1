"""Model training queries. Models and reports are written to a new subdirectory of the shared directory."""

from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from foldcast.jobs.ablation import run_ablation
from foldcast.jobs.baseline import (
    TrainingData,
    fit_final_model,
    run_baseline,
    run_cross_validation,
    train_baseline,
)
from foldcast.jobs.ensemble import run_ensemble
from foldcast.jobs.scoring import run_file_scoring, run_scoring, run_training
from foldcast.jobs.smoke import run_smoke_check
from foldcast.models import tuning
from foldcast.models.boosting import DEEP_TREES, SHALLOW_TREES, BoostedTrees
from foldcast.models.ensemble import Ensemble
from foldcast.models.linear import fit_elastic_net, predict_linear_baseline
from foldcast.models.network import JointNetwork
from foldcast.models.spark_ml import RANDOM_FOREST, REGULARIZED_LINE
from foldcast.operators.feature_matrix import Matrix, build_feature_matrix
from foldcast.operators.splits import FINAL_FIT, HOLDOUT, WALK_FORWARD, split_rows
from foldcast.schema import FEATURES, PREDICTION_COLUMNS
from foldcast.session import create_local_df, make_temp_path
from foldcast.settings import FeatureSpec, FoldConfig, QualityThresholds
from foldcast.sources.tables import (
    read_distinct_observations,
    observations,
    get_table_path,
)


def _get_history_path(data_dir: str) -> str:
    return get_table_path(data_dir, "observations")


def smoke_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five pass/fail smoke checks covering splitting, feature engineering and training."""
    return run_smoke_check(
        spark, _get_history_path(data_dir), make_temp_path(spark, "smoke")
    )


def baseline_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's per-fold scores and, if they pass the quality gate, the final model's holdout score."""
    return run_baseline(
        spark, _get_history_path(data_dir), make_temp_path(spark, "baseline")
    )


def configured_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline predictions with a custom config: five overlapping folds, longer windows and fewer trees."""
    fold_config = FoldConfig(
        count=5, gap=0.025, validation=0.15, layout="scaled", min_train_rows=101
    )
    data = TrainingData(
        spark,
        _get_history_path(data_dir),
        FeatureSpec(products=30, window=150),
        fold_config,
    )
    estimator = replace(
        DEEP_TREES, trees=50, max_depth=4, learning_rate=0.1, patience=None
    )
    return train_baseline(
        data,
        make_temp_path(spark, "configured"),
        estimator,
        QualityThresholds(min_cv_score=0.5),
    ).predictions()


def ensemble_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation and holdout scores for three models and their tuned blend."""
    return run_ensemble(
        spark, _get_history_path(data_dir), make_temp_path(spark, "ensemble")
    )


def score_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all observations, save and reload the model, then score the live rows."""
    output_dir = make_temp_path(spark, "scoring")
    run_training(spark, _get_history_path(data_dir), output_dir)
    return run_scoring(
        spark, get_table_path(data_dir, "live_ticks"), output_dir, model=output_dir
    )


def ensemble_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the ensemble, ignoring quality gates; score live rows with each model and the blend."""
    output_dir = make_temp_path(spark, "ensemble-scoring")
    run_ensemble(
        spark,
        _get_history_path(data_dir),
        output_dir,
        limits=QualityThresholds(enforce=False),
    )
    predictions_df = run_scoring(
        spark, get_table_path(data_dir, "live_ticks"), output_dir, model=output_dir
    )
    ensemble = Ensemble.load(spark, f"{output_dir}/ensemble.json")
    return ensemble.with_parameters(
        predictions_df.drop(*PREDICTION_COLUMNS), ensemble.models
    )


def csv_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the final baseline model, then score the valid lines of the input CSV files."""
    output_dir = make_temp_path(spark, "file-scoring")
    fit_final_model(TrainingData(spark, _get_history_path(data_dir)), output_dir)
    return run_file_scoring(
        spark, get_table_path(data_dir, "csv_lines"), output_dir, model=output_dir
    )


def deep_boosting_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from the baseline: up to 300 boosted trees of depth 6 with early stopping."""
    return run_cross_validation(
        spark, _get_history_path(data_dir), make_temp_path(spark, "deep"), DEEP_TREES
    )


def shallow_boosting_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from 250 boosted trees of depth 5, which add diversity to an ensemble."""
    return run_cross_validation(
        spark,
        _get_history_path(data_dir),
        make_temp_path(spark, "shallow"),
        SHALLOW_TREES,
    )


def joint_network_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from a high-dropout neural network trained jointly on both targets."""
    return run_cross_validation(
        spark,
        _get_history_path(data_dir),
        make_temp_path(spark, "network"),
        JointNetwork(),
    )


def random_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from Spark ML's random forest, whose errors correlate less with boosting's."""
    return run_cross_validation(
        spark,
        _get_history_path(data_dir),
        make_temp_path(spark, "forest"),
        RANDOM_FOREST,
    )


def regularized_linear_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from Spark ML's elastic net on all engineered features."""
    return run_cross_validation(
        spark,
        _get_history_path(data_dir),
        make_temp_path(spark, "linear"),
        REGULARIZED_LINE,
    )


def simple_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from a simple linear regression per target, the benchmark all models must beat."""
    df = read_distinct_observations(spark, data_dir)
    split = split_rows(df)
    return predict_linear_baseline(
        split.assign(df, ["train"]), split.assign(df, ["val"])
    )


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net per target on the features and all pairwise interactions, and return its coefficients."""
    df = read_distinct_observations(spark, data_dir)
    terms = {x: x for x in FEATURES} | {
        f"{a}_{b}": f"{a} * {b}" for a, b in combinations(FEATURES, 2)
    }
    models = fit_elastic_net(split_rows(df, HOLDOUT).assign(df, ["train"]), terms)
    return create_local_df(
        spark,
        [
            (target, term, coefficient, model.objective, model.rows)
            for target, model in models.items()
            for term, coefficient in {
                "intercept": model.intercept,
                **model.coefficients,
            }.items()
        ],
        "target_name string, term string, coefficient double, objective double, train_rows bigint",
    )


def feature_ablation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ridge regression per fold with all features, raw features only, and each engineered group removed."""
    return run_ablation(
        spark, _get_history_path(data_dir), make_temp_path(spark, "ablation")
    )


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's training and validation error per iteration on the last fold, and the best iteration."""
    df = read_distinct_observations(spark, data_dir)
    fold_no = max(WALK_FORWARD)
    matrix, _ = build_feature_matrix(
        observations(spark, data_dir), split_rows(df, {fold_no: WALK_FORWARD[fold_no]})
    )
    return tuning.learning_curves(spark, DEEP_TREES.fit(matrix)[fold_no])


def learned_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engineered feature's normalized gain importance per target in the baseline model."""
    df = read_distinct_observations(spark, data_dir)
    matrix, _ = build_feature_matrix(
        observations(spark, data_dir), split_rows(df, HOLDOUT)
    )
    return tuning.gain_shares(spark, DEEP_TREES.fit(matrix.training_part())[FINAL_FIT])


def boosting_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two tree depths and two learning rates on the raw features; return CV scores and flag the best."""
    df = read_distinct_observations(spark, data_dir)
    grid = [
        BoostedTrees(trees=50, max_depth=depth, learning_rate=rate)
        for depth in (4, 6)
        for rate in (0.03, 0.1)
    ]
    return tuning.compare_settings(
        Matrix.of_columns(split_rows(df).assign(df), FEATURES, list(WALK_FORWARD)), grid
    )
