"""Queries that blend logged forecasts from multiple models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldcast.jobs.member_selection import run_member_selection
from foldcast.jobs.stored_forecasts import (
    CORE_MODELS,
    run_method_comparison,
    run_stored_ensemble,
    pivot_stage_forecasts,
)
from foldcast.models import blend_search
from foldcast.models.ensemble import Ensemble
from foldcast.operators import blending
from foldcast.operators.backtest import compute_return_curves
from foldcast.operators.forecast_log import (
    build_oof_panel,
    out_of_fold,
    build_stage_panels,
    join_labels,
)
from foldcast.operators.regimes import classify_day_regimes
from foldcast.session import run_in_parallel, make_temp_path
from foldcast.sources.tables import (
    forecasts,
    model_catalog,
    observations,
    deduplicate_rows,
)

BOUNDED_MODELS = ("deep_a", "deep_b", "shallow_a", "shallow_b", "net_a")
_CORE_MODEL_FAMILIES = ("deep", "shallow", "net")


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_oof_panel(forecasts(spark, data_dir))


def _load_labelled_panel(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> DataFrame:
    return join_labels(
        pivot_stage_forecasts(forecasts(spark, data_dir), models, "val"),
        observations(spark, data_dir),
    )


def _load_core_panels(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    panels_df = build_stage_panels(
        forecasts(spark, data_dir), CORE_MODELS, ["val", "holdout"]
    )
    return join_labels(panels_df, observations(spark, data_dir), extra_columns)


def mean_median_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median of the models' out-of-fold predictions for each observation."""
    return blending.mean_and_median(_load_panel(spark, data_dir))


def middle_average_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trimmed mean of each observation's predictions, keeping the middle 60% to exclude outliers."""
    return blending.middle_average(_load_panel(spark, data_dir))


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted mean of each observation's predictions using the model catalog's weights."""
    return blending.catalog_weighted(
        out_of_fold(forecasts(spark, data_dir)), model_catalog(spark, data_dir)
    )


def two_level_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trimmed means within and then across model families, so that large families do not dominate."""
    return blending.within_and_across_families(
        out_of_fold(forecasts(spark, data_dir)), model_catalog(spark, data_dir)
    )


def regime_switched_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the middle 50% of predictions on volatile days and the middle 60% on regular days."""
    observations_df = observations(spark, data_dir)
    return blending.switch_by_regime(
        _load_panel(spark, data_dir),
        observations_df,
        classify_day_regimes(deduplicate_rows(observations_df)),
    )


def middle_fraction_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the out-of-fold trimmed mean at three retained fractions and flag the best."""
    return blend_search.score_fractions(
        join_labels(_load_panel(spark, data_dir), observations(spark, data_dir))
    )


def weight_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all weight combinations in steps of 0.1, for the two tree models and for all three core models."""

    def score_grid(model_count: int) -> DataFrame:
        return blend_search.score_weight_grid(
            _load_labelled_panel(spark, data_dir, CORE_MODELS[:model_count]),
            model_count,
        )

    tree_scores_df, core_scores_df = run_in_parallel(
        spark, {count: partial(score_grid, count) for count in (2, 3)}
    ).values()
    weight_exprs = (
        f"coalesce(get(tenths, {index}), 0) AS {name}_tenths"
        for index, name in enumerate(_CORE_MODEL_FAMILIES)
    )
    return tree_scores_df.union(core_scores_df).selectExpr(
        "size(tenths) AS model_count", *weight_exprs, "* EXCEPT (tenths)"
    )


def bounded_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights bounded to [0.1, 0.5] for five models, which is too many for a grid search."""
    return blend_search.fit_bounded_weights(
        _load_labelled_panel(spark, data_dir, BOUNDED_MODELS), BOUNDED_MODELS
    )


def ridge_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge blend per target on the core models' out-of-fold predictions and report fit and holdout scores."""
    coef_exprs = (
        f"coefficients[{index}] AS coef_{name}"
        for index, name in enumerate(_CORE_MODEL_FAMILIES)
    )
    return blend_search.fit_ridge_stacking(
        _load_core_panels(spark, data_dir), len(CORE_MODELS)
    ).selectExpr(
        "target_name",
        "fit_rows",
        "holdout_rows",
        "intercept",
        *coef_exprs,
        "fit_r2",
        "holdout_r2",
    )


def cumulative_return_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative trading returns for the core models' median blend and the baseline.

    Out-of-fold and holdout returns are reported separately.
    """
    return compute_return_curves(
        _load_core_panels(spark, data_dir, ["day_no", "trade_weight"]), ["stage"]
    )


def ensemble_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the core models' mean, median, tuned trimmed mean and tuned weighted blends, and flag the best."""
    forecasts_df = forecasts(spark, data_dir)
    observations_df = observations(spark, data_dir)
    return run_method_comparison(
        forecasts_df, observations_df, make_temp_path(spark, "comparison")
    )


def stored_forecast_ensemble_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the core models' holdout forecasts using a retained fraction and weights fitted out of fold."""
    output_dir = make_temp_path(spark, "stored-ensemble")
    blended_df = run_stored_ensemble(
        forecasts(spark, data_dir), observations(spark, data_dir), output_dir
    )
    return Ensemble.load(spark, f"{output_dir}/ensemble.json").with_parameters(
        blended_df, _CORE_MODEL_FAMILIES
    )


def ensemble_selection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-fold score and diversity of every subset of three to five registered models.

    The best subset is also scored on the holdout set.
    """
    input_dfs = (
        read_table(spark, data_dir)
        for read_table in (forecasts, observations, model_catalog)
    )
    return run_member_selection(*input_dfs, make_temp_path(spark, "member-selection"))
