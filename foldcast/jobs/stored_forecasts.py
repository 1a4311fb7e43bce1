"""Jobs that run on logged forecasts from externally trained models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.models.ensemble import (
    BlendErrors,
    Comparison,
    Ensemble,
    panel_correlations,
)
from foldcast.models.validation import difference
from foldcast.operators import forecast_log, scoring
from foldcast.operators.blending import side_by_side
from foldcast.operators.frames import get_latest_records
from foldcast.operators.gates import gate_table, quality_gates
from foldcast.session import run_in_parallel, create_local_df, materialize
from foldcast.settings import DEFAULT_THRESHOLDS, QualityThresholds
from foldcast.sources.files import write_json, write_table

# The baseline tree model, the second tree model and the neural network.
CORE_MODELS = ("deep_a", "shallow_a", "net_a")


def pivot_stage_forecasts(
    forecasts: DataFrame, models: Sequence[str], stage: str
) -> DataFrame:
    """Return the latest forecasts for one stage, pivoted by model."""
    return forecast_log.build_stage_panels(forecasts, models, [stage]).drop("stage")


def run_stored_ensemble(
    forecasts: DataFrame,
    observations: DataFrame,
    output: str,
    models: Sequence[str] = CORE_MODELS,
) -> DataFrame:
    """Fit the ensemble on out-of-fold forecasts and apply it to the holdout forecasts.

    Saves the fitted ensemble to ``ensemble.json``, blends with the reloaded copy, and writes the ``blended`` table.
    """
    spark = forecasts.sparkSession
    path = f"{output}/ensemble.json"
    oof_df = forecast_log.join_labels(
        pivot_stage_forecasts(forecasts, models, "val"), observations
    )
    Ensemble.fit(BlendErrors.measure(oof_df, len(models)), models).save(spark, path)
    ensemble = Ensemble.load(spark, path)
    return write_table(
        ensemble.blend(pivot_stage_forecasts(forecasts, ensemble.models, "holdout")),
        f"{output}/blended",
    )


def run_method_comparison(
    forecasts: DataFrame,
    observations: DataFrame,
    output: str,
    models: Sequence[str] = CORE_MODELS,
) -> DataFrame:
    """Score four blending methods on out-of-fold forecasts and flag the best one.

    Writes each method's R2 per target, the selected fraction and weights, and the correlations to ``comparison.json``.
    """
    spark = forecasts.sparkSession
    comparison = Comparison.run(
        forecast_log.join_labels(
            pivot_stage_forecasts(forecasts, models, "val"), observations
        ),
        models,
    )
    write_json(spark, f"{output}/comparison.json", comparison.report())
    best_method = comparison.best_method
    rows = [
        (name, comparison.rows, score.mean_r2, name == best_method)
        for name, score in comparison.scores.items()
    ]
    return create_local_df(
        spark,
        rows,
        "method_name string, scored_rows bigint, mean_r2 double, is_best boolean",
    )


def run_quality_gates(
    forecasts: DataFrame,
    observations: DataFrame,
    output: str,
    models: Sequence[str] = CORE_MODELS,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the five quality gates on the logged forecasts and write ``gates.json``. The first model is the baseline."""
    spark = forecasts.sparkSession
    baseline = models[0]
    latest_df = forecast_log.get_latest_forecasts_per_fit(
        forecasts.filter(F.col("model_name").isin(*models)), ["train", "val", "holdout"]
    )
    labeled_df = materialize(
        forecast_log.join_labels(latest_df, observations, how="left")
    )

    def score_single_models() -> tuple[dict[str, float], float | None]:
        scores = materialize(
            scoring.score(labeled_df.dropna(), ["model_name", "fold_no", "stage"])
        )
        cv_scores = scoring.summarize_folds(scores.filter("stage = 'val'")).select(
            "model_name", "score_mean"
        )
        gaps = scoring.detect_overfitting(
            scores.filter(F.col("model_name") == baseline)
        )
        return dict(cv_scores.collect()), gaps.selectExpr("avg(gap)").first()[0]

    def build_panel(stage: str, model_names: Sequence[str]) -> DataFrame:
        stage_df = get_latest_records(
            labeled_df.filter(F.col("stage") == stage),
            ["obs_id", "model_name"],
            forecast_log.RECENCY_COLUMNS,
        )
        return side_by_side(stage_df, model_names, ["obs_id", "y1", "y2"])

    def score_blend() -> tuple[float | None, float | None]:
        errors = BlendErrors.measure(build_panel("val", models).dropna(), len(models))
        ensemble = Ensemble.fit(errors, models)
        cv_r2 = (
            errors.score_middle(ensemble.middle_fraction).mean_r2
            if errors.rows
            else None
        )
        return (
            cv_r2,
            ensemble.middle_accuracy(build_panel("holdout", models).dropna()).mean_r2,
        )

    compute_correlations = partial(
        panel_correlations, build_panel("val", models[:2]), models[:2]
    )
    results = run_in_parallel(
        spark,
        {
            "single": score_single_models,
            "blend": score_blend,
            "correlations": compute_correlations,
        },
    )
    (cv_scores, train_val_gap), (blend_cv, blend_holdout) = (
        results["single"],
        results["blend"],
    )
    best_single_cv = max(cv_scores.values(), default=None)
    gates = quality_gates(
        cv_score=cv_scores.get(baseline),
        model_correlation=results["correlations"][tuple(models[:2])],
        blend_gain=difference(blend_cv, best_single_cv),
        holdout_gap=difference(best_single_cv, blend_holdout),
        train_val_gap=train_val_gap,
        limits=limits,
    )
    write_json(spark, f"{output}/gates.json", [gate._asdict() for gate in gates])
    return gate_table(spark, gates)
