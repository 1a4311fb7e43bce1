"""Builds score tables for candidate ensemble blends. Each function takes a labelled panel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from foldcast.models.ensemble import FRACTIONS, BlendErrors, Score, best, weight_grid
from foldcast.models.linear import fit_ridge_blend
from foldcast.operators.frames import with_expr_columns
from foldcast.operators.scoring import RegressionMetrics, collect_metrics_by
from foldcast.session import create_local_df, materialize


def _build_candidate_table(
    panel: DataFrame, num_rows: int, scores: Mapping[object, Score], candidate_ddl: str
) -> DataFrame:
    best_candidate = best(scores, scores.get) if scores else None
    return create_local_df(
        panel.sparkSession,
        [
            (candidate, num_rows, *score, candidate == best_candidate)
            for candidate, score in scores.items()
        ],
        f"{candidate_ddl}, scored_rows bigint, r2_y1 double, r2_y2 double, mean_r2 double, is_best boolean",
    )


def score_fractions(
    panel: DataFrame, fractions: Sequence[float] = FRACTIONS
) -> DataFrame:
    """Score the middle average (trimmed mean) at each fraction. Ties for the best score go to the smaller fraction."""
    errors = BlendErrors.measure(panel, fractions=fractions)
    scores = {
        round(100 * fraction): errors.score_middle(fraction)
        for fraction in sorted(fractions)
        if errors.rows
    }
    return _build_candidate_table(panel, errors.rows, scores, "fraction_pct int")


def score_weight_grid(panel: DataFrame, model_count: int) -> DataFrame:
    """Score every combination of positive weights in ``tenths``. Ties go to the lexicographically smallest weights."""
    errors = BlendErrors.measure(panel, model_count, fractions=())
    scores = {
        tenths: errors.score_weights(tenths)
        for tenths in weight_grid(model_count)
        if errors.rows
    }
    return _build_candidate_table(panel, errors.rows, scores, "tenths array<int>")


def fit_bounded_weights(panel: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's optimal weight in [0.1, 0.5] and the blend's score, or no rows if a target is constant."""
    errors = BlendErrors.measure(panel, len(models), fractions=())
    rows = []
    if errors.rows and errors.totals.all():
        weights = errors.bounded_weights()
        mean_r2 = errors.score_weights(weights).mean_r2
        rows = [
            (model, weight, errors.rows, mean_r2)
            for model, weight in zip(models, weights)
        ]
    return create_local_df(
        panel.sparkSession,
        rows,
        "model_name string, weight double, scored_rows bigint, mean_r2 double",
    )


def fit_ridge_stacking(panel: DataFrame, model_count: int) -> DataFrame:
    """Fit a ridge blend per target on the panel's 'val' ``stage``, and score it on both 'val' and 'holdout'."""
    panel = materialize(panel)
    fits = fit_ridge_blend(panel.filter("stage = 'val'"), model_count)
    rows = []
    if fits:
        blended_df = with_expr_columns(
            panel,
            {f"pred_{y}": fit.expression(f"preds_{y}") for y, fit in fits.items()},
        )
        metrics_by_stage = collect_metrics_by(blended_df, ["stage"])
        val, holdout = (
            metrics_by_stage.get((stage,), RegressionMetrics())
            for stage in ("val", "holdout")
        )
        rows = [
            (
                y,
                val.scored_rows,
                holdout.scored_rows,
                *fits[y],
                val.r2(y),
                holdout.r2(y),
            )
            for y in fits
        ]
    return create_local_df(
        panel.sparkSession,
        rows,
        "target_name string, fit_rows bigint, holdout_rows bigint, intercept double, coefficients array<double>, "
        "fit_r2 double, holdout_r2 double",
    )
