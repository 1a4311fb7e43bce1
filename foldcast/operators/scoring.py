"""Model evaluation metrics. *Scored* rows have non-null ``y1``, ``y2``, ``pred_y1`` and ``pred_y2``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.expressions import number, text
from foldcast.functions.statistics import (
    joint_loss,
    r2,
    r2_from_squares,
    rmse,
    squared_error,
    total_squares,
)
from foldcast.operators.distributions import compute_histograms
from foldcast.operators.forecast_log import get_labelled_observations
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    project,
    stack_variants,
)
from foldcast.schema import PREDICTION_COLUMNS, TARGETS
from foldcast.session import materialize
from foldcast.settings import DEFAULT_THRESHOLDS

_RESIDUAL_EXPRS = {f"residual_{y}": f"{y} - pred_{y}" for y in TARGETS}


def score(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-target R2 and RMSE, the mean R2 and the joint loss for each group."""
    r2_exprs = {f"r2_{y}": r2(y, f"pred_{y}") for y in TARGETS}
    return group_and_aggregate(
        scored_df,
        by,
        {
            "scored_rows": "count(*)",
            **r2_exprs,
            "mean_r2": f"({r2_exprs['r2_y1']} + {r2_exprs['r2_y2']}) / 2",
            **{f"rmse_{y}": rmse(y, f"pred_{y}") for y in TARGETS},
            "joint_loss": joint_loss(),
        },
    )


@dataclass(frozen=True)
class RegressionMetrics:
    """One row of `score` output. Metrics are None when there were no rows to score."""

    scored_rows: int = 0
    r2_y1: float | None = None
    r2_y2: float | None = None
    mean_r2: float | None = None
    rmse_y1: float | None = None
    rmse_y2: float | None = None
    joint_loss: float | None = None

    def r2(self, target: str) -> float | None:
        return getattr(self, f"r2_{target}")


def collect_metrics_by(
    scored_df: DataFrame, by: Sequence[str]
) -> dict[tuple, RegressionMetrics]:
    """Collect `score` results to the driver. Intended for a small, fixed set of groups, such as fold and split role."""
    return {
        tuple(row[: len(by)]): RegressionMetrics(*row[len(by) :])
        for row in score(scored_df, by).collect()
    }


def detect_overfitting(
    stage_scores_df: DataFrame, max_gap: float = DEFAULT_THRESHOLDS.max_train_val_gap
) -> DataFrame:
    """Compare training and validation R2 per model, fold and target. Expects `score` output by model, fold and stage."""
    per_target_df = stack_variants(
        stage_scores_df,
        ["model_name", "fold_no", "stage", "scored_rows"],
        ({"target_name": text(y), "r2": f"r2_{y}"} for y in TARGETS),
    )
    stages = ("train", "val")
    pivoted_df = group_and_aggregate(
        per_target_df.filter(F.col("stage").isin(*stages)),
        ["model_name", "fold_no", "target_name"],
        {
            **{
                f"{stage}_rows": f"sum(IF(stage = '{stage}', scored_rows, 0))"
                for stage in stages
            },
            **{
                f"{stage}_r2": f"max(r2) FILTER (WHERE stage = '{stage}')"
                for stage in stages
            },
        },
    )
    return with_expr_columns(
        pivoted_df,
        {
            "gap": "train_r2 - val_r2",
            "overfit": f"(train_r2 - val_r2 > {number(max_gap)}) IS TRUE",
        },
    )


def summarize_folds(
    fold_scores_df: DataFrame, min_score: float = DEFAULT_THRESHOLDS.min_cv_score
) -> DataFrame:
    """Compute each model's unweighted mean and standard deviation of R2 across folds.

    Expects `score` output grouped by model and fold.
    """
    metric_aggs = {"fold_count": "int(count(*))"}
    for name, column in {
        "r2_y1": "r2_y1",
        "r2_y2": "r2_y2",
        "score": "mean_r2",
    }.items():
        metric_aggs |= {
            f"{name}_mean": f"avg({column})",
            f"{name}_std": f"stddev_samp({column})",
        }
    evaluation_aggs = {
        "score_pop_std": "stddev_pop(mean_r2)",
        "better_target": "IF(avg(r2_y1) > avg(r2_y2), 'y1', 'y2')",
        "target_lead": "abs(avg(r2_y1) - avg(r2_y2))",
        "passed": f"avg(mean_r2) >= {number(min_score)}",
    }
    return group_and_aggregate(
        fold_scores_df, ["model_name"], metric_aggs | evaluation_aggs
    )


def compute_coverage(
    predictions_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Compute each model's coverage of the labelled rows and its mean R2.

    R2 is reported both for covered rows and for all labelled rows with missing predictions filled with 0.
    The error on uncovered rows is the table's sum of squares minus that of the covered rows, which avoids
    cross joining observations with models.
    """
    total_aggs = {"size": "count(*)"}
    for y in TARGETS:
        total_aggs |= {f"{y}_total": total_squares(y), f"{y}_energy": f"sum({y} * {y})"}
    totals = group_and_aggregate(
        get_labelled_observations(observations_df), [], total_aggs
    ).first()

    def build_zero_filled_r2(y: str) -> str:
        uncovered_ss = f"IF(count({y}) = {totals['size']}, 0D, {number(totals[f'{y}_energy'])} - zeroifnull(sum({y} * {y})))"
        residual_ss = (
            f"(zeroifnull(sum({squared_error(y, f'pred_{y}')})) + {uncovered_ss})"
        )
        return r2_from_squares(residual_ss, number(totals[f"{y}_total"]))

    labels_df = project(
        observations_df.dropDuplicates(["obs_id"]),
        ["obs_id"],
        {
            "known": "true",
            **{y: f"IF(y1 IS NULL OR y2 IS NULL, NULL, {y})" for y in TARGETS},
        },
    )
    return group_and_aggregate(
        predictions_df.join(labels_df, "obs_id", "left"),
        ["model_name"],
        {
            "labelled_rows": f"{totals['size']}L",
            "covered_rows": "count(y1)",
            "unknown_rows": "count_if(known IS NULL)",
            "covered_r2": f"({r2('y1', 'pred_y1')} + {r2('y2', 'pred_y2')}) / 2",
            "zero_filled_r2": f"({build_zero_filled_r2('y1')} + {build_zero_filled_r2('y2')}) / 2",
        },
    )


def with_best_model(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``is_best`` to flag the model with the highest mean R2 per group. Near ties are broken by model name."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY round(mean_r2, 9) DESC, model_name)"
    return with_expr_columns(scores_df, {"is_best": f"{rank_expr} = 1"})


def compute_residual_histograms(scored_df: DataFrame, bins: int = 30) -> DataFrame:
    """Compute the histogram and mean of the residuals (actual minus predicted) per model and target."""
    residuals_df = materialize(project(scored_df, ["model_name"], _RESIDUAL_EXPRS))
    unpivoted_df = stack_variants(
        residuals_df,
        ["model_name"],
        ({"target_name": text(y), "value": f"residual_{y}"} for y in TARGETS),
    )
    histograms_df = compute_histograms(
        unpivoted_df, ["model_name", "target_name"], bins
    )
    return histograms_df.withColumnsRenamed(
        {"value_count": "row_count", "mean_value": "mean_residual"}
    )


def sample_residuals(
    scored_df: DataFrame, size: int = 500, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of one model's scored rows, selected by ID hash so that reruns are deterministic."""
    sample_df = scored_df.orderBy(F.expr(f"xxhash64(obs_id, {seed})"), "obs_id").limit(
        size
    )
    return project(
        sample_df, ["obs_id", *TARGETS, *PREDICTION_COLUMNS], _RESIDUAL_EXPRS
    )


def compute_trading_utility(scored_df: DataFrame) -> DataFrame:
    """Evaluate each model and target as a strategy that trades ``trade_weight`` when it predicts a positive return."""
    trades_df = stack_variants(
        scored_df,
        ["model_name"],
        (
            {
                "target_name": text(y),
                "weight": f"IF(pred_{y} > 0 AND trade_weight > 0, trade_weight, 0D)",
                "gain": y,
            }
            for y in TARGETS
        ),
    )
    return group_and_aggregate(
        trades_df,
        ["model_name", "target_name"],
        {
            "trade_count": "count_if(weight > 0)",
            "weight_sum": "sum(weight)",
            "weighted_return": "sum(weight * gain)",
            "utility": "try_divide(sum(weight * gain), sqrt(sum(weight)))",
        },
    )
