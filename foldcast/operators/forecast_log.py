"""Deduplicate the forecast log to the latest valid predictions and join them with ground-truth labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.expressions import array_of, text
from foldcast.operators.blending import gather
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    get_latest_records,
    project,
    stack_variants,
)
from foldcast.schema import IS_LABELLED, PREDICTION_COLUMNS, TARGETS

RECENCY_COLUMNS = ("fold_no", "forecast_id")
MIN_GAP_DAYS = 10
MAX_SLOTS = 64

_LATEST_FORECAST_EXPR = (
    f"max(struct({', '.join([*RECENCY_COLUMNS, *PREDICTION_COLUMNS])}))"
)


def filter_valid_forecasts(
    forecasts: DataFrame, stages: Sequence[str] = ("val",)
) -> DataFrame:
    """Return the forecasts in the given stages where both predictions are non-null."""
    return forecasts.filter(F.col("stage").isin(*stages)).filter(
        "pred_y1 IS NOT NULL AND pred_y2 IS NOT NULL"
    )


def out_of_fold(forecasts: DataFrame) -> DataFrame:
    """Return the latest validation forecast per observation and model, by fold and then by write order."""
    return get_latest_records(
        filter_valid_forecasts(forecasts).drop("stage"),
        ["obs_id", "model_name"],
        RECENCY_COLUMNS,
    )


def get_logged_models(forecasts: DataFrame) -> DataFrame:
    """Return the distinct models that have validation forecasts, reading only two low-cardinality columns."""
    return forecasts.filter("stage = 'val'").select("model_name").distinct()


def build_oof_panel(forecasts: DataFrame) -> DataFrame:
    """Compute the equivalent of ``gather(out_of_fold(forecasts))`` for all logged models with a single shuffle.

    Model names are collected first to give each model an array slot in one aggregation per observation, so duplicate
    and superseded forecasts are reduced map-side. Above `MAX_SLOTS` models, this falls back to `gather`, because
    empty slots would cost more than a second shuffle.
    """
    models = sorted(
        name for (name,) in get_logged_models(forecasts).take(MAX_SLOTS + 1)
    )
    if not 0 < len(models) <= MAX_SLOTS:
        return gather(out_of_fold(forecasts))
    slots = array_of(
        f"{_LATEST_FORECAST_EXPR} FILTER (WHERE model_name = {text(model)})"
        for model in models
    )
    latest = group_and_aggregate(
        filter_valid_forecasts(forecasts),
        ["obs_id"],
        {"winners": f"array_compact({slots})"},
    )
    prediction_arrays = {
        f"preds_{target}": f"winners.pred_{target}" for target in TARGETS
    }
    return project(
        latest, ["obs_id"], {"model_count": "size(winners)", **prediction_arrays}
    )


def build_stage_panels(
    forecasts: DataFrame, models: Sequence[str], stages: Sequence[str]
) -> DataFrame:
    """Aggregate each model's latest forecast into ``preds_y1`` and ``preds_y2`` per observation and stage.

    Rows missing a forecast from any model are dropped. Duplicate and superseded forecasts are reduced map-side
    before the only shuffle, whose partitioning can be reused by a join with the labels.
    """

    def latest_forecasts_expr(stage: str) -> str:
        conditions = (
            f"stage = {text(stage)} AND model_name = {text(model)}" for model in models
        )
        return array_of(
            f"{_LATEST_FORECAST_EXPR} FILTER (WHERE {condition})"
            for condition in conditions
        )

    selected = filter_valid_forecasts(forecasts, stages).filter(
        F.col("model_name").isin(*models)
    )
    latest = group_and_aggregate(
        selected, ["obs_id"], {"winners": array_of(map(latest_forecasts_expr, stages))}
    )
    variants = (
        {"stage": text(stage), "winners": f"winners[{index}]"}
        for index, stage in enumerate(stages)
    )
    complete = stack_variants(latest, ["obs_id"], variants).filter(
        "forall(winners, winner -> winner IS NOT NULL)"
    )
    return project(
        complete,
        ["obs_id", "stage"],
        {f"preds_{target}": f"winners.pred_{target}" for target in TARGETS},
    )


def get_latest_forecasts_per_fit(
    forecasts: DataFrame, stages: Sequence[str]
) -> DataFrame:
    """Return the most recently written forecast per observation, model, fold and stage."""
    return get_latest_records(
        filter_valid_forecasts(forecasts, stages),
        ["obs_id", "model_name", "fold_no", "stage"],
        ["forecast_id"],
    )


def get_labelled_observations(observations: DataFrame) -> DataFrame:
    """Return observations with both targets, deduplicated by ``obs_id``. The label join reuses that partitioning."""
    return observations.filter(IS_LABELLED).dropDuplicates(["obs_id"])


def join_labels(
    predictions: DataFrame,
    observations: DataFrame,
    also: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join predictions to labelled observations, adding both targets and the observation columns in `also`."""
    return predictions.join(
        get_labelled_observations(observations.select("obs_id", "y1", "y2", *also)),
        "obs_id",
        how,
    )


def audit_leakage(
    forecasts: DataFrame, observations: DataFrame, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Check per model and fold that training ends at least `min_gap_days` before validation, with no shared rows."""
    obs_roles = group_and_aggregate(
        forecasts.filter("stage IN ('train', 'val')"),
        ["obs_id", "model_name", "fold_no"],
        {"trains": "bool_or(stage = 'train')", "validates": "bool_or(stage = 'val')"},
    )
    fit_stats = group_and_aggregate(
        obs_roles.join(
            observations.select("obs_id", "day_no").dropDuplicates(["obs_id"]), "obs_id"
        ),
        ["model_name", "fold_no"],
        {
            "train_rows": "count_if(trains)",
            "val_rows": "count_if(validates)",
            "shared_rows": "count_if(trains AND validates)",
            "last_train_day": "max(day_no) FILTER (WHERE trains)",
            "first_val_day": "min(day_no) FILTER (WHERE validates)",
        },
    )
    gap = "first_val_day - last_train_day - 1"
    return with_expr_columns(
        fit_stats,
        {
            "gap_days": gap,
            "passed": f"(shared_rows = 0 AND {gap} >= {min_gap_days}) IS TRUE",
        },
    )
