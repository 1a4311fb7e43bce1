"""Select ensemble members from the registered models and evaluate the selection on the holdout set."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldcast.jobs.stored_forecasts import pivot_stage_forecasts
from foldcast.models.member_selection import (
    ENSEMBLE_SIZES,
    select_best_ensemble,
    score_candidate_ensembles,
)
from foldcast.operators import blending, forecast_log
from foldcast.operators.frames import join_lookup
from foldcast.operators.scoring import collect_metrics_by
from foldcast.session import create_local_df
from foldcast.settings import DEFAULT_THRESHOLDS, QualityThresholds
from foldcast.sources.files import write_json, write_table

MAX_CANDIDATES = 64

_MEMBER_SETS_SCHEMA = "members string, val_rows bigint, val_r2 double, max_corr double, selected boolean, holdout_r2 double"

logger = logging.getLogger(__name__)


def run_member_selection(
    forecasts_df: DataFrame,
    observations_df: DataFrame,
    catalog_df: DataFrame,
    output: str,
    sizes: Sequence[int] = ENSEMBLE_SIZES,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Score each ensemble of registered models as a trimmed mean, select the best, and evaluate it on the holdout.

    Candidates are the catalog models with out-of-fold forecasts for labelled rows. Every ensemble is scored on the
    rows predicted by all candidates. Ensembles whose pairwise correlations are below the threshold are preferred; if
    there are none, a warning is logged. Holdout rows are not used for selection.

    Returns one row per ensemble. Writes these rows to ``sets``, the selected ensemble to ``members.json``, and its
    blended holdout forecasts to ``holdout_predictions``. All three are empty if there are too few candidates or the
    candidates have no rows in common.
    """
    spark, candidates, ensembles = (
        forecasts_df.sparkSession,
        _get_candidate_models(forecasts_df, observations_df, catalog_df),
        [],
    )
    if candidates:
        validation_df = forecast_log.join_labels(
            pivot_stage_forecasts(forecasts_df, candidates, "val"), observations_df
        )
        ensembles = score_candidate_ensembles(validation_df, candidates, sizes)
    best = select_best_ensemble(ensembles, limits.max_model_correlation)
    max_correlation = limits.max_model_correlation
    blended_df = create_local_df(
        spark, [], "obs_id bigint, pred_y1 double, pred_y2 double"
    )
    if best:
        blended_df = blending.middle_average(
            pivot_stage_forecasts(forecasts_df, best.members, "holdout"), prefix="pred"
        )
        if not best.is_diverse(max_correlation):
            logger.warning(
                "No set has all its correlations below %s; %s is chosen by score alone.",
                max_correlation,
                best.name,
            )
    blended_df = write_table(blended_df, f"{output}/holdout_predictions")
    holdout_r2 = collect_metrics_by(
        forecast_log.join_labels(blended_df, observations_df), []
    )[()].mean_r2

    selection = (
        best._asdict() | {"diverse": best.is_diverse(max_correlation)}
        if best
        else {"members": []}
    )
    holdout_summary = {
        "middle_fraction": blending.MIDDLE_FRACTION,
        "holdout_r2": holdout_r2,
    }
    write_json(spark, f"{output}/members.json", selection | holdout_summary)
    rows = [
        (
            ensemble.name,
            *ensemble[1:],
            ensemble is best,
            holdout_r2 if ensemble is best else None,
        )
        for ensemble in ensembles
    ]
    return write_table(
        create_local_df(spark, rows, _MEMBER_SETS_SCHEMA).coalesce(1), f"{output}/sets"
    )


def _get_candidate_models(
    forecasts_df: DataFrame, observations_df: DataFrame, catalog_df: DataFrame
) -> list[str]:
    registered_df = join_lookup(
        forecast_log.filter_valid_forecasts(forecasts_df),
        catalog_df.select("model_name"),
        ["model_name"],
        "left_semi",
    )
    labelled_df = forecast_log.join_labels(
        registered_df.select("obs_id", "model_name").distinct(), observations_df
    )
    model_names = [
        name
        for (name,) in labelled_df.select("model_name")
        .distinct()
        .take(MAX_CANDIDATES + 1)
    ]
    if len(model_names) > MAX_CANDIDATES:
        raise ValueError(
            f"More than {MAX_CANDIDATES} registered models have forecasts; name fewer in the catalog."
        )
    return sorted(model_names)
