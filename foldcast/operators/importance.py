"""Compute gain-based feature importance from the splits of tree models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldcast.functions.expressions import text
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    project,
    top_n_per_group,
)
from foldcast.schema import TARGETS, TEMPORAL_FEATURES

_FIT_KEY = ["model_name", "fold_no"]
# Round so that floating-point summation order does not break ties between equally important features.
_IMPORTANCE_ORDER = "round(avg_importance, 5) DESC, feature_name"


def compute_feature_importances(splits: DataFrame) -> DataFrame:
    """Compute the total split gain for each target, and the mean across targets, per fit and feature."""
    valid_splits = splits.filter(
        "target_name IN ('y1', 'y2') AND feature_name IS NOT NULL AND gain > 0"
    )
    gains = group_and_aggregate(
        valid_splits.select(
            "split_id", *_FIT_KEY, "target_name", "feature_name", "gain"
        ).distinct(),
        [*_FIT_KEY, "feature_name"],
        {
            f"importance_{target}": f"sum(IF(target_name = '{target}', gain, 0D))"
            for target in TARGETS
        },
    )
    return with_expr_columns(
        gains, {"avg_importance": "(importance_y1 + importance_y2) / 2"}
    )


def select_top_features(importances: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` features per fit, with their cumulative share of the fit's total importance."""
    totals = group_and_aggregate(
        importances, _FIT_KEY, {"total": "sum(avg_importance)"}
    )
    cumulative_sum = f"sum(avg_importance) OVER (PARTITION BY {', '.join(_FIT_KEY)} ORDER BY rank_no)"
    return project(
        top_n_per_group(importances, _IMPORTANCE_ORDER, top_n, _FIT_KEY).join(
            totals, _FIT_KEY
        ),
        [
            *_FIT_KEY,
            "feature_name",
            "rank_no",
            "importance_y1",
            "importance_y2",
            "avg_importance",
        ],
        {
            "cumulative_importance": cumulative_sum,
            "cumulative_share": f"{cumulative_sum} / total",
        },
    )


def compute_group_shares(
    importances: DataFrame,
    top_n: int = 15,
    temporal_columns: Sequence[str] = TEMPORAL_FEATURES,
) -> DataFrame:
    """Break down the importance of each fit's `top_n` features into temporal and non-temporal groups.

    Feature names in tree dumps contain their source columns in uppercase, as in ``C_A_interact`` or ``A_roll_mean``.
    """
    is_temporal = " OR ".join(
        f"contains(feature_name, {text(column.upper())})" for column in temporal_columns
    )
    totals = group_and_aggregate(
        top_n_per_group(importances, _IMPORTANCE_ORDER, top_n, _FIT_KEY),
        _FIT_KEY,
        {
            "temporal_importance": f"sum(IF({is_temporal}, avg_importance, 0D))",
            "other_importance": f"sum(IF({is_temporal}, 0D, avg_importance))",
        },
    )
    return with_expr_columns(
        totals,
        {
            "temporal_pct": "100 * temporal_importance / (temporal_importance + other_importance)"
        },
    )
