"""Measure ensemble diversity from the pairwise correlations of model predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldcast.functions.expressions import typed_literal, number, text
from foldcast.operators.frames import group_and_aggregate, with_expr_columns, project
from foldcast.operators.moments import merge_sums, compute_pair_sums
from foldcast.schema import TARGETS
from foldcast.settings import DEFAULT_THRESHOLDS

HIGH_CORRELATION_THRESHOLD = 0.95
LOW_CORRELATION_THRESHOLD = 0.5
MAX_MODELS = 500


def collect_model_names(predictions: DataFrame) -> list[str]:
    """Return the distinct model names in code point order.

    Raises ValueError for more than `MAX_MODELS` models, because every task holds partial sums for all pairs.
    """
    model_rows = (
        predictions.select("model_name")
        .distinct()
        .orderBy("model_name")
        .limit(MAX_MODELS + 1)
        .collect()
    )
    if len(model_rows) > MAX_MODELS:
        raise ValueError(
            f"There are more than {MAX_MODELS} models; compare them in smaller groups."
        )
    return [row.model_name for row in model_rows]


def compute_pairwise_correlations(
    predictions: DataFrame,
    models: Sequence[str],
    max_correlation: float = DEFAULT_THRESHOLDS.max_model_correlation,
) -> DataFrame:
    """Compute per-target and pooled prediction correlations for each pair of models with shared observations.

    Predictions are pivoted to one row per observation, which avoids a self-join.
    """
    num_models = max(1, len(models))
    pivot_exprs = {
        f"{target}_{index}": f"max(pred_{target}) FILTER (WHERE model_name = {text(model)})"
        for target in TARGETS
        for index, model in enumerate(models)
    } or {"unused": "double(NULL)"}
    pair_sums = compute_pair_sums(
        group_and_aggregate(predictions, ["obs_id"], pivot_exprs), list(pivot_exprs)
    )
    same_target = pair_sums.filter(
        f"first < second AND first div {num_models} = second div {num_models}"
    )
    sums_by_view = with_expr_columns(
        same_target.selectExpr(
            "*",
            f"explode(array(IF(first < {num_models}, 'y1', 'y2'), 'pooled')) AS view",
        ),
        {
            "first": f"int(first % {num_models})",
            "second": f"int(second % {num_models})",
        },
    )
    pairs = group_and_aggregate(
        merge_sums(
            sums_by_view.repartition("first", "second"), ["first", "second", "view"]
        ),
        ["first", "second"],
        {
            "shared_rows": "min(pair_count)",
            **{
                f"corr_{view}": f"max(correlation) FILTER (WHERE view = '{view}')"
                for view in (*TARGETS, "pooled")
            },
        },
    )
    names_array = typed_literal(list(models), "array<string>")
    named_pairs = with_expr_columns(
        pairs, {"model_1": f"{names_array}[first]", "model_2": f"{names_array}[second]"}
    )
    return project(
        named_pairs,
        ["model_1", "model_2", "shared_rows", "corr_y1", "corr_y2", "corr_pooled"],
        {"diverse": f"(corr_pooled < {number(max_correlation)}) IS TRUE"},
    )


def summarize_diversity(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return a single row with the mean pooled pairwise correlation and its diversity band."""
    mean_corr = "coalesce(avg(corr_pooled), 0D)"
    band = (
        f"CASE WHEN {mean_corr} > {number(HIGH_CORRELATION_THRESHOLD)} THEN 'too_similar' "
        f"WHEN {mean_corr} < {number(LOW_CORRELATION_THRESHOLD)} THEN 'excellent' ELSE 'good' END"
    )
    counts = {"model_count": str(len(models)), "pair_count": "int(count(corr_pooled))"}
    return group_and_aggregate(
        compute_pairwise_correlations(predictions, models),
        [],
        {**counts, "mean_correlation": mean_corr, "band": band},
    )
