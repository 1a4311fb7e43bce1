"""Backtest predictions as trading strategies and compute their daily returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldcast.functions.blends import median
from foldcast.functions.expressions import text
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    stack_variants,
)
from foldcast.schema import TARGETS

_STRATEGIES = ("blend", "baseline")


def compute_return_curves(
    panel_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute daily and cumulative returns per group and target for the median blend and the baseline (first) model.

    `panel_df` must have labels, ``day_no`` and ``trade_weight``. A strategy trades a row when both its weight and the
    prediction are positive, earning the weight times the actual target. Only the daily aggregates are sorted.
    """
    curve_keys = [*group_cols, "target_name"]
    target_exprs = (
        {
            "target_name": text(y),
            "truth": y,
            "blend": median(f"preds_{y}"),
            "baseline": f"preds_{y}[0]",
        }
        for y in TARGETS
    )
    trade_return = "IF(trade_weight > 0, trade_weight * truth, 0D)"
    return_aggs = {
        f"{strategy}_return": f"sum(IF({strategy} > 0, {trade_return}, 0D))"
        for strategy in _STRATEGIES
    }
    trades_df = stack_variants(
        panel_df, [*group_cols, "day_no", "trade_weight"], target_exprs
    )
    daily_df = group_and_aggregate(
        trades_df, [*curve_keys, "day_no"], {"scored_rows": "count(*)", **return_aggs}
    )
    window = f"OVER (PARTITION BY {', '.join(curve_keys)} ORDER BY day_no)"
    return with_expr_columns(
        daily_df,
        {
            f"{strategy}_cumulative": f"sum({strategy}_return) {window}"
            for strategy in _STRATEGIES
        },
    )
