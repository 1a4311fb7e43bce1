"""Detection of mean shifts and volatility regimes over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldcast.functions.expressions import number, text
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    stack_variants,
)
from foldcast.operators.ordering import with_row_position
from foldcast.operators.rolling import with_gradient
from foldcast.schema import SERIES_KEYS, TIME_ORDER
from foldcast.session import materialize

BLOCK_ROWS = 1_000
VOLATILE_FACTOR = 1.25
_BLOCKS_PER_SEGMENT = 10_000


def compute_block_statistics(
    df: DataFrame,
    std_columns: Sequence[str],
    mean_columns: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the tick range and column means for each full block of consecutive rows.

    `std_columns` also get a sample standard deviation. Duplicates are counted, but are shuffled as a single
    weighted row so that a heavily duplicated row cannot overload a task.
    """
    columns = [*std_columns, *mean_columns]
    weighted_df = group_and_aggregate(
        df, TIME_ORDER, {"copies": "count(*)", **{x: f"first({x})" for x in columns}}
    )
    block_weights_df = _split_weights_across_blocks(
        with_row_position(weighted_df, "last_place", TIME_ORDER, weight="copies"),
        block_rows,
    )

    # Aggregate rows of equal weight first, then pool the few resulting groups in each block.
    partial_aggs = {
        "size": "sum(weight)",
        "first_tick": "min(tick)",
        "last_tick": "max(tick)",
    }
    mean_exprs = {}
    pooled_aggs = {
        "size": "sum(size)",
        "first_tick": "min(first_tick)",
        "last_tick": "max(last_tick)",
    }
    for x in columns:
        partial_aggs |= {
            f"{x}_size": f"count({x}) * weight",
            f"{x}_avg": f"avg({x})",
            f"{x}_var": f"var_pop({x})",
        }
        block_window = "OVER (PARTITION BY block_no)"
        mean_exprs[f"{x}_mean"] = (
            f"try_divide(sum({x}_size * {x}_avg) {block_window}, sum({x}_size) {block_window})"
        )
        pooled_aggs[f"{x}_mean"] = f"max({x}_mean)"
        if x in std_columns:
            sum_of_squares = f"sum({x}_size * ({x}_var + power({x}_avg - {x}_mean, 2)))"
            pooled_aggs[f"{x}_std"] = (
                f"sqrt(try_divide({sum_of_squares}, sum({x}_size) - 1))"
            )
    blocks_df = group_and_aggregate(
        with_expr_columns(
            group_and_aggregate(block_weights_df, ["block_no", "weight"], partial_aggs),
            mean_exprs,
        ),
        ["block_no"],
        pooled_aggs,
    )
    return blocks_df.filter(f"size = {block_rows}").drop("size")


def _split_weights_across_blocks(
    positioned_df: DataFrame, block_rows: int
) -> DataFrame:
    """Explode each row into one row per block its duplicates span, with their count in that block as ``weight``.

    Block numbers are generated in segments to keep the intermediate arrays small.
    """
    first_position = "(last_place - copies + 1)"
    first_block = f"{first_position} div {block_rows}"
    last_block = f"last_place div {block_rows}"
    segments_expr = f"explode(sequence({first_block}, {last_block}, {_BLOCKS_PER_SEGMENT})) AS stretch"
    blocks_expr = f"explode(sequence(stretch, least(stretch + {_BLOCKS_PER_SEGMENT - 1}, {last_block}))) AS block_no"
    exploded_df = positioned_df.selectExpr("*", segments_expr).selectExpr(
        "*", blocks_expr
    )
    start = f"greatest({first_position}, block_no * {block_rows})"
    end = f"least(last_place + 1, (block_no + 1) * {block_rows})"
    return with_expr_columns(exploded_df, {"weight": f"{end} - {start}"})


def detect_mean_shift(blocks_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Flag each target whose range of block means exceeds its average within-block standard deviation."""
    checks = (
        {
            "target_name": text(y),
            "block_count": "count(*)",
            "min_mean": f"min({y}_mean)",
            "max_mean": f"max({y}_mean)",
            "min_std": f"min({y}_std)",
            "max_std": f"max({y}_std)",
            "avg_std": f"avg({y}_std)",
            "shifted": f"(max({y}_mean) - min({y}_mean) > avg({y}_std)) IS TRUE",
        }
        for y in targets
    )
    return stack_variants(blocks_df, [], checks)


def classify_day_regimes(
    df: DataFrame, signal: str = "a", factor: float = VOLATILE_FACTOR
) -> DataFrame:
    """Label a day 'volatile' if the signal's mean absolute gradient exceeds `factor` times that of all days."""
    gradients_df = with_gradient(
        df.select(*SERIES_KEYS, *TIME_ORDER, "day_no", signal), signal
    )
    aggs = {
        "row_count": "count(*)",
        "gradient_count": "count(gradient)",
        "mean_abs_gradient": "avg(abs(gradient))",
    }
    daily_df = materialize(
        group_and_aggregate(
            gradients_df, ["day_no"], {**aggs, "movement": "sum(abs(gradient))"}
        )
    )
    baseline = daily_df.selectExpr(
        "try_divide(sum(movement), sum(gradient_count))"
    ).first()[0]
    regime_expr = f"IF(mean_abs_gradient > {number(factor)} * {number(baseline)}, 'volatile', 'regular')"
    return with_expr_columns(daily_df, {"regime": regime_expr}).drop("movement")
