"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from foldcast.operators import forecast_log
from foldcast.operators.rolling import get_series_tails
from foldcast.operators.splits import HOLDOUT, split_rows
from foldcast.plans import blends, evaluation, folds, profiling
from foldcast.settings import FeatureSpec
from foldcast.sources.tables import read_distinct_observations
from tests.compare import assert_same_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        folds.row_positions,
        folds.fold_assignments,
        profiling.block_statistics,
        evaluation.model_pair_correlations,
        evaluation.oof_coverage_scores,
        blends.two_level_blend,
    ],
)
def test_plan_has_no_single_partition_cartesian_product_or_nested_loop(
    spark, data_dir, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop",
        get_executed_plan(query(spark, data_dir)),
    )


@pytest.mark.parametrize("period", [96, 1_440])
def test_series_tails_scan_once_and_limit_salted_partitions_before_series_shuffle(
    spark, data_dir, period
):
    plan = get_executed_plan(
        get_series_tails(
            read_distinct_observations(spark, data_dir), FeatureSpec(period=period)
        )
    )
    assert plan.count("FileScan") == 1
    series_shuffle, salted_shuffle = (
        r"hashpartitioning\(series_id#\w+, \d",
        r"hashpartitioning\(series_id#\w+, _lane",
    )
    assert re.search(
        rf"{series_shuffle}.*_place#\d+ <= {period}.*{salted_shuffle}", plan, re.DOTALL
    )


def test_backtest_shuffles_forecasts_and_actuals_once_each(spark, data_dir):
    assert (
        get_executed_plan(blends.cumulative_return_curves(spark, data_dir)).count(
            "Exchange hashpartitioning(obs_id"
        )
        == 2
    )


def test_blend_of_all_logged_models_shuffles_once(spark, awkward_dir, monkeypatch):
    pivoted_blend_df = blends.middle_average_blend(spark, awkward_dir)
    assert get_executed_plan(pivoted_blend_df).count(
        "Exchange"
    ) == 1 and "collect_list" not in get_executed_plan(pivoted_blend_df)
    monkeypatch.setattr(forecast_log, "MAX_SLOTS", 3)
    assert_same_rows(
        blends.middle_average_blend(spark, awkward_dir), pivoted_blend_df, tolerance=0
    )


def test_fold_bounds_are_pushed_down_to_scan(spark, data_dir):
    df = read_distinct_observations(spark, data_dir)
    plan = get_executed_plan(split_rows(df, HOLDOUT).assign(df, ["train"]).select("a"))
    assert "PushedFilters: [Or(LessThan(tick," in plan
    assert (
        "ReadSchema: struct<obs_id:bigint,series_id:bigint,tick:bigint,a:double>"
        in plan
    )


def test_model_scores_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(evaluation.model_scores(spark, data_dir))
    assert "EqualTo(stage,val)" in plan
    assert "ReadSchema: struct<obs_id:bigint,y1:double,y2:double>" in plan
