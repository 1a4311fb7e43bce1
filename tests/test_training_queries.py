"""Tests for the built-in training queries at full settings, using synthetic data with a known signal."""

import numpy as np
import pandas as pd
import pytest

from foldcast.plans import training
from foldcast.schema import PREDICTION_COLUMNS, TARGETS
from foldcast.sources.tables import get_table_path
from tests import tables
from tests.sessions import run_selected_cases


@pytest.fixture(scope="module")
def results(request, spark, learnable_dir) -> dict:
    return run_selected_cases(
        request, "query", lambda query: query(spark, learnable_dir).toPandas()
    )


@pytest.fixture
def found(results, query) -> pd.DataFrame:
    return results[query].result()


@pytest.mark.parametrize(
    "query",
    [
        training.deep_boosting_cv,
        training.shallow_boosting_cv,
        training.joint_network_cv,
        training.random_forest_cv,
        training.regularized_linear_cv,
    ],
)
def test_cv_predicts_all_validation_rows_with_low_error(found):
    history = tables.replace_inf_with_nan(tables.make_learnable_history())
    expected = pd.concat(
        history[start : start + 375] for start in (900, 1_425, 1_950)
    ).sort_values("obs_id")
    found = found.sort_values("obs_id")
    assert found["obs_id"].tolist() == expected["obs_id"].tolist()
    np.testing.assert_array_equal(found[list(TARGETS)], expected[list(TARGETS)])
    assert np.isfinite(found[list(PREDICTION_COLUMNS)]).all(axis=None)
    for target in TARGETS:
        assert ((found[target] - found[f"pred_{target}"]) ** 2).mean() < 0.35 * found[
            target
        ].var()


@pytest.mark.parametrize(
    "query, rows",
    [(training.baseline_training_run, 4), (training.ensemble_training_run, 8)],
)
def test_training_runs_reach_holdout_evaluation(found, rows):
    assert (found["mean_r2"] > 0.65).sum() == rows


@pytest.mark.parametrize("query", [training.score_new_rows])
def test_live_predictions_correlate_with_signal(learnable_dir, found):
    live_ticks = tables.replace_inf_with_nan(
        pd.read_parquet(get_table_path(learnable_dir, "live_ticks"))
    ).drop_duplicates("event_id")
    found = found.merge(
        live_ticks, on=["event_id", "series_id", "tick"], validate="1:1"
    )
    assert len(found) > 550
    assert found["pred_y1"].corr(found.eval("c + 0.5 * e + 0.5 * c * g")) > 0.9


@pytest.mark.parametrize("query", [training.ensemble_scoring_run])
def test_live_blends_match_member_predictions_and_fitted_parameters(
    learnable_dir, found
):
    live_ticks = tables.replace_inf_with_nan(
        pd.read_parquet(get_table_path(learnable_dir, "live_ticks"))
    ).drop_duplicates("event_id")
    assert (
        len(found) == len(live_ticks)
        and found.shape[1] == 17
        and np.isfinite(found).all(axis=None)
    )
    ((fraction, *weights),) = (
        found[["middle_fraction", "w_deep", "w_shallow", "w_net"]]
        .drop_duplicates()
        .to_numpy()
    )
    for y in TARGETS:
        member_predictions = found[[f"deep_{y}", f"shallow_{y}", f"net_{y}"]].to_numpy()
        middle_indices = {0.5: [1], 0.7: [0, 1]}[fraction]
        np.testing.assert_allclose(
            found[f"middle_{y}"],
            np.sort(member_predictions)[:, middle_indices].mean(axis=1),
        )
        np.testing.assert_allclose(found[f"weighted_{y}"], member_predictions @ weights)
    found = found.merge(
        live_ticks, on=["event_id", "series_id", "tick"], validate="1:1"
    )
    assert found["weighted_y1"].corr(found.eval("c + 0.5 * e + 0.5 * c * g")) > 0.9


@pytest.mark.parametrize("query", [training.csv_scoring_run])
def test_valid_csv_lines_are_scored_regardless_of_targets(found):
    expected_counts = {
        "s1/numbers.csv": 13,
        "s1/shapes.csv": 1,
        "s1/times.csv": 2,
        "s2/long.csv": 900,
    }
    assert (
        found["file_name"].value_counts().to_dict() == expected_counts
        and found["line_id"].is_unique
    )
    assert np.isfinite(found[list(PREDICTION_COLUMNS)]).all(axis=None)


@pytest.mark.parametrize("query", [training.configured_training_run])
def test_configured_folds_overlap_and_cv_score_is_mean_fold_r2(found):
    ids = tables.make_learnable_history()["obs_id"]
    expected = {
        fold_no: set(ids[start : start + 348])
        for fold_no, start in enumerate((307, 540, 772, 1_005, 1_237), 1)
    }
    assert found.groupby("fold_no")["obs_id"].agg(set).to_dict() == {
        0: set(ids[2_550:]),
        **expected,
    }
    folds = [fold for _, fold in found.query("fold_no > 0").dropna().groupby("fold_no")]
    scores = [
        1 - ((fold[y] - fold[f"pred_{y}"]) ** 2).mean() / fold[y].var(ddof=0)
        for fold in folds
        for y in TARGETS
    ]
    np.testing.assert_allclose(found["cv_score"], np.mean(scores))
    assert found["gate_passed"].all()


def test_configured_run_without_folds_has_no_rows(spark, empty_dir):
    assert training.configured_training_run(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", [training.boosting_early_stopping])
def test_early_stopping_marks_round_with_lowest_validation_rmse(found):
    for _, curve in found.groupby("target_name"):
        assert curve["train_rmse"].is_monotonic_decreasing
        assert curve.loc[curve["is_best"], "val_rmse"].tolist() == [
            curve["val_rmse"].min()
        ]
        assert curve["val_rmse"].min() < 0.6
        assert len(curve) == min(
            300, curve.loc[curve["is_best"], "round_no"].item() + 10
        )


@pytest.mark.parametrize("query", [training.learned_feature_importance])
def test_feature_importance_ranks_signal_features_first(found):
    assert len(found) == 218
    y1_features, y2_features = (
        found.sort_values("rank_no").groupby("target_name")["feature_name"].agg(list)
    )
    # In this dataset, `a` and its z-score both have a 0.842 correlation with y2, so they split the importance.
    assert (
        y1_features[0] == "c"
        and set(y2_features[:2]) == {"a", "a_roll_zscore"}
        and y2_features[2] in ("k", "k_roll_zscore")
    )


@pytest.mark.parametrize("query", [training.boosting_parameter_search])
def test_parameter_search_selects_learning_rate_that_converges_in_fifty_trees(found):
    (best,) = found.query("is_best").itertuples()
    assert best.learning_rate == 0.1 and best.mean_r2 > 0.8


def test_smoke_check_builds_features_on_edge_case_data(spark, awkward_dir):
    checks = {
        row.check_name: row.passed
        for row in training.smoke_check_run(spark, awkward_dir).collect()
    }
    assert checks["split_gap"] and checks["feature_count"] and checks["feature_nulls"]
