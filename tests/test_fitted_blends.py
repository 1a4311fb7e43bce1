"""Tests for solvers that fit from aggregated statistics, verified against row-level data."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from foldcast.functions import blends
from foldcast.plans.blends import (
    BOUNDED_MODELS,
    CORE_MODELS,
    bounded_weight_fit,
    ridge_stacking,
)
from foldcast.plans.common_sql import LABELS_CTE, latest_forecasts_query
from foldcast.plans.evaluation import diagnostic_sample
from foldcast.plans.training import elastic_net_fit
from foldcast.schema import FEATURES, TARGETS
from tests import tables
from tests.compare import assert_same_rows, run_sql


def scored_rows(folder: str, stage: str) -> pd.DataFrame:
    latest_sql = latest_forecasts_query(f"'{stage}'", "model_name, obs_id")
    return run_sql(
        f"WITH {LABELS_CTE} SELECT * FROM ({latest_sql}) JOIN truth USING (obs_id)",
        folder,
    ).to_pandas()


def load_predictions_and_actuals(
    folder: str, stage: str, models, target: str
) -> tuple[np.ndarray, np.ndarray]:
    wide_df = scored_rows(folder, stage).pivot(
        index=["obs_id", target], columns="model_name", values=f"pred_{target}"
    )
    complete_df = wide_df[list(models)].dropna()
    return complete_df.to_numpy(), complete_df.index.get_level_values(target).to_numpy()


def r2(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    return 1 - np.mean((y_true - y_pred) ** 2) / y_true.var()


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_bounded_weights_are_optimal(spark, folder):
    result = bounded_weight_fit(spark, folder).toPandas()
    weights = result["weight"].to_numpy()
    val_sets = [
        load_predictions_and_actuals(folder, "val", BOUNDED_MODELS, y) for y in TARGETS
    ]
    assert (
        weights.sum() == pytest.approx(1, abs=1e-12)
        and 0.1 <= weights.min()
        and weights.max() <= 0.5
    )
    assert result["mean_r2"][0] == pytest.approx(
        np.mean([r2(y_true, x @ weights) for x, y_true in val_sets]), abs=1e-12
    )
    # The score is concave, so its tangent plane at the best vertex of the feasible region gives an upper bound.
    gradient = sum(
        x.T @ (y_true - x @ weights) / y_true.var() / len(y_true)
        for x, y_true in val_sets
    )
    assert np.sort(gradient) @ [0.1, 0.1, 0.1, 0.2, 0.5] - gradient @ weights < 1e-8


def test_ridge_blend_matches_penalised_least_squares(spark, folder):
    for row in ridge_stacking(spark, folder).collect():
        x_val, y_val = load_predictions_and_actuals(
            folder, "val", CORE_MODELS, row.target_name
        )
        x_holdout, y_holdout = load_predictions_and_actuals(
            folder, "holdout", CORE_MODELS, row.target_name
        )
        design = np.block(
            [[np.ones((len(x_val), 1)), x_val], [np.zeros((3, 1)), np.eye(3)]]
        )
        intercept, *weights = np.linalg.lstsq(design, np.r_[y_val, 0, 0, 0])[0]
        scores = r2(y_val, intercept + x_val @ weights), r2(
            y_holdout, intercept + x_holdout @ weights
        )
        np.testing.assert_allclose(
            row[1:],
            [len(x_val), len(x_holdout), intercept, *weights, *scores],
            atol=1e-9,
        )


def test_elastic_net_satisfies_kkt_conditions(spark, awkward_dir):
    train_df = (
        tables.replace_inf_with_nan(tables.make_edge_case_history())
        .sort_values(["tick", "obs_id"])[:2_040]
        .dropna(subset=list(TARGETS))
    )
    products = {
        f"{a}_{b}": train_df[a] * train_df[b] for a, b in combinations(FEATURES, 2)
    }
    terms = pd.DataFrame({**{x: train_df[x] for x in FEATURES}, **products}).fillna(0)
    design = (
        (terms - terms.mean()) / terms.std(ddof=0).where(terms.nunique() > 1, np.inf)
    ).to_numpy()
    result = elastic_net_fit(spark, awkward_dir).toPandas()
    assert len(result) == 212 and (result["train_rows"] == len(train_df)).all()
    for target, fit in result.set_index("term").groupby("target_name"):
        coefs = fit["coefficient"][terms.columns].to_numpy()
        residuals = (
            train_df[target].to_numpy()
            - fit["coefficient"]["intercept"]
            - design @ coefs
        )
        neg_gradient = design.T @ residuals / len(train_df) - 0.01 * coefs
        assert (
            abs(residuals.mean()) < 1e-9
            and np.abs(neg_gradient[coefs == 0]).max() <= 0.01 + 1e-8
        )
        np.testing.assert_allclose(
            neg_gradient[coefs != 0], 0.01 * np.sign(coefs[coefs != 0]), atol=1e-8
        )
        penalty = 0.01 * np.abs(coefs).sum() + 0.005 * coefs @ coefs
        assert fit["objective"].iloc[0] == pytest.approx(
            np.mean(residuals**2) / 2 + penalty
        )


@pytest.mark.parametrize(
    "query", [bounded_weight_fit, ridge_stacking, elastic_net_fit, diagnostic_sample]
)
def test_returns_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_sample_is_aligned_uniform_and_deterministic(spark, data_dir, tmp_path):
    eligible_df = (
        scored_rows(data_dir, "val").query("model_name == 'deep_a'").set_index("obs_id")
    )
    sample = diagnostic_sample(spark, data_dir).toArrow()
    sampled_df = eligible_df.loc[sample["obs_id"].to_numpy()]
    assert sampled_df.index.nunique() == 500
    np.testing.assert_array_equal(
        sample["residual_y2"], sampled_df["y2"] - sampled_df["pred_y2"]
    )
    for tick in eligible_df["tick"]:
        assert (
            abs(
                (sampled_df["tick"] <= tick).mean()
                - (eligible_df["tick"] <= tick).mean()
            )
            < 0.05
        )
    for name in ("forecasts", "observations"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(5).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_same_rows(diagnostic_sample(spark, str(tmp_path)), sample)


@pytest.mark.parametrize("fraction", [0.29, 0.91, float("nan")])
def test_middle_average_rejects_out_of_range_fraction(fraction):
    with pytest.raises(ValueError, match="from 0.3 to 0.9"):
        blends.middle_average("values", fraction)
