"""Tests for the feature cleaning and ablation jobs against pandas and hand-computed results."""

import numpy as np
import pandas as pd
import pytest

from foldcast.cli import main
from foldcast.jobs.ablation import run_ablation
from foldcast.jobs.cleaning import run_cleaning
from foldcast.operators.cleaning import RobustCleaner
from foldcast.operators.feature_matrix import FeatureFit
from foldcast.plans.training import feature_ablation_run
from foldcast.schema import TARGETS
from foldcast.session import create_local_df
from foldcast.sources.tables import get_table_path
from tests import tables
from tests.test_feature_matrix import compute_pandas_features

# Regex matching the feature names excluded from each feature set.
EXCLUDED_FEATURE_PATTERNS = {
    "all": "^$",
    "raw": "..",
    "no_products": "^product_",
    "no_lags": "_lag96|_seasonal_diff",
    "no_rolling": "_roll_",
    "no_phase": "^sin|^cos",
    "no_magnitude": "_squared|_abs",
}


def ridge_r2(
    train_df: pd.DataFrame, val_df: pd.DataFrame, columns: list[str]
) -> np.ndarray:
    """Return validation R² per target for a ridge fit, solved as least squares augmented with penalty rows."""
    x_train, x_val = (df[columns].assign(one=1).to_numpy() for df in (train_df, val_df))
    penalty = np.sqrt(0.01 * len(train_df)) * np.eye(len(columns), len(columns) + 1)
    targets = np.vstack([train_df[list(TARGETS)], np.zeros((len(columns), 2))])
    y_val = val_df[list(TARGETS)].to_numpy()
    residuals = (
        y_val - x_val @ np.linalg.lstsq(np.vstack([x_train, penalty]), targets)[0]
    )
    return 1 - (residuals**2).mean(axis=0) / y_val.var(axis=0)


def test_ablation_matches_reference_ridge_for_each_feature_set(
    spark, learnable_dir, tmp_path
):
    assert (
        main(["ablate", get_table_path(learnable_dir, "observations"), str(tmp_path)])
        == 0
    )
    fold_scores = pd.read_parquet(tmp_path / "fold_scores").set_index(
        ["fold_no", "feature_set"]
    )
    history = tables.replace_inf_with_nan(tables.make_learnable_history())
    pairs = FeatureFit.load(spark, f"{tmp_path}/features.json").pairs
    assert len(fold_scores) == 21
    for fold_no, train_end in enumerate((750, 1_275, 1_800), 1):
        split_dfs = history[:train_end], history[train_end + 150 : train_end + 525]
        features = compute_pandas_features(
            pd.concat(split_dfs), pairs[fold_no], train_end
        )
        labelled_dfs = [
            df.set_index("obs_id")[list(TARGETS)].dropna().join(features)
            for df in split_dfs
        ]
        baseline_r2 = ridge_r2(*labelled_dfs, list(features)).mean()
        for name, pattern in EXCLUDED_FEATURE_PATTERNS.items():
            scores = ridge_r2(
                *labelled_dfs,
                list(features.columns[~features.columns.str.contains(pattern)]),
            )
            expected = [
                *map(len, labelled_dfs),
                *scores,
                scores.mean(),
                scores.mean() - baseline_r2,
            ]
            np.testing.assert_allclose(
                fold_scores.loc[fold_no, name], expected, atol=1e-7
            )
    summary = (
        pd.read_parquet(tmp_path / "summary").set_index("feature_set").sort_index()
    )
    expected_summary = fold_scores.groupby("feature_set")["mean_r2"].agg(
        ["mean", "std"]
    )
    np.testing.assert_allclose(summary[["r2_mean", "r2_std"]], expected_summary)
    assert summary.loc["no_products", "change_mean"] < -0.02


def test_ablation_returns_no_rows_for_empty_input(spark, empty_dir):
    assert feature_ablation_run(spark, empty_dir).collect() == []


def test_cleaning_matches_hand_computed_values(spark, tmp_path):
    # The last two rows are the holdout. The training quartiles are 2, 3 and 4 for `a`, and all 5 for `c`.
    a = [None, 1, 2, None, 3, 4, 100, None, None, -50]
    c = [5, 5, None, 5, 5, 9, 5, 5, None, 7]
    df = pd.DataFrame(
        {"a": a, "c": c, "e": [None] * 9 + [8], "y1": np.inf, "y2": 99}, dtype=float
    )
    df = df.assign(obs_id=range(10), tick=range(10), series_id=[1] * 7 + [2, 1, 1])
    pd.concat([df, df[6:7]]).to_parquet(tmp_path / "rows.parquet", index=False)
    overrides = [
        'features.temporal=["a"]',
        'features.non_temporal=["c", "e"]',
        "folds.holdout=0.2",
    ]
    assert (
        main(
            [
                "clean",
                f"{tmp_path}/rows.parquet",
                str(tmp_path),
                *(f"--set={override}" for override in overrides),
            ]
        )
        == 0
    )

    cleaned = pd.read_parquet(tmp_path / "cleaned").sort_values("obs_id")
    assert cleaned["a"].tolist() == [0, -1, -0.5, -0.5, 0, 0.5, 2, 0, 2, -2]
    assert cleaned["c"].tolist() == [0, 0, 0, 0, 0, 4, 0, 0, 0, 2]
    assert cleaned["filled_cells"].tolist() == [2, 1, 2, 2, 1, 1, 1, 2, 3, 0]
    assert (
        (cleaned["e"] == 0).all()
        and cleaned["y1"].isna().all()
        and (cleaned["y2"] == 99).all()
    )
    counts = (
        pd.read_parquet(tmp_path / "changes")
        .set_index(["split_role", "feature_name"])
        .sort_index()
    )
    assert counts.loc["train"].to_numpy().tolist() == [[8, 3, 1], [8, 1, 0], [8, 8, 0]]
    assert counts.loc["holdout"].to_numpy().tolist() == [
        [2, 1, 2],
        [2, 1, 0],
        [2, 1, 0],
    ]

    schema = "event_id long, series_id long, tick long, a double, c double, e double"
    new_df = create_local_df(
        spark, [(1, 3, 20, 5.0, 6.0, 1.0), (2, 3, 21, None, None, None)], schema
    )
    actual = RobustCleaner.load(spark, f"{tmp_path}/quartiles.json").clean(
        new_df, ["tick", "event_id"]
    )
    assert [
        tuple(row) for row in actual.orderBy("tick").select("a", "c", "e").collect()
    ] == [(1, 1, 0), (1, 0, 0)]


@pytest.mark.parametrize("job", [run_ablation, run_cleaning])
def test_rejects_input_missing_required_columns(spark, tmp_path, job):
    tables.make_learnable_history(10).drop(columns="k").to_parquet(
        tmp_path / "rows.parquet"
    )
    with pytest.raises(ValueError, match="lacks the required columns: k"):
        job(spark, f"{tmp_path}/rows.parquet", f"{tmp_path}/output")
