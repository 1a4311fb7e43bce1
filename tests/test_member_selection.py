"""Tests for ensemble member selection on a synthetic forecast log whose best models are highly correlated."""

import json

import numpy as np
import pandas as pd
import pytest

from foldcast import schema
from foldcast.cli import main
from foldcast.jobs.member_selection import run_member_selection
from foldcast.models.member_selection import score_candidate_ensembles
from foldcast.session import create_local_df
from foldcast.sources.tables import forecasts, observations, get_table_path
from tests import tables

NOISE_BY_MODEL = {
    "twin_a": 0.1,
    "twin_b": 0.1,
    "twin_c": 0.1,
    "loner_a": 0.9,
    "loner_b": 0.9,
    "unregistered": 0.8,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    history = tables.replace_inf_with_nan(tables.make_learnable_history(400)).dropna(
        subset=["y1", "y2"]
    )
    rng = np.random.default_rng(0)
    staged = history.assign(
        stage=np.where(np.arange(len(history)) < 300, "val", "holdout"), fold_no=1
    )
    log = pd.concat(
        staged.assign(model_name=name, noise=noise)
        for name, noise in NOISE_BY_MODEL.items()
    )
    predictions = {
        f"pred_{y}": log[y] + log["noise"] * rng.normal(size=len(log))
        for y in schema.TARGETS
    }
    tables_by_name = {
        "observations": tables.make_observations_table(history),
        "forecasts": tables.to_arrow_table(
            log.assign(forecast_id=range(len(log)), **predictions),
            schema.FORECASTS_SCHEMA,
        ),
        "model_catalog": tables.to_arrow_table(
            pd.DataFrame({"model_name": list(NOISE_BY_MODEL)[:-1]}),
            {"model_name": "string"},
        ),
    }
    return tables.write_tables(tmp_path_factory.mktemp("log"), tables_by_name)


def test_selects_diverse_ensemble_over_higher_scoring_one_and_writes_holdout_blend(
    spark, folder, tmp_path
):
    log_path, history_path, catalog_path = (
        get_table_path(folder, name)
        for name in ("forecasts", "observations", "model_catalog")
    )
    assert (
        main(
            [
                "select",
                log_path,
                str(tmp_path),
                "--history",
                history_path,
                "--catalog",
                catalog_path,
            ]
        )
        == 0
    )
    ensembles = pd.read_parquet(tmp_path / "sets")
    saved = json.loads((tmp_path / "members.json").read_text())
    (selected,) = ensembles.query("selected").itertuples()
    assert len(ensembles) == 10 + 5 + 1 and (ensembles["val_rows"] == 300).all()
    assert selected.members.startswith(
        "loner_a,loner_b,twin_"
    ) and selected.members == ",".join(saved["members"])
    assert selected.max_corr < 0.9 and selected.val_r2 < ensembles["val_r2"].max()

    member_forecasts = pd.read_parquet(log_path).query(
        "stage == 'holdout' and model_name in @saved['members']"
    )
    actual = (
        pd.read_parquet(tmp_path / "holdout_predictions")
        .set_index("obs_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        actual, member_forecasts.groupby("obs_id")[["pred_y1", "pred_y2"]].median()
    )
    assert ensembles["holdout_r2"].dropna().tolist() == [saved["holdout_r2"]]


def test_warns_and_falls_back_to_best_ensemble_when_none_is_diverse(
    spark, folder, tmp_path, caplog
):
    correlated_models_df = create_local_df(
        spark,
        [(name,) for name in NOISE_BY_MODEL if "twin" in name],
        "model_name string",
    )
    forecasts_df = forecasts(spark, folder)
    history_df = observations(spark, folder)
    (ensemble,) = run_member_selection(
        forecasts_df, history_df, correlated_models_df, str(tmp_path)
    ).collect()
    assert (
        ensemble.selected and "No set has all its correlations below 0.9" in caplog.text
    )


def test_scoring_returns_empty_for_too_few_candidates_and_raises_for_too_many(spark):
    assert score_candidate_ensembles(spark.range(1), ["a", "b"]) == []
    with pytest.raises(ValueError, match="43 candidates"):
        score_candidate_ensembles(spark.range(1), list(map(str, range(43))))
