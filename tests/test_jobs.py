"""End-to-end tests for the jobs and their output files, using small models."""

import gzip
import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldcast.cli import main
from foldcast.jobs import smoke
from foldcast.jobs.ingest import run_ingest
from foldcast.models.boosting import BoostedTrees
from foldcast.operators.splits import WALK_FORWARD
from foldcast.schema import NUMERIC_COLUMNS, TARGETS
from foldcast.settings import FeatureSpec, FoldConfig, QualityThresholds
from foldcast.sources.inputs import read_history
from foldcast.sources.tables import get_table_path
from tests import tables

TREES = BoostedTrees(
    trees=8, max_depth=3, learning_rate=0.3, min_leaf_rows=10, patience=3
)
SPEC = FeatureSpec(("a", "k"), ("c", "e", "g"), products=4)
UNREACHABLE_THRESHOLDS = QualityThresholds(min_cv_score=0.999)


def report(path: Path):
    return json.loads(path.read_text())


def r2(predictions: pd.DataFrame, target: str) -> float:
    labelled_df = predictions.dropna(subset=list(TARGETS))
    return 1 - (
        (labelled_df[target] - labelled_df[f"pred_{target}"]) ** 2
    ).mean() / labelled_df[target].var(ddof=0)


def rescore_holdout(model_dir: Path) -> pd.DataFrame:
    """Return the holdout rows with the saved model's predictions, scored from one unlabelled CSV file per series."""
    df = tables.replace_inf_with_nan(tables.make_learnable_history())
    history_df = df[:2_550]
    holdout_df = df[2_550:]
    work_dir = model_dir / "again"
    for series_id, series_df in holdout_df.groupby("series_id"):
        (work_dir / f"new/s{series_id}").mkdir(parents=True)
        header = ["time", *map(str.upper, SPEC.columns)]
        series_df[["tick", *SPEC.columns]].to_csv(
            work_dir / f"new/s{series_id}/rows.csv", index=False, header=header
        )
    history_df.to_parquet(work_dir / "earlier.parquet", index=False)
    options = ["--model", str(model_dir), "--history", f"{work_dir}/earlier.parquet"]
    assert main(["score", f"{work_dir}/new", str(work_dir), *options]) == 0
    return holdout_df.merge(
        pd.read_parquet(work_dir / "predictions"),
        "left",
        ["series_id", "tick"],
        validate="1:1",
    )


@pytest.fixture
def history(learnable_dir) -> str:
    return get_table_path(learnable_dir, "observations")


def test_cli_applies_fold_model_feature_and_threshold_overrides(
    spark, history, tmp_path
):
    overrides = [
        "folds.count=5",
        "folds.gap=0.02",
        "folds.validation=0.1",
        "deep.trees=2",
        "thresholds.min_cv_score=1",
    ]
    overrides += [
        'features.temporal=["a"]',
        'features.non_temporal=["c"]',
        "features.estimator=quantile",
    ]
    assert (
        main(
            [
                "baseline",
                history,
                str(tmp_path),
                *(f"--set={override}" for override in overrides),
            ]
        )
        == 1
    )
    summary = report(tmp_path / "report.json")
    bounds = [
        (fold["train_end"], fold["val_start"], fold["val_end"])
        for fold in summary["fold_checks"]
    ]
    assert bounds == [
        (end, end + 60, end + 360) for end in (525, 885, 1_245, 1_605, 1_965)
    ]
    assert len(summary["cv"]["folds"]) == 5 and summary["cv"]["settings"]["trees"] == 2
    assert summary["features"]["temporal"] == ["a"] and not summary["gate"]["passed"]
    assert FoldConfig().walk_forward == WALK_FORWARD


@pytest.mark.parametrize(
    "change, complaint",
    [
        ("folds.strict=true", "not properly purged: 1, 2."),
        ("folds.bounds=[[900, 899, 1200]]", "within its 900 training rows"),
        ("folds.count=5", "must leave rows"),
        ("folds.count=many", "wrong type"),
        ("net.epochs=1", "no setting net.epochs"),
    ],
)
def test_cli_rejects_leaking_folds_and_invalid_settings(
    spark, awkward_dir, tmp_path, capsys, change, complaint
):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "cross-validate",
                get_table_path(awkward_dir, "observations"),
                str(tmp_path),
                "--set",
                change,
            ]
        )
    assert complaint in capsys.readouterr().err and not list(tmp_path.iterdir())


def test_smoke_check_uses_only_earliest_rows(spark, history, tmp_path, monkeypatch):
    monkeypatch.setattr(smoke, "TRIAL_ROWS", 2_000)
    checks = {
        row.check_name: row
        for row in smoke.run_smoke_check(spark, history, str(tmp_path)).collect()
    }
    assert [
        checks[name].measured
        for name in ("split_gap", "feature_count", "feature_nulls")
    ] == [0.05, 84, 0]
    sample = pd.read_parquet(tmp_path / "residual_sample")
    assert set(sample["obs_id"]) <= set(
        tables.make_learnable_history()["obs_id"][:2_000]
    )
    assert checks["mean_r2"].passed
    assert checks["mean_r2"].measured == pytest.approx(
        (r2(sample, "y1") + r2(sample, "y2")) / 2
    )
    assert list(report(tmp_path / "report.json")["seconds"]) == [
        "load",
        "split",
        "features",
        "training",
    ]


def test_cli_reports_failed_checks_and_missing_input(
    spark, empty_dir, tmp_path, capsys
):
    assert (
        main(["smoke", get_table_path(empty_dir, "observations"), str(tmp_path)]) == 1
    )
    assert [
        check["measured"] for check in report(tmp_path / "report.json")["checks"]
    ] == [None] * 5
    with pytest.raises(SystemExit):
        main(["smoke", f"{tmp_path}/absent", str(tmp_path)])
    assert "There is no input at" in capsys.readouterr().err


def test_profile_reads_a_plain_csv_file(spark, tmp_path):
    history = tables.replace_inf_with_nan(tables.make_learnable_history(1_200))
    history[["tick", *NUMERIC_COLUMNS]].to_csv(
        tmp_path / "train.csv", index=False, header=tables.HEADER.split(",")
    )
    assert main(["profile", f"{tmp_path}/train.csv", f"{tmp_path}/output"]) == 0
    summary = pd.read_parquet(tmp_path / "output/column_summary").set_index(
        "column_name"
    )
    np.testing.assert_allclose(summary, history[list(NUMERIC_COLUMNS)].describe().T)
    assert (
        pd.read_parquet(tmp_path / "output/first_rows")["tick"].tolist()
        == history["tick"][:10].tolist()
    )
    assert (
        len([path for path in (tmp_path / "output").iterdir() if path.is_dir()]) == 15
    )


@pytest.mark.parametrize(
    "command, written",
    [("gates", "gates"), ("compare", "comparison"), ("blend", "ensemble")],
)
def test_forecast_jobs_write_their_reports(
    spark, awkward_dir, tmp_path, command, written
):
    forecasts_path, observations_path = (
        get_table_path(awkward_dir, name) for name in ("forecasts", "observations")
    )
    main([command, forecasts_path, str(tmp_path), "--history", observations_path])
    assert report(tmp_path / f"{written}.json")


def test_ingest_preserves_line_order_across_partitions_and_quarantines_invalid_rows(
    spark, tmp_path
):
    # The malformed line and the lower-case header are synthetic test data.
    series_dir = tmp_path / "delivered/s42"
    series_dir.mkdir(parents=True)
    lines = [
        f"\ufeff{tables.HEADER}",
        *(tables.make_csv_line(5_000 - offset) for offset in range(3_000)),
        "oops",
        "",
    ]
    (series_dir / "large.csv").write_text("\r\n".join(lines), encoding="utf-8")
    (series_dir / "lower.csv").write_text(
        f"{tables.HEADER.lower()}\n{tables.make_csv_line(1)}\n"
    )
    compressed = gzip.compress(
        f"{tables.HEADER}\n{tables.make_csv_line(7, 'NA')}".encode()
    )
    (series_dir.parent / "packed.csv.gz").write_bytes(compressed)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        run_ingest(spark, str(series_dir.parent), f"{tmp_path}/output")
        df = run_ingest(spark, str(series_dir.parent), f"{tmp_path}/output").toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert df["line_id"].is_unique and df["series_id"].value_counts().to_dict() == {
        42: 3_000,
        0: 1,
    }
    assert df.query("series_id == 42").eval("row_no + tick == 5000").all()
    assert sorted(pd.read_parquet(tmp_path / "output/quarantine")["reason"]) == [
        "bad_header",
        "bad_width",
    ]
    assert read_history(spark, f"{tmp_path}/output/training").count() == 3_001
    with pytest.raises(ValueError, match="lower.csv lacks the required columns: A,B"):
        read_history(spark, str(series_dir))
