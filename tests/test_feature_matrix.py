import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from foldcast.operators.feature_matrix import (
    FeatureEngineer,
    FeatureModel,
    build_feature_matrix,
)
from foldcast.operators.splits import FINAL_FIT, HOLDOUT, split_rows
from foldcast.schema import (
    FEATURES,
    NUMERIC_COLUMNS,
    NON_TEMPORAL_FEATURES,
    TEMPORAL_FEATURES,
)
from foldcast.settings import FeatureSpec
from foldcast.sources.tables import read_distinct_observations
from tests import tables
from tests.compare import assert_same_rows


def compute_pandas_features(
    rows: pd.DataFrame, pairs, num_train_rows: int
) -> pd.DataFrame:
    features = {x: rows[x] for x in FEATURES}
    features |= {
        f"product_{rank:02d}": rows[a] * rows[b] for rank, (a, b) in enumerate(pairs, 1)
    }
    series = rows.groupby("series_id")
    for x in TEMPORAL_FEATURES:
        window = (
            series[x]
            .rolling(96, min_periods=1)
            .agg(["mean", "std", "min", "max"])
            .droplevel(0)
        )
        lagged = series[x].shift(96)
        features |= {
            f"{x}_lag96": lagged.fillna(window["mean"]),
            f"{x}_roll_mean": window["mean"],
            f"{x}_roll_std": window["std"].fillna(1),
            f"{x}_roll_range": window["max"] - window["min"],
            f"{x}_roll_zscore": (rows[x] - window["mean"]) / (window["std"] + 1e-8),
            f"{x}_seasonal_diff": rows[x] - lagged,
        }
    for period in (96, 48):
        angle = 2 * np.pi * series.cumcount() / period
        features |= {f"sin{period}": np.sin(angle), f"cos{period}": np.cos(angle)}
    for x in NON_TEMPORAL_FEATURES:
        features |= {f"{x}_squared": rows[x] ** 2, f"{x}_abs": rows[x].abs()}
    filled_df = pd.DataFrame(features).fillna(0)
    train_df = filled_df.iloc[:num_train_rows]
    return (
        ((filled_df - train_df.mean()) / train_df.std(ddof=0))
        .set_index(rows["obs_id"])
        .sort_index()
    )


@pytest.fixture(scope="module")
def rows(spark, learnable_dir):
    return read_distinct_observations(spark, learnable_dir)


@pytest.fixture(scope="module")
def holdout(rows):
    split = split_rows(rows, HOLDOUT)
    return (split, *build_feature_matrix(rows, split))


def test_each_fold_matches_pandas(rows, thin_slices):
    split = split_rows(rows)
    history = tables.replace_inf_with_nan(tables.make_learnable_history())
    matrix, fit = build_feature_matrix(rows, split)
    actual = (
        matrix.as_columns(["fold_no", "obs_id"])
        .toPandas()
        .set_index(["fold_no", "obs_id"])
        .sort_index()
    )
    for fold_no, train_end, val_start, val_end in split.folds:
        fold_df = pd.concat([history[:train_end], history[val_start:val_end]])
        expected = compute_pandas_features(fold_df, fit.pairs[fold_no], train_end)
        pd.testing.assert_frame_equal(actual.loc[fold_no], expected, atol=1e-8)


def test_future_rows_do_not_leak_into_feature_fit(rows, holdout):
    split, _, fit = holdout
    is_train = split.condition(split.folds[0], "train")
    perturbed_df = rows.selectExpr(
        "obs_id",
        "series_id",
        "tick",
        *(f"IF({is_train}, {x}, 50 - {x}) AS {x}" for x in NUMERIC_COLUMNS),
    )
    _, refit = build_feature_matrix(perturbed_df, split)
    assert refit.pairs == fit.pairs
    np.testing.assert_allclose(
        refit.scalings[FINAL_FIT], fit.scalings[FINAL_FIT], atol=1e-12
    )


def test_loaded_model_matches_full_history_features_on_new_rows(
    spark, rows, holdout, tmp_path
):
    split, matrix, _ = holdout
    is_train = split.condition(split.folds[0], "train")
    (model,) = Pipeline(stages=[FeatureEngineer()]).fit(rows.where(is_train)).stages
    model.save(f"{tmp_path}/model")
    loaded = FeatureModel.load(f"{tmp_path}/model")
    actual = loaded.transform(rows.where(f"NOT {is_train}")).select(
        "obs_id", "features"
    )
    assert_same_rows(
        actual, matrix.rows.where(f"NOT {is_train}").select("obs_id", "features")
    )
    with pytest.raises(ValueError, match="lacks the required columns: k"):
        loaded.transform(rows.drop("k"))


def test_feature_pipeline_fits_saves_and_loads(spark, rows, holdout, tmp_path):
    split = holdout[0]
    spec = FeatureSpec(("a", "k"), ("c", "g"), products=2)
    rows = rows.fillna(0, ["y1"])
    is_train = split.condition(split.folds[0], "train")
    ridge = LinearRegression(featuresCol="x", labelCol="y1", regParam=0.01)
    Pipeline(stages=[FeatureEngineer(spec, vector_column="x"), ridge]).save(
        f"{tmp_path}/plan"
    )
    fitted = Pipeline.load(f"{tmp_path}/plan").fit(rows.where(is_train))
    fitted.write().overwrite().save(f"{tmp_path}/fitted")
    loaded = PipelineModel.load(f"{tmp_path}/fitted")
    assert [stage.uid for stage in loaded.stages] == [
        stage.uid for stage in fitted.stages
    ]

    full_df = build_feature_matrix(rows, split, spec)[0].rows
    full_df = full_df.withColumn("x", array_to_vector(full_df["features"]))
    expected = ridge.fit(full_df.where(is_train)).transform(
        full_df.where(f"NOT {is_train}")
    )
    actual = loaded.transform(rows.where(f"NOT {is_train}"))
    assert_same_rows(
        actual.select("obs_id", "prediction"),
        expected.select("obs_id", "prediction"),
        tolerance=1e-7,
    )


def test_feature_spec_rejects_invalid_settings():
    with pytest.raises(ValueError, match="window"):
        FeatureSpec(window=0)
    with pytest.raises(ValueError, match="only once"):
        FeatureSpec(temporal=("a",), non_temporal=("a",))
