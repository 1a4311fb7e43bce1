"""Model test helpers that build a small feature matrix and collect its rows and predictions as arrays sorted by obs_id."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldcast.operators.feature_matrix import Matrix
from foldcast.operators.splits import split_rows
from foldcast.schema import IS_LABELLED, PREDICTION_COLUMNS, TARGETS
from foldcast.sources.tables import read_distinct_observations

COLUMNS = ["a", "c", "e", "g", "h", "j", "k"]


def build_two_fold_matrix(spark: SparkSession, data_dir: str) -> Matrix:
    observations_df = read_distinct_observations(spark, data_dir)
    split = split_rows(observations_df, {1: (0.5, 0.55, 0.7), 2: (0.7, 0.75, 1.0)})
    return Matrix.of_columns(split.assign(observations_df), COLUMNS, split.fold_numbers)


def get_split_rows(matrix: Matrix, fold_no: int, role: str) -> DataFrame:
    return matrix.rows.where(
        f"fold_no = {fold_no} AND split_role = '{role}' AND {IS_LABELLED}"
    )


def collect_arrays(
    matrix: Matrix, fold_no: int, role: str
) -> tuple[np.ndarray, np.ndarray]:
    split_pdf = get_split_rows(matrix, fold_no, role).toPandas().sort_values("obs_id")
    return (
        np.stack(split_pdf["features"], axis=1).astype(np.float32),
        split_pdf[list(TARGETS)].to_numpy().T,
    )


def collect_predictions(
    settings, models, matrix: Matrix, fold_no: int, role: str
) -> np.ndarray:
    predictions_pdf = settings.predict(
        models, get_split_rows(matrix, fold_no, role), ["obs_id"]
    ).toPandas()
    return predictions_pdf.sort_values("obs_id")[list(PREDICTION_COLUMNS)].to_numpy().T
