"""Feature standardization using statistics from each fold's training rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.expressions import array_of
from foldcast.operators.frames import with_expr_columns
from foldcast.session import create_local_df


class Scaling(NamedTuple):
    """Per-feature means and standard deviations used for centering and scaling."""

    means: Sequence[float]
    scales: Sequence[float]


def assemble_zero_filled_array(columns: Sequence[str]) -> Column:
    """Combine the columns into one array, replacing nulls with 0."""
    return F.expr(array_of(f"coalesce({name}, 0D)" for name in columns))


def compute_fold_statistics(
    df: DataFrame, vector: Column
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the row count, feature means and population standard deviations for each non-empty ``fold_no``.

    A constant feature gets its exact value as the mean and a standard deviation of exactly 0.
    """
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        array_to_vector(vector)
    )
    stats_by_fold = {}
    for fold_no, (count, *metrics) in df.groupBy("fold_no").agg(summary).collect():
        mean, variance, minimum, maximum = (metric.toArray() for metric in metrics)
        has_variance = (minimum < maximum) & (variance > 0)
        std = np.sqrt(np.where(has_variance, variance * (count - 1) / count, 0))
        stats_by_fold[fold_no] = count, np.where(has_variance, mean, minimum), std
    return dict(sorted(stats_by_fold.items()))


def fit_scaling(train_df: DataFrame, vector: Column) -> dict[int, Scaling]:
    """Fit means and population standard deviations per non-empty ``fold_no``. Constant features get a scale of 1."""
    return {
        fold_no: Scaling(means.tolist(), np.where(stds > 0, stds, 1).tolist())
        for fold_no, (_, means, stds) in compute_fold_statistics(
            train_df, vector
        ).items()
    }


def standardize(
    df: DataFrame, columns: Sequence[str], scalings: Mapping[int, Scaling]
) -> DataFrame:
    """Fill nulls with 0 and then standardize the columns. Rows in folds that were not fitted are dropped."""
    scalings_df = create_local_df(
        df.sparkSession,
        [(fold_no, *scaling) for fold_no, scaling in scalings.items()],
        "fold_no int, _means array<double>, _scales array<double>",
    )
    scaled_exprs = {
        x: f"(coalesce({x}, 0D) - get(_means, {i})) / get(_scales, {i})"
        for i, x in enumerate(columns)
    }
    return with_expr_columns(
        df.join(F.broadcast(scalings_df), "fold_no"), scaled_exprs
    ).select(df.columns)
