"""Feature ablation: measures each engineered feature group's contribution with leave-one-group-out ridge regressions.

A ridge fit and its validation error can both be derived from second moments. A single scan computes the moments of all
features and targets for every fold's training and validation splits, so any feature set only needs a submatrix.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from foldcast.functions import features
from foldcast.operators.feature_matrix import TRAINING_FILTER, FeatureFit, Matrix
from foldcast.operators.moments import Moments, compute_group_moments
from foldcast.schema import IS_LABELLED, TARGETS

RIDGE_PENALTY = 0.01
# For a constant target, errors below this fraction of its value are treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-12


class FeatureSetScore(NamedTuple):
    """Validation metrics for a feature set in one fold. `r2_change` is its `mean_r2` minus that of the full set."""

    feature_set: str
    fold_no: int
    train_rows: int
    val_rows: int
    r2_y1: float
    r2_y2: float
    mean_r2: float
    r2_change: float


def build_ablation_sets(fit: FeatureFit) -> dict[str, list[str]]:
    """Return the 'all' and 'raw' feature sets, plus one set omitting each engineered group (e.g. 'no_lags')."""
    spec = fit.spec
    groups = {
        "products": features.product_feature_names(spec.products),
        "lags": [
            name
            for x in spec.temporal
            for name in features.lag_features(x, spec.period)
            | features.seasonal_diff_features(x)
        ],
        "rolling": [name for x in spec.temporal for name in features.rolling(x)],
        "phase": features.cyclical_features("series_pos", spec.period),
        "magnitude": features.magnitude_features(spec.non_temporal),
    }
    ablated = {
        f"no_{group}": [name for name in fit.names if name not in names]
        for group, names in groups.items()
    }
    return {"all": fit.names, "raw": list(spec.columns), **ablated}


def score_feature_sets(
    matrix: Matrix,
    feature_sets: Mapping[str, Sequence[str]],
    penalty: float = RIDGE_PENALTY,
) -> Iterator[FeatureSetScore]:
    """Score every feature set in each fold that has labelled rows in both its training and validation splits.

    Each target's model minimises the training mean squared error plus `penalty` times the sum of its squared
    coefficients. The intercept is not penalised.
    """
    labelled_df = matrix.as_columns(["fold_no", "split_role", *TARGETS]).filter(
        IS_LABELLED
    )
    moments = compute_group_moments(
        labelled_df, [*matrix.names, *TARGETS], f"2 * fold_no + int({TRAINING_FILTER})"
    )
    for fold_no in matrix.folds:
        validation = moments.get(2 * fold_no)
        training = moments.get(2 * fold_no + 1)
        if training and validation:
            baseline_r2 = _validation_r2(
                training, validation, range(len(matrix.names)), penalty
            ).mean()
            for name, columns in feature_sets.items():
                r2_scores = _validation_r2(
                    training,
                    validation,
                    list(map(matrix.names.index, columns)),
                    penalty,
                )
                metrics = map(
                    float,
                    (*r2_scores, r2_scores.mean(), r2_scores.mean() - baseline_r2),
                )
                yield FeatureSetScore(
                    name, fold_no, training.rows, validation.rows, *metrics
                )


def _validation_r2(
    training: Moments, validation: Moments, feature_idx: Sequence[int], penalty: float
) -> np.ndarray:
    target_idx = np.arange(-len(TARGETS), 0)
    gram = training.covariance[np.ix_(feature_idx, feature_idx)] + penalty * np.eye(
        len(feature_idx)
    )
    # A residual is a linear combination of all columns: weight 1 on the target, negated coefficients on the features.
    weights = np.eye(len(training.means))[:, target_idx]
    weights[feature_idx] = -np.linalg.solve(
        gram, training.covariance[np.ix_(feature_idx, target_idx)]
    )
    bias = (validation.means - training.means) @ weights
    mse = (weights * (validation.covariance @ weights)).sum(axis=0) + bias**2
    variance = validation.covariance.diagonal()[target_idx]
    is_perfect_fit = mse <= (_VARIANCE_TOLERANCE * validation.means[target_idx]) ** 2
    return np.where(
        variance > 0, 1 - mse / np.where(variance > 0, variance, 1), is_perfect_fit
    )
