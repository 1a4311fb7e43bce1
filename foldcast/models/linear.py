"""Linear models fitted from sufficient statistics computed in a single scan."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.expressions import array_of, number, text, finite_or_zero
from foldcast.operators.frames import group_and_aggregate, project, stack_variants
from foldcast.operators.moments import compute_group_moments
from foldcast.schema import IS_LABELLED, TARGETS

# The single feature used by each target's baseline regression.
BASELINE_FEATURES = {"y1": "c", "y2": "a"}
MAX_ITERATIONS = 50_000


def predict_linear_baseline(
    train_df: DataFrame,
    val_df: DataFrame,
    features: Mapping[str, str] = BASELINE_FEATURES,
) -> DataFrame:
    """Fit a univariate least-squares regression per fold and target, and predict the fold's validation rows."""
    agg_exprs, prediction_exprs = {}, {}
    for y, feature in features.items():
        x = finite_or_zero(feature)
        slope = f"IF(min({x}) = max({x}), 0D, try_divide(covar_pop({x}, {y}), var_pop({x})))"
        agg_exprs |= {
            f"{y}_slope": slope,
            f"{y}_centre": f"avg({x})",
            f"{y}_level": f"avg({y})",
        }
        prediction_exprs[f"pred_{y}"] = f"{y}_level + {y}_slope * ({x} - {y}_centre)"
    fold_params_df = F.broadcast(
        group_and_aggregate(train_df.filter(IS_LABELLED), ["fold_no"], agg_exprs)
    )
    return project(
        val_df.join(fold_params_df, "fold_no", "left"),
        ["obs_id", "fold_no", *TARGETS],
        prediction_exprs,
    )


class ElasticNetFit(NamedTuple):
    """One target's coefficients on the standardised terms, and the objective value at the solution."""

    intercept: float
    coefficients: Mapping[str, float]
    objective: float
    rows: int


def fit_elastic_net(
    df: DataFrame, terms: Mapping[str, str], l1: float = 0.01, l2: float = 0.01
) -> dict[str, ElasticNetFit]:
    """Fit an elastic net per target, minimising MSE/2 + l1 * sum(|b|) + l2/2 * sum(b*b) over the labelled rows.

    Terms are SQL expressions. They are zero-filled and standardised, and constant terms get a coefficient of 0.
    Both targets and the standardisation share one covariance matrix, so the data is scanned once.
    Returns an empty dict if there are no labelled rows.
    """
    design_df = project(
        df.filter(IS_LABELLED),
        TARGETS,
        {name: finite_or_zero(expr) for name, expr in terms.items()},
    )
    moments = compute_group_moments(design_df, [*terms, *TARGETS])
    if not moments:
        return {}
    num_terms, (num_rows, means, covariance) = len(terms), moments[0]
    scales = np.sqrt(np.where(covariance.diagonal() > 0, covariance.diagonal(), 1))[
        :num_terms
    ]
    gram = covariance[:num_terms, :num_terms] / np.outer(scales, scales)
    fits = {}
    for index, target in enumerate(TARGETS, num_terms):
        cov_xy = covariance[:num_terms, index] / scales
        b = _run_coordinate_descent(gram, cov_xy, l1, l2)
        objective = (
            covariance[index, index] - 2 * cov_xy @ b + b @ gram @ b + l2 * b @ b
        ) / 2 + l1 * np.abs(b).sum()
        fits[target] = ElasticNetFit(
            float(means[index]),
            dict(zip(terms, b.tolist())),
            float(objective),
            num_rows,
        )
    return fits


def _run_coordinate_descent(
    gram: np.ndarray, cov_xy: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Run cyclic coordinate descent on standardised terms (Friedman, Hastie and Tibshirani, 2010)."""
    b = np.zeros(len(cov_xy))
    for _ in range(MAX_ITERATIONS):
        prev_b = b.copy()
        for term in range(len(b)):
            partial_residual_cov = (
                cov_xy[term] - gram[term] @ b + gram[term, term] * b[term]
            )
            b[term] = (
                max(partial_residual_cov - l1, 0) + min(partial_residual_cov + l1, 0)
            ) / (1 + l2)
        if np.abs(b - prev_b).max() <= 1e-11 * max(1, np.abs(b).max()):
            return b
    raise ArithmeticError(
        f"The elastic net did not settle in {MAX_ITERATIONS} sweeps; a larger l2 would help."
    )


class RidgeBlend(NamedTuple):
    intercept: float
    coefficients: Sequence[float]

    def expression(self, preds_col: str) -> str:
        terms = (
            f"{number(weight)} * {preds_col}[{index}]"
            for index, weight in enumerate(self.coefficients)
        )
        return " + ".join([number(self.intercept), *terms])


def fit_ridge_blend(
    panel: DataFrame, model_count: int, penalty: float = 1.0
) -> dict[str, RidgeBlend]:
    """Fit a ridge regression per target on a labelled panel's predictions, minimising SSE + `penalty` * sum(b*b)."""
    columns = [*(f"preds[{index}]" for index in range(model_count)), "truth"]
    pairs = combinations_with_replacement(columns, 2)
    moments_df = group_and_aggregate(
        stack_variants(
            panel,
            [],
            ({"target": text(y), "preds": f"preds_{y}", "truth": y} for y in TARGETS),
        ),
        ["target"],
        {
            "means": array_of(f"avg({x})" for x in columns),
            "products": array_of(f"covar_pop({a}, {b}) * count(*)" for a, b in pairs),
            "constant": "IF(min(truth) = max(truth), min(truth), NULL)",
        },
    )
    fits = {}
    for target, means, products, constant in sorted(moments_df.collect()):
        scatter = np.zeros((len(columns), len(columns)))
        upper_indices = np.triu_indices(len(columns))
        scatter[upper_indices] = scatter.T[upper_indices] = products
        b = np.linalg.solve(
            scatter[:-1, :-1] + penalty * np.eye(model_count), scatter[:-1, -1]
        )
        blend = RidgeBlend(float(means[-1] - b @ means[:-1]), b.tolist())
        fits[target] = (
            blend if constant is None else RidgeBlend(constant, [0.0] * model_count)
        )
    return fits
