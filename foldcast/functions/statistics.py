"""Aggregate expressions for correlation and forecast accuracy."""

# Joint loss weights for each target's MSE and for the MSE of the mean of both targets.
TARGET_LOSS_WEIGHT = 0.4
SHARED_LOSS_WEIGHT = 0.2


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation over non-null pairs; null with fewer than two pairs or a constant input."""
    paired_x = f"IF({y} IS NULL, NULL, {x})"
    paired_y = f"IF({x} IS NULL, NULL, {y})"
    has_variance = (
        f"min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y})"
    )
    stddev_product = f"stddev_pop({paired_x}) * stddev_pop({paired_y})"
    return (
        f"IF({has_variance}, try_divide(covar_pop({x}, {y}), {stddev_product}), NULL)"
    )


def total_squares(truth: str) -> str:
    """Return the total sum of squares; exactly 0 for a constant column, regardless of floating-point error."""
    return f"IF(min({truth}) = max({truth}), 0D, var_pop({truth}) * count({truth}))"


def squared_error(truth: str, prediction: str) -> str:
    error = f"({truth} - ({prediction}))"
    return f"{error} * {error}"


def r2_from_squares(ss_residual: str, ss_total: str) -> str:
    """Return R2 as 1 - ss_residual / ss_total. A constant target scores 1 if predicted exactly and 0 otherwise."""
    return f"IF({ss_total} = 0, double({ss_residual} = 0), 1 - try_divide({ss_residual}, {ss_total}))"


def r2(truth: str, prediction: str) -> str:
    """Return the coefficient of determination; negative if worse than predicting the mean, null for empty input."""
    return r2_from_squares(
        f"sum({squared_error(truth, prediction)})", total_squares(truth)
    )


def rmse(truth: str, prediction: str) -> str:
    return f"sqrt(avg({squared_error(truth, prediction)}))"


def joint_loss() -> str:
    """Return the weighted sum of each target's MSE and the MSE of the mean of both targets."""
    target_loss = (
        f"avg({squared_error('y1', 'pred_y1')}) + avg({squared_error('y2', 'pred_y2')})"
    )
    shared_loss = f"avg({squared_error('(y1 + y2) / 2', '(pred_y1 + pred_y2) / 2')})"
    return f"{TARGET_LOSS_WEIGHT}D * ({target_loss}) + {SHARED_LOSS_WEIGHT}D * {shared_loss}"


def digamma(value: str) -> str:
    """Approximate digamma to nine digits for values >= 1, using six recurrence steps and the asymptotic series."""
    shifted = f"({value} + 6D)"
    series = f"ln({shifted}) - 1 / (2 * {shifted}) - pow({shifted}, -2) / 12 + pow({shifted}, -4) / 120 - pow({shifted}, -6) / 252"
    return (
        f"({' - '.join([series, *(f'1 / ({value} + {step}D)' for step in range(6))])})"
    )
