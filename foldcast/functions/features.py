"""SQL expressions for the engineered features.

Rolling features read the ``_x_mean``, ``_x_std``, ``_x_range`` and ``_x_past`` columns that
`foldcast.operators.trailing.with_trailing_statistics` adds for a column x.
"""

from collections.abc import Sequence

# Added to the standard deviation in denominators for numerical stability.
EPSILON = "1e-8D"


def zscore(column: str) -> str:
    """Return the rolling z-score, or 0 if the value is null or the window has zero variance."""
    return f"coalesce(IF(_{column}_std > 0, ({column} - _{column}_mean) / (_{column}_std + {EPSILON}), NULL), 0D)"


def rolling(column: str) -> dict[str, str]:
    return {
        f"{column}_roll_mean": f"_{column}_mean",
        f"{column}_roll_std": f"coalesce(_{column}_std, 1D)",
        f"{column}_roll_range": f"coalesce(_{column}_range, 0D)",
        f"{column}_roll_zscore": zscore(column),
    }


def lag_features(column: str, period: int) -> dict[str, str]:
    """Return the value lagged by one period, falling back to the rolling mean when it is missing."""
    return {f"{column}_lag{period}": f"coalesce(_{column}_past, _{column}_mean)"}


def seasonal_diff_features(column: str) -> dict[str, str]:
    return {f"{column}_seasonal_diff": f"coalesce({column} - _{column}_past, 0D)"}


def temporal(columns: Sequence[str], period: int) -> dict[str, str]:
    """Return all six window features for each column."""
    features = {}
    for column in columns:
        features |= (
            lag_features(column, period)
            | rolling(column)
            | seasonal_diff_features(column)
        )
    return features


def cyclical_features(position: str, period: int) -> dict[str, str]:
    """Return sine and cosine encodings of the position for the full period and the half period.

    The position is reduced modulo the period first, so precision does not degrade on long series.
    """
    angle = f"2 * pi() * pmod({position}, {period}) / {period}"
    return {
        f"{trig_func}{period // harmonic}": f"{trig_func}({harmonic} * {angle})"
        for harmonic in (1, 2)
        for trig_func in ("sin", "cos")
    }


def magnitude_features(columns: Sequence[str]) -> dict[str, str]:
    features = {}
    for column in columns:
        features |= {
            f"{column}_squared": f"{column} * {column}",
            f"{column}_abs": f"abs({column})",
        }
    return features


def product_feature_names(count: int) -> list[str]:
    """Name the product features by rank, so the schema does not depend on which pairs were selected."""
    return [f"product_{rank:02d}" for rank in range(1, count + 1)]
