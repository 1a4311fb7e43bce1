"""SQL expressions that blend an array of predictions into a single value."""

from collections.abc import Sequence

from foldcast.functions.expressions import number

MIN_MIDDLE_FRACTION = 0.3
MAX_MIDDLE_FRACTION = 0.9


def mean(values: str) -> str:
    return (
        f"(aggregate({values}, 0D, (total, value) -> total + value) / size({values}))"
    )


def median(values: str) -> str:
    sorted_values = f"sort_array({values})"
    return f"(({sorted_values}[(size({values}) - 1) div 2] + {sorted_values}[size({values}) div 2]) / 2)"


def middle_average(values: str, fraction: float) -> str:
    """Return the trimmed mean over the middle `fraction` of the sorted values, keeping at least one value.

    If an odd number of values is trimmed, the extra one is dropped from the top. Two values therefore yield the
    lower one, and three yield their median, or the mean of the lowest two when `fraction` is at least 2/3.
    """
    if not MIN_MIDDLE_FRACTION <= fraction <= MAX_MIDDLE_FRACTION:
        raise ValueError(
            f"The fraction must lie from {MIN_MIDDLE_FRACTION} to {MAX_MIDDLE_FRACTION}, not {fraction}."
        )
    keep_count = f"greatest(1, int(size({values}) * {number(fraction)}))"
    middle_values = f"slice(sort_array({values}), int((size({values}) - {keep_count}) div 2) + 1, {keep_count})"
    return f"(aggregate({middle_values}, 0D, (total, value) -> total + value) / {keep_count})"


def weighted_mean(values: str, weights: Sequence[float]) -> str:
    """Return the weighted mean. Weights are matched to array elements by position and normalized to sum to 1."""
    total = sum(weights)
    if min(weights) < 0 or total <= 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive."
        )
    return f"({' + '.join(f'{number(weight / total)} * {values}[{index}]' for index, weight in enumerate(weights))})"
