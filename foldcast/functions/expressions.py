"""General-purpose helpers for building Spark SQL expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any


def is_finite(value: str) -> str:
    """Test whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def finite_or_zero(value: str) -> str:
    """Replace null, NaN and infinite values with 0."""
    return f"IF({is_finite(value)}, {value}, 0D)"


def number(value: float | None) -> str:
    """Return a DOUBLE literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return an escaped STRING literal. Dollar signs are also escaped to prevent Spark variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def sql_literal(value: bool | int | float | str) -> str:
    return {bool: str, int: "{}L".format, float: number, str: text}[type(value)](value)


def typed_literal(value: Any, data_type: str) -> str:
    """Return a nested literal of the given Spark type. Catalyst constant-folds it once during query planning."""
    return f"from_json({text(json.dumps(value))}, {text(data_type)})"


def array_of(values: Iterable[str]) -> str:
    return f"array({', '.join(values)})"


def record(fields: Mapping[str, str]) -> str:
    return f"struct({', '.join(alias_columns(fields))})"


def alias_columns(columns: Mapping[str, str]) -> list[str]:
    return [f"{value} AS {name}" for name, value in columns.items()]


def switch_case(key: str, cases: Mapping[int, str]) -> str:
    """Select an expression by the row's integer key. `cases` must cover every key in the data."""
    if len(set(cases.values())) == 1:
        return next(iter(cases.values()))
    return f"CASE {key} {' '.join(f'WHEN {match} THEN {value}' for match, value in cases.items())} END"


def lexicographic_less_than(left: Sequence[str], right: Sequence[str]) -> str:
    """Build a lexicographic "less than" predicate, expanded per column to allow Parquet row group skipping."""
    first_is_less = f"{left[0]} < {right[0]}"
    if len(left) == 1:
        return f"({first_is_less})"
    return f"({first_is_less} OR {left[0]} = {right[0]} AND {lexicographic_less_than(left[1:], right[1:])})"


def equal_width_bin(value: str, low: str, high: str, bins: int) -> str:
    """Return the zero-based index of the value's equal-width bin in [low, high]. The last bin includes `high`."""
    return f"IF({high} > {low}, int(least(floor(({value} - {low}) / ({high} - {low}) * {bins}), {bins - 1})), 0)"
