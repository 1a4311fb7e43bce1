"""Strict parsing, canonical serialization and schema validation of JSON values."""

import json
import math
import operator
import re
from collections.abc import Iterator
from contextlib import suppress
from decimal import Decimal
from typing import Any

MAX_DEPTH = 64
JSON_TYPES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
# JSON Schema limit keywords, mapped to the type each applies to and the comparison its value or length must satisfy.
LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
ANNOTATIONS = {
    "$comment",
    "$id",
    "$schema",
    "default",
    "deprecated",
    "description",
    "examples",
    "format",
    "title",
}
COMBINATORS = {"allOf": all, "anyOf": any, "oneOf": lambda results: sum(results) == 1}
KEYWORDS = {
    "additionalProperties",
    "const",
    "enum",
    "items",
    "pattern",
    "properties",
    "required",
    "type",
}
REFERENCE = "$result"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Captures an object with one string member. Also consumes other strings so their contents are not mistaken for one.
_SINGLE_MEMBER_OBJECT = re.compile(
    rf"(\{{\s*+{_STRING}\s*+:\s*+{_STRING}\s*+\}})|{_STRING}?"
)


class NestingTooDeepError(ValueError):
    """Raised when JSON is nested deeper than `MAX_DEPTH`, beyond which common parsers reject it."""


def parse_json(text: str) -> Any:
    """Parse a JSON text strictly. Whole numbers become integers, so 1.0 and 1 are the same value.

    Raises `ValueError` for invalid syntax, duplicate keys, non-finite numbers and lone surrogates, and
    `NestingTooDeepError` for excessive nesting.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        canonical(value).encode()
    except RecursionError:
        raise NestingTooDeepError from None
    return value


def canonical(value: Any, depth: int = 0) -> str:
    """Serialize a value as canonical JSON (RFC 8785). Integers beyond 2^53 keep all their digits."""
    if depth > MAX_DEPTH:
        raise NestingTooDeepError
    match value:
        case dict():
            keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
            return (
                "{"
                + ",".join(
                    f"{canonical(key)}:{canonical(value[key], depth + 1)}"
                    for key in keys
                )
                + "}"
            )
        case list():
            return "[" + ",".join(canonical(item, depth + 1) for item in value) + "]"
        case str():
            return json.encoder.encode_basestring(value)
        case float():
            return (
                format(
                    Decimal(repr(value)).normalize(),
                    "f" if 1e-6 <= abs(value) < 1e21 else "e",
                )
                if value
                else "0"
            )
    return json.dumps(value)


def find_references(value: Any) -> Iterator[str]:
    """Yield the id of every {"$result": id} object, each of which refers to the result of another call."""
    if _is_reference(value):
        yield value[REFERENCE]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from find_references(child)


def find_references_in_text(text: str) -> Iterator[str]:
    """Yield the ids that `find_references` would, from a JSON text of any depth, without parsing the whole text."""
    for candidate in filter(None, _SINGLE_MEMBER_OBJECT.findall(text)):
        with suppress(ValueError):
            yield from find_references(parse_json(candidate))


def require_supported_schema(schema: dict | bool) -> None:
    """Raise `ValueError` for keywords that `conforms_to_schema` does not support and would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - KEYWORDS
        - LIMITS.keys()
        - COMBINATORS.keys()
        - ANNOTATIONS
    ):
        raise ValueError(
            f"These schema keywords are not supported: {', '.join(sorted(unsupported))}."
        )
    combinator_schemas = (
        subschema for keyword in COMBINATORS for subschema in schema.get(keyword, ())
    )
    child_schemas = (
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("properties", {}).values(),
    )
    for subschema in (*child_schemas, *combinator_schemas):
        require_supported_schema(subschema)


def conforms_to_schema(value: Any, schema: dict | bool) -> bool:
    """Return whether a parsed value satisfies a JSON Schema. A result reference satisfies any schema but ``false``."""
    if isinstance(schema, bool) or _is_reference(value):
        return schema is not False
    return all(
        _satisfies_keyword(value, keyword, constraint, schema)
        for keyword, constraint in schema.items()
    )


def _satisfies_keyword(value: Any, keyword: str, constraint: Any, schema: dict) -> bool:
    types = JSON_TYPES[type(value)]
    if keyword in LIMITS:
        target_type, compare = LIMITS[keyword]
        return target_type not in types or compare(
            value if target_type == "number" else len(value), constraint
        )
    if keyword in COMBINATORS:
        return COMBINATORS[keyword](
            conforms_to_schema(value, subschema) for subschema in constraint
        )
    match keyword, value:
        case "type", _:
            return not types.isdisjoint(
                [constraint] if isinstance(constraint, str) else constraint
            )
        case "const", _:
            return canonical(value) == canonical(constraint)
        case "enum", _:
            return canonical(value) in map(canonical, constraint)
        case "pattern", str():
            return re.search(constraint, value) is not None
        case "items", list():
            return all(conforms_to_schema(item, constraint) for item in value)
        case "required", dict():
            return value.keys() >= set(constraint)
        case "properties", dict():
            return all(
                conforms_to_schema(value[key], constraint[key])
                for key in value.keys() & constraint.keys()
            )
        case "additionalProperties", dict():
            return all(
                conforms_to_schema(value[key], constraint)
                for key in value.keys() - schema.get("properties", {}).keys()
            )
    return True


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE), str)
    )


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("A JSON object repeats a key.")
    return members


def _parse_number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} is not a finite number.")
    return (
        int(Decimal(repr(value))) if value.is_integer() and abs(value) < 1e21 else value
    )
