"""Format tool-use conversations as canonical JSON by joining three independently written logs.

- turns: ``conv_id``, ``turn``, ``role``, ``text``
- calls: ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments``, a JSON object. An argument of the form
  ``{"$result": call_id}`` references the result of another call, which therefore has to come first.
- results: ``conv_id``, ``call_id``, ``content``

Invalid records are never rejected. Each call's validation errors are listed in ``problems`` for downstream filtering.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.frames import with_join_hint, with_positions
from foldcast.llm.json_values import (
    NestingTooDeepError,
    canonical,
    conforms_to_schema,
    parse_json,
    find_references,
    find_references_in_text,
    require_supported_schema,
)
from foldcast.llm.texts import decoded, prepare_session, apply_text_kernel
from foldcast.session import materialize

ARGUMENT_CHECK_SCHEMA = "arguments string, needs array<string>, fault string"
TRANSCRIPT_SCHEMA = (
    "n_messages long, n_calls long, problems array<string>, transcript string"
)
ENTRY_ORDER = (
    "turn IS NULL AS undated, turn, level IS NULL AS stuck, level, call_id, role, text"
)
TEXT_LEVEL = -1
# Maximum calls plus dependencies per turn to sort in one task. Larger turns get the same order from a distributed sort.
TURN_EDGES = 100_000
# Nesting depth of a call's arguments within a transcript.
ARGUMENT_DEPTH = 5


def link_tool_calls(
    calls: DataFrame, results: DataFrame, schemas: Mapping[str, dict]
) -> DataFrame:
    """Join calls to results, returning one row per call or orphan result. `schemas` maps each tool to its JSON Schema.

    Adds ``answered``, ``problems`` and ``level`` to the logs' columns. ``level`` is the length of the call's longest
    dependency chain within its turn. Arguments that parse are canonicalized. The possible problems are:

    - ``malformed_arguments`` (null or not a JSON object), ``unknown_tool``, ``invalid_arguments`` (schema violation);
    - ``arguments_too_deep`` (over 64 levels): like malformed arguments, these are kept as an untruncated string and
      not validated, but their dependencies are still resolved;
    - ``missing_result`` and ``orphan_result``; a null call id never matches, while ``conv_id`` is joined null-safely;
    - ``conflicting_calls`` and ``conflicting_results``: an id has differing rows, of which the smallest is kept.
      Exact duplicates are dropped without being flagged;
    - ``unknown_dependency``, ``late_dependency`` (on a later turn) and ``dependency_cycle`` (in or downstream of a
      cycle; such calls have a null level and sort last in their turn).

    Empty logs produce no rows, and extra columns are ignored.
    """
    for schema in schemas.values():
        require_supported_schema(schema)
    unique_calls = _deduplicate_by_id(
        calls, "calls", turn="long", name="string", arguments="string"
    )
    validate = partial(_validate_arguments_batch, dict(schemas))
    unique_calls = materialize(
        apply_text_kernel(
            unique_calls, validate, ARGUMENT_CHECK_SCHEMA, "arguments", F.col("name")
        )
    )
    unique_results = _deduplicate_by_id(
        results, "results", content="string"
    ).withColumnRenamed("conflicting", "conflicting_results")
    linked = unique_calls.join(
        unique_results.hint("shuffle_hash"), "link", "full"
    ).join(_resolve_dependencies(unique_calls), "link", "left")
    problem_conditions = {
        "missing_result": F.isnull("conflicting_results"),
        "orphan_result": F.isnull("conflicting"),
        "conflicting_calls": F.col("conflicting"),
        **{
            name: F.col(name)
            for name in ("conflicting_results", "unknown_dependency", "late_dependency")
        },
        "dependency_cycle": F.col("waiting"),
    }
    problem_names = F.array(
        "fault",
        *(F.when(condition, name) for name, condition in problem_conditions.items()),
    )
    return linked.select(
        *("link.conv_id", "turn", "link.call_id", "name", "arguments", "content"),
        F.isnotnull("conflicting_results").alias("answered"),
        F.expr("IF(waiting, NULL, coalesce(level, 0)) AS level"),
        F.array_sort(F.array_compact(problem_names)).alias("problems"),
    )


def format_chats(
    turns: DataFrame, linked: DataFrame, part_entries: int = 1000
) -> DataFrame:
    """Serialize turns and the output of `link_tool_calls` as ``{"messages": [...]}`` in canonical JSON.

    A turn's text comes first, then its calls by level and id, each followed by its result. Null turns and orphan
    results sort last. Texts within a turn are ordered by role and text, and exact duplicates are dropped. Null roles
    and texts are written as null.

    Columns: ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` and ``transcript``. A conversation is one
    row (part 0) unless it has more than `part_entries` turns and calls, in which case it is split into parts of that
    size. A part is flagged ``dependency_in_other_part`` if a call with no unknown dependencies depends on a call
    outside the part. Texts, arguments and results are never truncated. Empty inputs produce no rows, and extra columns
    are ignored.
    """
    if part_entries < 1:
        raise ValueError("part_entries must be positive.")
    prepare_session(turns.sparkSession)
    texts = turns.selectExpr(
        "conv_id",
        "CAST(turn AS long)",
        f"{TEXT_LEVEL} AS level",
        "string(role)",
        "string(text)",
    )
    combined_df = texts.unionByName(materialize(linked), allowMissingColumns=True)
    entries = combined_df.selectExpr(
        "struct(conv_id) AS chat",
        f"struct({ENTRY_ORDER}, name, arguments, answered, content, problems) AS entry",
    )
    long_chats = with_join_hint(
        entries.groupBy("chat")
        .count()
        .filter(F.col("count") > part_entries)
        .select("chat")
    )
    short_chat_entries = entries.join(long_chats, "chat", "left_anti").withColumn(
        "position", F.lit(0)
    )
    long_chat_entries = with_positions(
        entries.join(long_chats, "chat", "left_semi").distinct(), "chat", ["entry"]
    )
    parts = (
        short_chat_entries.union(long_chat_entries)
        .groupBy("chat.conv_id", F.expr(f"position DIV {part_entries} AS part"))
        .agg(F.sort_array(F.collect_set("entry")).alias("entries"))
    )
    return parts.mapInArrow(
        _serialise_transcripts,
        f"{parts.drop('entries').schema.toDDL()}, {TRANSCRIPT_SCHEMA}",
    )


def _deduplicate_by_id(log_df: DataFrame, log_name: str, **columns: str) -> DataFrame:
    """Keep the smallest row per ``link`` join key and flag conflicts. Rows with a null id get a surrogate key."""
    row = F.struct(
        *(
            F.col(name).cast(data_type).alias(name)
            for name, data_type in columns.items()
        )
    )
    surrogate_key = F.when(
        F.isnull("call_id"), F.xxhash64(F.to_json(row), F.lit(log_name))
    )
    join_key = F.struct(
        "conv_id",
        F.col("call_id").cast("string").alias("call_id"),
        surrogate_key.alias("stray"),
    )
    min_max_df = log_df.groupBy(join_key.alias("link")).agg(
        F.min(row).alias("least"), F.max(row).alias("greatest")
    )
    return min_max_df.selectExpr("link", "least.*", "least != greatest AS conflicting")


def _validate_arguments_batch(
    schemas: dict[str, dict], arguments: pa.BinaryArray, names: pa.Array
) -> Iterable[tuple]:
    return zip(
        *(
            _validate_call_arguments(text, schemas.get(name))
            for text, name in zip(decoded(arguments), names.to_pylist())
        )
    )


def _validate_call_arguments(
    text: str, schema: dict | None
) -> tuple[str, list[str], str | None]:
    """Return the canonical arguments, referenced call ids and error, if any. Malformed input becomes a JSON string."""
    try:
        value = parse_json(text)
    except NestingTooDeepError:
        return (
            canonical(text),
            sorted(set(find_references_in_text(text))),
            "arguments_too_deep",
        )
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return canonical(text), [], "malformed_arguments"
    error = (
        "unknown_tool"
        if schema is None
        else None if conforms_to_schema(value, schema) else "invalid_arguments"
    )
    return canonical(value), sorted(set(find_references(value))), error


def _resolve_dependencies(calls: DataFrame) -> DataFrame:
    """Return each dependent call's ``level`` and flags for unknown, late and cyclic (``waiting``) dependencies."""
    parent_key = (
        F.col("link")
        .withField("call_id", F.col("need"))
        .withField("stray", F.lit(None).cast("long"))
    )
    dependencies = calls.withColumn("need", F.explode("needs")).select(
        "link", "turn", parent_key.alias("parent")
    )
    parents = calls.selectExpr("link AS parent", "turn AS parent_turn", "true AS known")
    grouped_by_call = dependencies.join(parents, "parent", "left").groupBy(
        F.struct("link.conv_id", "turn").alias("place"), "link"
    )
    dependent_calls = materialize(
        grouped_by_call.agg(
            F.expr("any(known IS NULL) AS unknown_dependency"),
            F.expr(
                "any(known AND coalesce(parent_turn > turn, turn IS NOT NULL)) AS late_dependency"
            ),
            F.expr(
                "collect_list(parent.call_id) FILTER (WHERE known AND parent_turn <=> turn) AS awaited"
            ),
        )
    )
    large_turns = with_join_hint(
        dependent_calls.groupBy("place")
        .agg(F.sum(1 + F.size("awaited")).alias("n"))
        .filter(f"n > {TURN_EDGES}")
    )
    large_turn_calls = dependent_calls.join(large_turns, "place", "left_semi")
    edges = large_turn_calls.withColumn("need", F.explode("awaited")).select(
        "link", parent_key.alias("parent")
    )
    resolved_df = _toposort_turns(
        dependent_calls.join(large_turns, "place", "left_anti")
    )
    if not large_turns.isEmpty():
        resolved_df = resolved_df.unionByName(
            large_turn_calls.join(_levels(materialize(edges)), "link", "left")
        )
    return resolved_df.drop("place", "awaited")


def _toposort_turns(dependent_calls: DataFrame) -> DataFrame:
    """Add ``level`` and ``waiting`` by topologically sorting each turn in one task: a single pass at any depth."""

    @F.arrow_udf("array<int>")
    def compute_levels(ids: pa.Array, awaited: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_dependency_levels, ids.to_pylist(), awaited.to_pylist()),
            pa.list_(pa.int32()),
        )

    turns = dependent_calls.groupBy("place").agg(
        F.collect_list(F.struct(*dependent_calls.columns)).alias("calls")
    )
    turns_with_levels = turns.withColumn(
        "level", compute_levels("calls.link.call_id", "calls.awaited")
    )
    calls = turns_with_levels.select(F.inline(F.arrays_zip("calls", "level")))
    return calls.selectExpr("calls.*", "level", "level IS NULL AS waiting")


def _compute_dependency_levels(
    ids: list[str | None], awaited: list[list[str]]
) -> list[int | None]:
    """Return the level of each dependent call in a turn, or None for calls in or downstream of a cycle."""
    graph = {
        i if call_id is None else call_id: parent_ids
        for i, (call_id, parent_ids) in enumerate(zip(ids, awaited))
    }
    sorter, levels = TopologicalSorter(graph), {}
    with suppress(CycleError):
        sorter.prepare()
    for level, ready in enumerate(iter(sorter.get_ready, ())):
        levels |= dict.fromkeys(ready, level)
        sorter.done(*ready)
    return list(map(levels.get, graph))


def _levels(edges: DataFrame) -> DataFrame:
    """Run Kahn's topological sort on turns that are too large for one task, using one join per level.

    Each iteration drops the edges to calls with no unresolved dependencies. A call's level is the number of iterations
    in which it still has an edge. Once an iteration drops nothing, the remaining edges are in or downstream of a cycle.
    """
    levels_df = edges.select("link", F.lit(1).alias("level"))
    num_edges = edges.count()
    level = 1
    while num_edges:
        level += 1
        edges = materialize(
            edges.join(edges.selectExpr("link AS parent"), "parent", "left_semi")
        )
        levels_df = levels_df.union(edges.select("link", F.lit(level)))
        prev_num_edges = num_edges
        num_edges = edges.count()
        if num_edges == prev_num_edges:
            break
    is_blocked = (F.col("level") == level) & F.lit(num_edges > 0)
    return (
        levels_df.groupBy("link")
        .agg(F.max("level").alias("level"))
        .withColumn("waiting", is_blocked)
    )


def _serialise_transcripts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch["entries"].to_pylist()
        messages = [
            [message for entry in entries for message in _entry_to_messages(entry)]
            for entries in parts
        ]
        problems = [sorted(set(_find_problems(entries))) for entries in parts]
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "n_messages": [len(part) for part in messages],
                "n_calls": [
                    sum("tool_calls" in message for message in part)
                    for part in messages
                ],
                "problems": pa.array(problems, pa.list_(pa.string())),
                "transcript": [
                    canonical({"messages": part}, -ARGUMENT_DEPTH) for part in messages
                ],
            }
        )


def _find_problems(entries: list[dict]) -> Iterator[str]:
    calls = [entry for entry in entries if entry["arguments"] is not None]
    call_ids = {call["call_id"] for call in calls}
    yield from (name for entry in entries for name in entry["problems"] or ())
    for call in calls:
        if (
            "unknown_dependency" not in call["problems"]
            and set(find_references(json.loads(call["arguments"]))) - call_ids
        ):
            yield "dependency_in_other_part"


def _entry_to_messages(entry: dict) -> Iterator[dict]:
    if entry["level"] == TEXT_LEVEL:
        yield {"role": entry["role"], "content": entry["text"]}
    if entry["arguments"] is not None:
        call = {
            "id": entry["call_id"],
            "name": entry["name"],
            "arguments": json.loads(entry["arguments"]),
        }
        yield {"role": "assistant", "tool_calls": [call]}
    if entry["answered"]:
        yield {
            "role": "tool",
            "tool_call_id": entry["call_id"],
            "content": entry["content"],
        }
