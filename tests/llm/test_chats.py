"""All chat turns, tool calls and results in this file are synthetic test data."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm import chats
from foldcast.llm.json_values import (
    canonical,
    conforms_to_schema,
    parse_json,
    require_supported_schema,
)
from foldcast.session import create_local_df, materialize
from tests.llm.corpus import sort_rows, with_clashes

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CALLS_SCHEMA = "conv_id long, turn long, call_id string, name string, arguments string"
RESULTS_SCHEMA = "conv_id long, call_id string, content string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}
SIMPLE_ARGUMENTS = '{"x": 1}'
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=8,
)


def make_reference_arguments(*call_ids: str) -> str:
    return json.dumps(
        {name: {"$result": call_id} for name, call_id in zip("xy", call_ids)}
    )


def make_nested_arguments(call_id: str, depth: int) -> str:
    """Build valid arguments with a deeply nested result reference and a string literal that only resembles one."""
    reference = json.dumps({"$result": call_id})
    escaped_reference = json.dumps(json.dumps({"$result": "nowhere"}))
    return f'{{"x": 1, "y": {"[" * depth}{reference}{"]" * depth}, "z": {escaped_reference}}}'


# (tool call, expected dependency level, expected problems)
CASES = [
    ((1, 1, "c", "add", '{ "y": "é", "x": 1.0 }'), 0, []),
    ((1, 1, "b", "add", make_reference_arguments("c")), 1, []),
    ((1, 1, "a", "add", make_reference_arguments("b", "c")), 2, []),
    ((1, 3, "d", "add", make_reference_arguments("a")), 0, []),
    ((2, 1, "a", "add", '{"x": "one"}'), 0, ["invalid_arguments"]),
    ((2, 1, "b", None, SIMPLE_ARGUMENTS), 0, ["unknown_tool"]),
    ((2, 1, "c", "add", '{"x": '), 0, ["malformed_arguments"]),
    ((2, 1, "d", "add", None), 0, ["malformed_arguments"]),
    (
        (2, 1, "e", "add", make_reference_arguments("nowhere", "f")),
        0,
        ["late_dependency", "unknown_dependency"],
    ),
    (
        (2, 2, "f", "add", SIMPLE_ARGUMENTS),
        0,
        ["conflicting_calls", "conflicting_results"],
    ),
    ((2, 2, None, "add", SIMPLE_ARGUMENTS), 0, ["missing_result"]),
    ((2, 3, None, "add", SIMPLE_ARGUMENTS), 0, ["missing_result"]),
    ((3, 1, "a", "add", make_reference_arguments("b")), None, ["dependency_cycle"]),
    ((3, 1, "b", "add", make_reference_arguments("a")), None, ["dependency_cycle"]),
    ((3, 1, "c", "add", make_reference_arguments("a")), None, ["dependency_cycle"]),
    ((3, 1, "z", "add", SIMPLE_ARGUMENTS), 0, []),
    ((None, None, "a", "add", SIMPLE_ARGUMENTS), 0, []),
    ((None, None, "b", "add", make_nested_arguments("a", 60)), 1, []),
    (
        (None, None, "c", "add", make_nested_arguments("b", 70)),
        2,
        ["arguments_too_deep"],
    ),
    (
        (None, None, "d", "add", make_nested_arguments("c", 100_000)),
        3,
        ["arguments_too_deep"],
    ),
]


@pytest.fixture(scope="module")
def linked(spark):
    calls = [call for call, _, _ in CASES]
    results = [
        (conv_id, call_id, f"result {call_id}") for conv_id, _, call_id, _, _ in calls
    ]
    log_dfs = (
        create_local_df(
            spark,
            [*calls, calls[0], (2, 5, "f", "add", SIMPLE_ARGUMENTS)],
            CALLS_SCHEMA,
        ),
        create_local_df(
            spark,
            [*results, results[0], (2, "f", "second"), (2, "stray", None)],
            RESULTS_SCHEMA,
        ),
    )
    return materialize(chats.link_tool_calls(*map(with_clashes, log_dfs), TOOLS))


def test_calls_are_linked_ordered_and_validated(linked):
    expected = [(call[0], call[2], level, problems) for call, level, problems in CASES]
    expected += [(2, "stray", 0, ["orphan_result"]), (2, None, 0, ["orphan_result"])]
    assert sort_rows(
        linked.select("conv_id", "call_id", "level", "problems").collect()
    ) == sort_rows(expected)


def test_transcripts_are_canonical_and_long_chats_are_split_into_parts(spark, linked):
    short_chat = [
        (1, 0, "user", 'Add "it"\n\x1f'),
        (1, 1, "assistant", ""),
        (1, 1, "assistant", ""),
        (1, None, None, None),
    ]
    long_chat = [
        (4, turn, "user", f"line {turn}" * (1 + 50_000 * (turn == 7)))
        for turn in range(50)
    ]
    turns_df = with_clashes(
        create_local_df(spark, [*short_chat, *long_chat, *long_chat[:3]], TURNS_SCHEMA)
    )
    parts = {
        row[:2]: row
        for row in chats.format_chats(turns_df, linked, part_entries=20).collect()
    }
    assert set(parts) == {(None, 0), (1, 0), (2, 0), (3, 0), (4, 0), (4, 1), (4, 2)}
    assert parts[1, 0].transcript.startswith(
        r'{"messages":[{"content":"Add \"it\"\n\u001f","role":"user"},{"content":"","role":"assistant"},'
        '{"role":"assistant","tool_calls":[{"arguments":{"x":1,"y":"é"},"id":"c","name":"add"}]},'
        '{"content":"result c","role":"tool","tool_call_id":"c"},'
    )
    assert parts[1, 0].transcript.endswith('{"content":null,"role":null}]}') and parts[
        1, 0
    ][2:5] == (11, 4, [])
    messages = {
        key: json.loads(row.transcript)["messages"] for key, row in parts.items()
    }
    result_ids = {
        key: "".join(message.get("tool_call_id") or "" for message in part)
        for key, part in messages.items()
    }
    assert (result_ids[1, 0], result_ids[2, 0], result_ids[3, 0]) == (
        "cbad",
        "abcdefstray",
        "zabc",
    )
    assert [
        message["content"] for part in range(3) for message in messages[4, part]
    ] == [row[3] for row in long_chat]


def reference_transcript(
    calls: dict[str, tuple[int, list[str]]], result_ids: set[str]
) -> tuple[str, list[str]]:
    """Return a conversation's expected transcript and problems, given each call's (turn, dependencies) and the result IDs."""

    def get_level(call_id: str, path: tuple = ()) -> float:
        turn, deps = calls[call_id]
        same_turn_deps = [dep for dep in deps if dep in calls and calls[dep][0] == turn]
        return (
            float("inf")
            if call_id in path
            else max(
                (1 + get_level(dep, (*path, call_id)) for dep in same_turn_deps),
                default=0,
            )
        )

    messages = []
    for call_id in sorted(
        calls, key=lambda cid: (calls[cid][0], get_level(cid), cid)
    ) + sorted(result_ids - calls.keys()):
        if call_id in calls:
            call = {
                "id": call_id,
                "name": "add",
                "arguments": json.loads(make_reference_arguments(*calls[call_id][1])),
            }
            messages.append({"role": "assistant", "tool_calls": [call]})
        if call_id in result_ids:
            messages.append(
                {"role": "tool", "tool_call_id": call_id, "content": "done"}
            )
    edges = [(turn, dep) for turn, deps in calls.values() for dep in deps]
    problems = {
        "dependency_cycle": float("inf") in map(get_level, calls),
        "invalid_arguments": not all(deps for _, deps in calls.values()),
        "late_dependency": any(
            dep in calls and calls[dep][0] > turn for turn, dep in edges
        ),
        "missing_result": calls.keys() - result_ids,
        "orphan_result": result_ids - calls.keys(),
        "unknown_dependency": any(dep not in calls for _, dep in edges),
    }
    transcript = json.dumps(
        {"messages": messages}, sort_keys=True, separators=(",", ":")
    )
    return transcript, [name for name, present in problems.items() if present]


def test_random_logs_match_reference_with_in_task_and_join_based_topological_sort(
    spark, monkeypatch
):
    monkeypatch.setattr(chats, "TURN_EDGES", 7)
    rng, ids = random.Random(4), "abcdefgh"
    logs = [
        (
            {
                call_id: (rng.randrange(2), rng.sample(ids, rng.randrange(3)))
                for call_id in ids[:-1]
            },
            set(rng.sample(ids, 7)),
        )
        for _ in range(150)
    ]
    calls = [
        (conv_id, turn, call_id, "add", make_reference_arguments(*deps))
        for conv_id, log in enumerate(logs)
        for call_id, (turn, deps) in log[0].items()
    ]
    results = [
        (conv_id, call_id, "done")
        for conv_id, (_, result_ids) in enumerate(logs)
        for call_id in result_ids
    ]
    linked_df = chats.link_tool_calls(
        create_local_df(spark, calls, CALLS_SCHEMA),
        create_local_df(spark, results, RESULTS_SCHEMA),
        TOOLS,
    )
    actual = sorted(
        chats.format_chats(
            create_local_df(spark, [], TURNS_SCHEMA), linked_df
        ).collect()
    )
    assert [(row.transcript, row.problems) for row in actual] == [
        reference_transcript(*log) for log in logs
    ]


def test_long_chain_avoids_per_level_joins_and_flags_cross_part_dependencies(
    spark, monkeypatch
):
    monkeypatch.delattr(chats, "_levels")
    calls = [
        (
            1,
            1,
            str(i),
            "add",
            make_reference_arguments(str(i - 1)) if i else SIMPLE_ARGUMENTS,
        )
        for i in range(2_500)
    ]
    results_df = create_local_df(
        spark, [(1, call[2], "done") for call in calls], RESULTS_SCHEMA
    )
    linked_df = materialize(
        chats.link_tool_calls(
            create_local_df(spark, calls, CALLS_SCHEMA), results_df, TOOLS
        )
    )
    assert linked_df.filter("level = int(call_id)").count() == len(calls)
    parts = sorted(
        chats.format_chats(
            create_local_df(spark, [], TURNS_SCHEMA), linked_df
        ).collect()
    )
    assert [row.problems for row in parts] == [
        [],
        ["dependency_in_other_part"],
        ["dependency_in_other_part"],
    ]


def test_empty_logs(spark):
    turns_df, calls_df, results_df = (
        create_local_df(spark, [], schema)
        for schema in (TURNS_SCHEMA, CALLS_SCHEMA, RESULTS_SCHEMA)
    )
    assert (
        chats.format_chats(
            turns_df, chats.link_tool_calls(calls_df, results_df, TOOLS)
        ).collect()
        == []
    )


@settings(deadline=None)
@given(JSON_VALUES)
def test_canonical_json_is_independent_of_input_formatting(value):
    assert (
        canonical(parse_json(json.dumps(value, indent=2)))
        == canonical(parse_json(canonical(value)))
        == canonical(value)
    )


def test_canonical_numbers_and_key_order():
    text = '{"\ufb33": [1E30, 4.50, 2e-3, 1e-7, -0.0, 1e20, 12345678901234567891], "😀": true}'
    expected = '{"😀":true,"\ufb33":[1e+30,4.5,0.002,1e-7,0,100000000000000000000,12345678901234567891]}'
    assert canonical(parse_json(text)) == expected


@pytest.mark.parametrize(
    "text",
    ["", "{", '{"a": 1, "a": 2}', "NaN", "1e999", '"\\ud800"', "[" * 70 + "]" * 70],
)
def test_rejects_malformed_or_unsafe_json(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"type": "integer"}, 2, True),
        ({"type": ["string", "null"], "maxLength": 2}, None, "abc"),
        ({"enum": [1, "a"]}, 1, True),
        ({"exclusiveMinimum": 0, "maximum": 1}, 1, 0),
        ({"items": {"pattern": "^a"}, "minItems": 1}, ["ab"], ["ab", "ba"]),
        (
            {"properties": {"a": {"const": 1}}, "additionalProperties": False},
            {"a": 1},
            {"b": {"$result": "c"}},
        ),
        ({"oneOf": [{"type": "integer"}, {"type": "number"}]}, 1.5, 1),
    ],
)
def test_schema_keywords(schema, good, bad):
    require_supported_schema(schema)
    assert conforms_to_schema(good, schema) and not conforms_to_schema(bad, schema)


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="multipleOf"):
        require_supported_schema({"properties": {"a": {"multipleOf": 2}}})
