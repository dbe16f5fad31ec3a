"""Tests for tool call linking and validation. All chat turns, tools and results are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import parse_json, sort_array

from flatgauge.frames import create_local_dataframe
from flatgauge.llm.json_schema import find_violations
from flatgauge.llm.tool_calls import CALLS_TYPE, link_tool_calls, build_transcripts
from flatgauge.session import scoped_settings
from flatgauge.sources.scratch import stage
from tests.llm.corpora import with_conflicting_columns

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
    }
}


def make_tool_call(call_id, *dependencies, name="add", arguments='{"a": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies),
    }


def make_assistant_message(turn, *calls):
    return turn, "assistant", f"asks {turn}", list(calls), None


def make_tool_result(turn, call_id):
    return turn, "tool", f"answers {call_id} at {turn}", None, call_id


def make_random_dependency_conversation(n_calls):
    """Build one assistant message with a random DAG of tool calls, plus their results at random turns."""
    rng = random.Random(1)
    calls = [
        make_tool_call(f"c{i}", *(f"c{dep}" for dep in rng.sample(range(i), min(i, 2))))
        for i in range(n_calls)
    ]
    return [
        make_assistant_message(5, *rng.sample(calls, n_calls)),
        *(make_tool_result(rng.randrange(10), f"c{i}") for i in range(n_calls)),
    ]


CONVERSATIONS = {
    1: [
        make_tool_result(0, "b"),
        make_assistant_message(1, make_tool_call("b", "a"), make_tool_call("a")),
        (2, "user", "waits", None, None),
        make_tool_result(3, "a"),
    ],
    2: [
        make_assistant_message(
            0, make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c")
        ),
        *(make_tool_result(1, call_id) for call_id in "abc"),
    ],
    3: [
        make_assistant_message(0, make_tool_call("a", "z", "b")),
        make_tool_result(1, "a"),
        make_tool_result(2, "a"),
        make_assistant_message(3, make_tool_call("a"), make_tool_call("b")),
        make_tool_result(4, "x"),
    ],
    4: [
        make_assistant_message(
            0, make_tool_call(None, name=None, arguments=None), None
        ),
        make_assistant_message(1, make_tool_call(None, arguments='{"a": 1')),
        make_assistant_message(2, make_tool_call(None, arguments='{"a": "1"}')),
        make_tool_result(3, None),
    ],
    5: [
        make_assistant_message(
            0,
            make_tool_call(
                "a",
                arguments=' {"z": [1.50, null, {"y": null, "x": "\\u00e9\\n"}],\n "a": 2} ',
            ),
        )
    ],
    6: make_random_dependency_conversation(40),
    7: [
        (turn, "user", "long " * (200_000 if turn == 9 else 1), None, None)
        for turn in range(300)
    ],
    None: [(None, None, None, None, None)] * 2
    + [(0, "user", "tie", [], None), (0, "user", "tied", None, None)],
}


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (conv_id, *message)
        for conv_id, messages in CONVERSATIONS.items()
        for message in messages
    ]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        linked_df = link_tool_calls(
            with_conflicting_columns(
                create_local_dataframe(spark, rows, MESSAGES_SCHEMA)
            ),
            TOOL_SCHEMAS,
        )
    assert not re.search(
        "Python|Pandas|Arrow", linked_df._jdf.queryExecution().executedPlan().toString()
    )
    return stage(linked_df)


@pytest.fixture(scope="module")
def chats(linked):
    rows = linked.orderBy("position").collect()
    return {
        conv_id: [row for row in rows if row.conv_id == conv_id]
        for conv_id in CONVERSATIONS
    }


def get_message_contents(chat):
    return [json.loads(row.message)["content"] for row in chat]


def test_orders_results_after_calls_and_calls_after_dependencies(chats):
    assert get_message_contents(chats[1]) == [
        "asks 1",
        "answers a at 3",
        "answers b at 0",
        "waits",
    ]
    assert [(row.call_turn, row.problems) for row in chats[1]] == [
        (None, []),
        (1, []),
        (1, []),
        (None, []),
    ]
    message, *results = (json.loads(row.message) for row in chats[6])
    call_ids = [call["id"] for call in message["tool_calls"]]
    assert [result["tool_call_id"] for result in results] == call_ids and len(
        call_ids
    ) == 40
    assert all(
        set(call.get("depends_on", ())) <= set(call_ids[:i])
        for i, call in enumerate(message["tool_calls"])
    )


def test_reports_each_validation_error_type(chats):
    assert get_message_contents(chats[2])[1] == "answers c at 1" and chats[2][
        0
    ].problems == ["dependency_cycle"]
    assert [row.problems for row in chats[3]] == [
        ["later_dependency", "unknown_dependency"],
        [],
        ["duplicate_result"],
        ["duplicate_call_id", "unanswered"],
        ["orphan_result"],
    ]
    assert [row.problems for row in chats[4]] == [
        ["malformed_arguments", "missing_call_id", "unknown_tool"],
        ["malformed_arguments", "missing_call_id"],
        ["invalid_arguments:add:$.a:type", "missing_call_id"],
        ["orphan_result"],
    ]
    assert json.loads(chats[4][1].message)["tool_calls"] == [
        {"arguments": '{"a": 1', "name": "add"}
    ]


def test_messages_are_canonical_json_with_contiguous_positions(chats):
    assert (
        '"arguments":{"a":2,"z":[1.5,null,{"x":"é\\n","y":null}]}'
        in chats[5][0].message
    )
    for chat in chats.values():
        assert [row.position for row in chat] == list(range(len(chat)))
        for row in chat:
            parsed = json.loads(row.message)
            assert row.message == json.dumps(
                parsed, ensure_ascii=False, sort_keys=True, separators=(",", ":")
            )
    assert len(chats[None]) == 3 and chats[None][0].message == '{"content":""}'
    assert [row.turn for row in chats[7]] == list(range(300))


def test_splits_long_transcripts_into_parts(linked, chats):
    parts = (
        build_transcripts(linked.where("conv_id IN (3, 7)"), 128)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [part[:3] for part in parts] == [
        (3, 0, False),
        (7, 0, True),
        (7, 1, True),
        (7, 2, True),
    ]
    contents = [
        message["content"]
        for part in parts
        for message in json.loads(part.transcript)["messages"]
    ]
    assert contents == get_message_contents(chats[3] + chats[7])


def test_message_text_and_ordering_are_each_shuffled_once(spark):
    messages_df = stage(
        create_local_dataframe(
            spark, [(1, *message) for message in CONVERSATIONS[1]], MESSAGES_SCHEMA
        )
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            link_tool_calls(messages_df, TOOL_SCHEMAS)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Exchange hashpartitioning") == 2


def test_handles_empty_input_without_tool_columns(spark):
    assert link_tool_calls(
        create_local_dataframe(
            spark, [], "conv_id long, turn long, role string, text string"
        ),
        {},
    ).isEmpty()


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 5},
            "s": {"minLength": 2, "maxLength": 3, "pattern": "^a"},
            "e": {"enum": ["x", 1, {"b": 1, "a": 2}]},
            "list": {
                "maxItems": 2,
                "items": {"anyOf": [{"const": True}, {"type": "string"}]},
            },
        },
    }
    expected = {
        '{"n": 2.0, "s": "aé", "e": {"a": 2, "b": 1}, "list": [true, "x"]}': [],
        '{"n": null, "s": 1, "e": 1.0, "list": "[1, 2, 3]"}': [],
        "[]": ["$:type"],
        '{"other": null}': ["$.*:forbidden", "$.n:required"],
        '{"n": 0.5, "s": "b"}': [
            "$.n:minimum",
            "$.n:type",
            "$.s:minLength",
            "$.s:pattern",
        ],
        '{"n": 5, "s": "aaaa", "e": "1"}': [
            "$.e:enum",
            "$.n:exclusiveMaximum",
            "$.s:maxLength",
        ],
        '{"n": true, "list": [1, null, "x"]}': [
            "$.list:maxItems",
            "$.list[]:anyOf",
            "$.n:type",
        ],
    }
    json_df = create_local_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    assert (
        dict(
            json_df.select(
                "text", sort_array(find_violations(parse_json("text"), schema))
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json("text"), {"items": {"oneOf": []}})
