"""Chat logs with tool use, linked, ordered, validated and serialised for training. Built-in functions only.

A message is a row (conv_id, turn, role, text, tool_calls, tool_call_id). ``tool_calls`` lists the calls that it makes
as (id, name, arguments, depends_on), with the arguments as JSON text and the ids of the calls whose results it needs.
A message with a ``tool_call_id`` is a result. No step gathers a conversation, so one may be of any length.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from flatgauge.llm.json_schema import Schema, find_violations
from flatgauge.llm.rows import materialize_and_clean_up, with_row_numbers
from flatgauge.llm.spans import bind
from flatgauge.operators.groups import salted_join
from flatgauge.sources.scratch import stage

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

# A message's place is its turn and a hash of its content.
_MESSAGE = ["conversation", "place"]
_LINK = ["conversation", "call_id"]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Rows (conv_id, position, turn, role, call_turn, problems, message): each message in order, as canonical JSON.

    ``tools`` gives the schema of each tool's arguments. ``position`` counts from 0 in a topological order: turns
    keep their order, a message's calls follow those that they depend on, and the results come right after the message
    at ``call_turn``, in the order of its calls. The JSON has sorted keys, also within arguments, and no white space.

    ``problems`` is a sorted list, empty for a sound message. A call can be ``missing_call_id``, ``duplicate_call_id``
    (all but the first of a conversation), ``unanswered``, ``unknown_tool``, ``malformed_arguments`` (which stay text),
    ``invalid_arguments:<tool>:<path>:<keyword>``, ``dependency_cycle`` (on or behind one; these go last),
    ``unknown_dependency`` or ``later_dependency``. A result can be an ``orphan_result`` or, after the first, a
    ``duplicate_result``; those stay at their turn.

    Repeated rows count once, null conversation ids form one conversation, null turns come first, and ties go by a
    hash. A null text is empty, a null role is left out, null calls are skipped, and other columns are ignored.
    """
    prepared = _prepare_messages(messages, tools)
    outline = prepared.select(*_MESSAGE, "is_result", "call_id", "calls").distinct()
    order = materialize_and_clean_up(
        messages.sparkSession, lambda: _order_messages(stage(outline))
    )
    # On one plain key the join reuses the shuffle that drops repeats. On the struct it would move the texts again.
    key = concat_ws(":", "conversation", "place.turn", "place.content").alias("key")
    texts = prepared.select(
        key, "conv_id", "turn", "role", "problems", "message"
    ).dropDuplicates(["key"])
    linked = texts.join(
        order.select(key, "position", "call_turn", "link_problems"), "key"
    )
    problems = array_sort(array_distinct(concat("problems", "link_problems"))).alias(
        "problems"
    )
    return linked.select(
        "conv_id", "position", "turn", "role", "call_turn", problems, "message"
    )


def build_transcripts(linked: DataFrame, max_messages: int = 1000) -> DataFrame:
    """Rows (conv_id, part, valid, transcript) of ``{"messages":[...]}``. A long conversation goes on in more parts."""
    parts = linked.groupBy(
        "conv_id", floor(col("position") / max_messages).alias("part")
    )
    messages = array_join(
        sort_array(collect_list(struct("position", "message")))["message"], ","
    )
    return parts.agg(
        bool_and(size("problems") == 0).alias("valid"),
        concat(lit('{"messages":['), messages, lit("]}")).alias("transcript"),
    )


def _prepare_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """All that a message decides on its own: the order of its calls, their arguments' problems, and its JSON."""
    optional = {"tool_calls": CALLS_TYPE, "tool_call_id": "string"}
    absent = {
        name: lit(None).cast(kind)
        for name, kind in optional.items()
        if name not in messages.columns
    }
    rows = messages.withColumns(absent).select(
        "conv_id", "turn", "role", "text", *optional
    )
    content = xxhash64(to_json(struct("role", "text", *optional))).alias("content")
    ordered = _topological_sort(array_compact(coalesce("tool_calls", array())))
    rows = rows.select(
        "*",
        struct("turn", content).alias("place"),
        explode(array(ordered)).alias("calls"),
    )

    def problems_of(call: Column) -> Column:
        def of_arguments(arguments: Column) -> Column:
            found = [
                when(call["name"] == name, find_violations(arguments, schema))
                for name, schema in tools.items()
            ]
            broken = coalesce(*found, array().cast("array<string>"))
            flags = array(
                when(call["id"].isNull(), "missing_call_id"),
                when(
                    ~coalesce(call["name"].isin(list(tools)), lit(False)),
                    "unknown_tool",
                ),
                when(arguments.isNull(), "malformed_arguments"),
                when(call["blocked"], "dependency_cycle"),
            )
            named = transform(
                broken,
                lambda rule: concat_ws(
                    ":", lit("invalid_arguments"), call["name"], rule
                ),
            )
            return concat(array_compact(flags), named)

        return bind(try_parse_json(call["arguments"]), of_arguments)

    def references(call: Column) -> Column:
        return struct(
            call["id"].alias("call_id"), call["depends_on"].alias("depends_on")
        )

    return rows.select(
        "conv_id",
        "turn",
        "role",
        concat_ws("", "conv_id").alias("conversation"),
        "place",
        (col("tool_call_id").isNotNull() | (col("role") == "tool")).alias("is_result"),
        col("tool_call_id").alias("call_id"),
        transform("calls", references).alias("calls"),
        flatten(transform("calls", problems_of)).alias("problems"),
        _canonical_json().alias("message"),
    )


def _topological_sort(calls: Column) -> Column:
    """Kahn's algorithm on one message's calls. Those that never become ready go last and are marked ``blocked``."""

    def tidied(call: Column) -> Column:
        needs = array_sort(
            array_distinct(array_compact(coalesce(call["depends_on"], array())))
        )
        kept = [call[name].alias(name) for name in ("id", "name", "arguments")]
        return struct(*kept, needs.alias("depends_on"), lit(False).alias("blocked"))

    def state(done: Column, waiting: Column, moved: Column) -> Column:
        return struct(
            done.alias("done"), waiting.alias("waiting"), moved.alias("moved")
        )

    def release(now: Column, _: Column) -> Column:
        def advanced(waiting_ids: Column) -> Column:
            def must_wait(call: Column) -> Column:
                return arrays_overlap(call["depends_on"], waiting_ids)

            ready = F.filter(now["waiting"], lambda call: ~must_wait(call))
            rest = F.filter(now["waiting"], must_wait)
            return state(concat(now["done"], ready), rest, size(ready) > 0)

        return when(
            now["moved"], bind(array_compact(now["waiting"]["id"]), advanced)
        ).otherwise(now)

    def finish(end: Column) -> Column:
        return concat(
            end["done"],
            transform(
                end["waiting"], lambda call: call.withField("blocked", lit(True))
            ),
        )

    def sort(tidy: Column) -> Column:
        return aggregate(
            tidy, state(F.slice(tidy, 1, 0), tidy, lit(True)), release, finish
        )

    return bind(transform(calls, tidied), sort)


def _canonical_json() -> Column:
    """Structs list their fields in alphabetical order, variants sort their keys, and null fields are left out."""

    def unless_empty(items: Column) -> Column:
        return when(size(items) > 0, items)

    def call_object(call: Column) -> Column:
        arguments = coalesce(
            try_parse_json(call["arguments"]), call["arguments"].cast("variant")
        )
        needs = unless_empty(call["depends_on"]).alias("depends_on")
        return struct(
            arguments.alias("arguments"),
            needs,
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    calls = transform(unless_empty(col("calls")), call_object).alias("tool_calls")
    message = struct(
        coalesce("text", lit("")).alias("content"), "role", "tool_call_id", calls
    )
    return to_json(message, {"ignoreNullFields": "true"})


def _order_messages(outline: DataFrame) -> DataFrame:
    """Each message's position, call_turn and link_problems, from its ids alone, so that no text is moved."""
    calls = outline.select(*_MESSAGE, posexplode("calls").alias("rank", "call")).select(
        *_MESSAGE, "rank", "call.*"
    )
    links = stage(_match_calls_to_responses(calls, outline))

    is_answer = coalesce(col("answer") == col("place"), lit(False))
    unlinked = when(col("caller").isNull(), "orphan_result").otherwise(
        "duplicate_result"
    )
    result_problems = array_compact(
        array(when(col("is_result") & ~is_answer, unlinked))
    )
    # Messages without a call id bypass the join, where all those of a conversation would meet in one task.
    results, others = (
        outline.filter(col("call_id").isNull() == is_null) for is_null in (False, True)
    )
    placed = (
        results.join(links.hint("shuffle_hash"), _LINK, "left")
        .unionByName(others, allowMissingColumns=True)
        .join(stage(_validate_calls(calls, links)), _MESSAGE, "left")
        .select(
            *_MESSAGE,
            when(is_answer, col("caller.turn")).alias("call_turn"),
            concat(result_problems, coalesce("call_problems", array())).alias(
                "link_problems"
            ),
            when(is_answer, col("caller")).otherwise(col("place")).alias("anchor"),
            when(is_answer, col("caller_rank")).alias("rank"),
        )
    )
    numbered, _ = with_row_numbers(
        stage(placed), ["conversation", "anchor", "rank"], "row_no"
    )
    firsts = numbered.groupBy("conversation").agg(
        F.min("row_no").alias("first_no"), count("*").alias("key_rows")
    )
    position = (col("row_no") - col("first_no")).alias("position")
    ordered = salted_join(numbered, firsts, "conversation", spread_by="row_no")
    return ordered.select(*_MESSAGE, position, "call_turn", "link_problems")


def _match_calls_to_responses(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """For each call id of a conversation: the first message that makes the call, and the first that answers it."""
    named = col("call_id").isNotNull()
    callers = (
        calls.filter(named)
        .groupBy(*_LINK)
        .agg(F.min(struct("place", "rank")).alias("first"))
    )
    answers = messages.filter(named).groupBy(*_LINK).agg(F.min("place").alias("answer"))
    linked = callers.join(answers.hint("shuffle_hash"), _LINK, "left")
    first = col("first")
    return linked.select(
        *_LINK,
        first["place"].alias("caller"),
        first["rank"].alias("caller_rank"),
        "answer",
    )


def _validate_calls(calls: DataFrame, links: DataFrame) -> DataFrame:
    """For each message, what is wrong with its calls in the light of the other messages."""
    links = links.hint("shuffle_hash")
    is_repeat = (col("caller") != col("place")) | (col("caller_rank") != col("rank"))
    of_call = when(is_repeat, "duplicate_call_id").when(
        col("answer").isNull(), "unanswered"
    )
    needs = calls.select(*_MESSAGE, explode("depends_on").alias("call_id"))
    of_need = when(col("caller").isNull(), "unknown_dependency")
    of_need = of_need.when(col("caller") > col("place"), "later_dependency")
    own, inherited = (
        side.join(links, _LINK, how).select(*_MESSAGE, problem.alias("problem"))
        for side, how, problem in ((calls, "inner", of_call), (needs, "left", of_need))
    )
    found = own.unionByName(inherited).dropna(subset="problem")
    return found.groupBy(*_MESSAGE).agg(collect_set("problem").alias("call_problems"))
