import json

from ridescope.llm.tool_calls import call_depths, format_chats, link_tool_calls

MESSAGES = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, parent_id string"
SCHEMAS = "tool string, parameter string, type string, required boolean"


def test_links_checks_and_orders(spark):
    """The chat turns are made up for the test."""
    rows = [
        (1, 0, "user", "hi", None, None, None, None),
        (1, 1, "assistant", None, "b", "sum", '{"y": 2.5, "x": 1}', "a"),
        (1, 2, "assistant", None, "a", "sum", '{"x": 1}', None),
        (1, 3, "tool", "first", "a", None, None, None),
        (1, 4, "tool", "again", "a", None, None, None),
        (1, 5, "assistant", None, "c", "sum", '{"x": "1", "z": null}', "b"),
        (1, 6, "tool", "no call", "q", None, None, None),
        (2, 1, "assistant", None, "a", "other", "[1]", "b"),
        (2, 2, "assistant", None, "b", "sum", None, "a"),
        (2, 3, "assistant", None, "d", "sum", '{"x": 1}', "unknown"),
        (None, 1, "assistant", None, "a", "sum", "{}", None),
    ]
    schemas = spark.createDataFrame([("sum", "x", "integer", True), ("sum", "y", "number", None)], SCHEMAS)
    messages = spark.createDataFrame(rows + rows[:3], MESSAGES).selectExpr("*", "1 as depth", "2 as schema", "3 as result")
    got = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(messages, schemas).collect()}
    assert {k: r["depth"] for k, r in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "a"): None, (2, "b"): None, (2, "d"): 0,
    }
    assert got[1, "a"]["json"] == '{"arguments":{"x":1},"id":"a","name":"sum","result":"first"}'
    assert got[1, "a"]["errors"] == []
    assert list(json.loads(got[1, "b"]["json"])["arguments"]) == ["x", "y"]
    assert got[1, "b"]["errors"] == ["no result"]
    assert got[1, "c"]["errors"] == ["no result", "mistyped x", "unknown z"]
    assert got[2, "a"]["errors"] == ["no result", "unknown tool", "circular", "no JSON object"]
    assert got[2, "b"]["errors"] == ["no result", "circular", "no JSON object"]
    assert link_tool_calls(messages.limit(0), schemas.limit(0)).count() == 0


def test_long_chains_take_few_rounds(spark):
    calls = spark.range(300).selectExpr("1L as conv_id", "string(id) as call_id", "300 - id as turn", "string(id - 1) as parent_id")
    got = {r["call_id"]: (r["depth"], r["ready"]) for r in call_depths(calls).collect()}
    assert got == {str(k): (k, 300) for k in range(300)}


def test_calls_follow_those_they_build_on(spark):
    """The chat turns are made up for the test."""
    rows = [
        (1, 1, "assistant", None, "c", "sum", "{}", "b"),
        (1, 2, "assistant", None, "b", "sum", "{}", "a"),
        (1, 3, "user", "and now?", None, None, None, None),
        (1, 4, "assistant", None, "a", "sum", "{}", None),
        (1, 5, "assistant", None, "d", "sum", "{}", None),
    ]
    schemas = spark.createDataFrame([], SCHEMAS)
    assert [r["turn"] for r in format_chats(spark.createDataFrame(rows, MESSAGES), schemas).collect()] == [3, 4, 2, 1, 5]


def test_every_message_is_kept_in_order(spark):
    """The chat turns are made up for the test."""
    rows = [
        (1, 0, "system", "be\nbrief", None, None, None, None),
        (1, 1, "user", "add one and two, please", None, None, None, None),
        (1, 2, "assistant", "I add them.", "a", "sum", '{"x": 1}', None),
        (1, 3, "tool", "three\nin all", "a", None, None, None),
        (1, 3, "tool", "three\nin all", "a", None, None, None),
        (1, 4, "tool", "stray", "q", None, None, None),
        (1, 5, "assistant", None, "a", "sum", "x is 1", None),
        (1, 6, "assistant", "It is three.", None, None, None, None),
        (1, 7, "tool", "nameless", None, None, None, None),
        (None, 1, "user", "lost", None, None, None, None),
    ]
    schemas = spark.createDataFrame([("sum", "x", "integer", True)], SCHEMAS)
    got = [(r["turn"], r["errors"], json.loads(r["json"])) for r in format_chats(spark.createDataFrame(rows, MESSAGES), schemas).collect()]
    call = {"arguments": {"x": 1}, "content": "I add them.", "id": "a", "name": "sum", "result": "three\nin all"}
    assert got == [
        (1, ["no conversation"], {"content": "lost", "role": "user"}),
        (0, [], {"content": "be\nbrief", "role": "system"}),
        (1, [], {"content": "add one and two, please", "role": "user"}),
        (2, [], call),
        (3, ["repeated result"], {"content": "three\nin all", "id": "a", "role": "tool"}),
        (4, ["no call"], {"content": "stray", "id": "q", "role": "tool"}),
        (5, ["repeated call"], {"arguments": "x is 1", "id": "a", "name": "sum", "role": "assistant"}),
        (6, [], {"content": "It is three.", "role": "assistant"}),
        (7, ["no identifier"], {"content": "nameless", "role": "tool"}),
    ]
