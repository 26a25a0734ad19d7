"""Format chats with tool use: every message in order, calls joined with results and checked, as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALL = ("conv_id", "call_id")
# Of messages with one identifier, the least by these columns counts.
CALL_ORDER = ("turn", "tool", "arguments", "parent_id", "text")
RESULT_ORDER = ("turn", "text")
IS_CALL = "coalesce(role = 'assistant' and tool is not null, false)"
IS_RESULT = "coalesce(role = 'tool', false)"


def call_depths(calls: DataFrame) -> DataFrame:
    """Each call's place in the order of dependence: 0 for calls that need no other.

    ``calls`` has ``conv_id``, ``call_id``, ``turn`` and ``parent_id``, the call
    whose result it uses. Adds ``depth``, and ``ready``: the latest turn of the
    call and of all that it builds on. Every round doubles how far a call looks up its chain, so
    chains of any length take few rounds, and no task holds a conversation. A
    call in or behind a circle gets a null depth; an unknown parent counts as
    none.
    """
    known = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("known"))
    state = calls.select(*CALL, F.col("turn").alias("ready"), F.col("parent_id").alias("up")).join(known, ["conv_id", "up"], "left")
    state = state.select(*CALL, "ready", F.when(F.col("known"), F.col("up")).alias("up"))
    state = state.withColumn("depth", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long")).checkpoint()
    calls_left, reach = state.agg(F.count("*"), F.count("up")).first()
    span = 1
    while reach and span <= calls_left:
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("ready").alias("later"))
        climbing = state.where("up is not null").join(above, ["conv_id", "up"])
        ready = F.greatest("ready", "later").alias("ready")
        climbed = climbing.select(*CALL, ready, F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
        state = state.where("up is null").union(climbed).checkpoint()
        reach, span = state.where("up is not null").count(), 2 * span
    return state.select(*CALL, "ready", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def argument_errors(arguments: Column, schema: Column) -> Column:
    """What is wrong with parsed arguments, as a sorted list of short messages.

    ``schema`` maps a parameter to its ``type`` (string, integer, number,
    boolean, array or object) and whether it is ``required``.
    """
    given = arguments.cast("map<string,variant>")
    kind = {"STRING": "string", "BIGINT": "integer", "DOUBLE": "number", "BOOLEAN": "boolean", "VOID": "null"}

    def kind_of(value: Column) -> Column:
        name = F.schema_of_variant(value)
        found = F.when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object")
        for spark_name, json_name in kind.items():
            found = found.when(name == spark_name, json_name)
        return found.otherwise("number")

    def wrong(name: Column) -> Column:
        wanted, found = schema[name]["type"], kind_of(given[name])
        return ~((found == wanted) | ((found == "integer") & (wanted == "number")))

    present = F.map_keys(given)
    missing = F.filter(F.map_keys(schema), lambda p: schema[p]["required"] & ~F.array_contains(present, p))
    unknown = F.filter(present, lambda p: ~F.array_contains(F.map_keys(schema), p))
    mistyped = F.filter(present, lambda p: F.array_contains(F.map_keys(schema), p) & wrong(p))

    def say(what: str, names: Column) -> Column:
        return F.transform(names, lambda p: F.concat(F.lit(f"{what} "), p))

    return F.array_sort(F.concat(say("missing", missing), say("unknown", unknown), say("mistyped", mistyped)))


def argument_value(arguments: Column) -> Column:
    """Arguments as parsed JSON; text that is no JSON stays whole, as a string."""
    return F.coalesce(F.try_parse_json(arguments), arguments.cast("variant"))


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each tool call, linked with its result and ready for training.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``,
    ``tool``, ``arguments`` (JSON text) and ``parent_id``. Assistant messages
    with a ``tool`` are calls, messages of the role ``tool`` are results; both
    need a ``call_id``. ``schemas`` has ``tool``, ``parameter``, ``type`` and
    ``required``.

    Returns ``conv_id``, ``call_id``, ``turn``, ``ready``, ``depth``, ``tool``,
    ``errors`` and ``json``. Sorting a conversation by ``ready``, ``depth`` and
    ``call_id`` puts each call behind those that it builds on. ``errors`` is empty for a
    valid call; it names a missing result, an unknown tool, a circle of calls,
    arguments that are no JSON object, and arguments that break the schema.
    ``json`` has sorted keys and no spaces; a missing result is left out, and
    what the message says beside the call is its ``content``. Repeated calls or
    results with one identifier count once, the earliest turn's. Only calls are
    returned; ``format_chats`` returns all messages.
    """
    of_call = messages.where("conv_id is not null and call_id is not null")
    calls = of_call.where(IS_CALL).groupBy(*CALL).agg(F.min(F.struct(*CALL_ORDER)).alias("call"))
    calls = calls.select(*CALL, "call.*").checkpoint()
    results = of_call.where(IS_RESULT).groupBy(*CALL).agg(F.min(F.struct(*RESULT_ORDER)).alias("result"))
    parameters = F.struct("parameter", F.struct("type", F.coalesce("required", F.lit(False)).alias("required")))
    known = schemas.where("tool is not null and parameter is not null")
    known = known.groupBy("tool", "parameter").agg(F.min("type").alias("type"), F.max("required").alias("required"))
    known = known.groupBy("tool").agg(F.map_from_entries(F.collect_list(parameters)).alias("schema"))

    linked = calls.join(results.hint("shuffle_hash"), list(CALL), "left").join(call_depths(calls), list(CALL))
    linked = linked.join(known, "tool", "left").withColumn("parsed", F.try_parse_json("arguments"))
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    parts = [
        F.when(F.col("result").isNull(), F.array(F.lit("no result"))),
        F.when(F.col("schema").isNull(), F.array(F.lit("unknown tool"))),
        F.when(F.col("depth").isNull(), F.array(F.lit("circular"))),
        F.when(~is_object, F.array(F.lit("no JSON object"))),
        F.when(is_object & F.col("schema").isNotNull(), argument_errors(F.when(is_object, F.col("parsed")), F.col("schema"))),
    ]
    errors = F.concat(*(F.coalesce(p, F.array().cast("array<string>")) for p in parts))
    call = F.struct(
        argument_value(F.col("arguments")).alias("arguments"),
        F.col("text").alias("content"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
        F.col("result.text").alias("result"),
    )
    return linked.select(*CALL, "turn", "ready", "depth", "tool", errors.alias("errors"), F.to_json(call).alias("json"))


def unlinked_tool_messages(messages: DataFrame) -> DataFrame:
    """Calls and results that ``link_tool_calls`` has no place for, with the reason in ``errors``."""
    tooled = messages.where(f"({IS_CALL} or {IS_RESULT}) and conv_id is not null and call_id is not null")
    first = tooled.groupBy(*CALL).agg(
        F.min(F.when(F.expr(IS_CALL), F.struct(*CALL_ORDER))).alias("call"),
        F.min(F.when(F.expr(IS_RESULT), F.struct(*RESULT_ORDER))).alias("result"),
    )
    counted = tooled.groupBy(*messages.columns).agg(F.count("*").alias("copies")).join(first, list(CALL))
    is_first = F.when(F.expr(IS_CALL), F.struct(*CALL_ORDER).eqNullSafe(F.col("call"))).otherwise(
        F.col("call").isNotNull() & F.struct(*RESULT_ORDER).eqNullSafe(F.col("result"))
    )
    reason = F.when(F.expr(IS_CALL), "repeated call").when(F.col("call").isNull(), "no call").otherwise("repeated result")
    left = F.array_repeat(reason, (F.col("copies") - is_first.cast("int")).cast("int"))
    spare = counted.select(*messages.columns, F.explode(left).alias("reason"))
    return spare.select(*messages.columns, F.array("reason").alias("errors"))


def format_chats(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every message of every conversation, in order, ready for training.

    Takes the tables of ``link_tool_calls``. Returns ``conv_id``, ``turn``,
    ``role``, ``call_id``, ``depth``, ``tool``, ``errors`` and ``json``, sorted
    by conversation and turn; within a turn, spoken messages come first, then
    calls by ``depth``, then results.

    A call stands at its own turn, or at that of a later call which it builds on,
    so that it always follows that one. It holds its result, which gets no row of its
    own. All other messages have a row each, with their whole text as
    ``content``. ``errors`` also names results without a call, repeated calls
    and results, and messages without a conversation or, for calls and results,
    without an identifier. Repeated spoken messages stay.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "parent_id")
    is_tooled = F.expr(f"{IS_CALL} or {IS_RESULT}")
    lacks = F.array_compact(
        F.array(
            F.when(F.col("conv_id").isNull(), "no conversation"),
            F.when(is_tooled & F.col("call_id").isNull(), "no identifier"),
        )
    )
    plain = messages.withColumn("errors", lacks).where(~is_tooled | (F.size("errors") > 0))
    said = F.struct(
        argument_value(F.col("arguments")).alias("arguments"),
        F.col("text").alias("content"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
        "role",
    )
    columns = ["conv_id", "turn", "role", "call_id", "depth", "tool", "errors", "json"]
    others = plain.unionByName(unlinked_tool_messages(messages))
    others = others.withColumns({"json": F.to_json(said), "depth": F.lit(None).cast("long")}).select(columns)
    linked = link_tool_calls(messages, schemas).withColumn("role", F.lit("assistant")).select(*columns, "ready")
    ordered = linked.union(others.withColumn("ready", F.col("turn"))).orderBy(
        "conv_id", "ready", F.expr(IS_RESULT), F.expr(IS_CALL), "depth", "call_id"
    )
    return ordered.select(columns)
