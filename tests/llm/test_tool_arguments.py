"""Odd arguments of tool calls; the chats and tools are made up for these tests."""

from __future__ import annotations

import json

from ordermart.llm.tool_calls import MESSAGES, format_chats

TOOLS = {"pay": {"type": "object", "properties": {"amount": {"type": "integer"}, "note": {"type": ["string", "null"]}}}}


def problems(spark, arguments, conv_id=1):
    """Problems and record of each call; the first call of the conversation has the id c0."""
    calls = [(f"c{i}", "pay", a) for i, a in enumerate(["{}", *arguments])]
    results = [(conv_id, 2, "tool", "done", None, f"c{i}") for i in range(len(calls))]
    messages = spark.createDataFrame([(conv_id, 1, "assistant", "", calls, None), *results], MESSAGES)
    rows = format_chats(spark, messages, TOOLS).where("kind = 'call'").collect()
    records = {json.loads(r["record"])["id"]: (r["problems"], r["record"]) for r in rows}
    return [records[f"c{i}"] for i in range(1, len(calls))]


def test_odd_arguments(spark):
    deep = "[" * 200_000 + "]" * 200_000
    cases = {
        '{"note":"\\ud83d"}': "",  # Half of an emoji.
        deep: "arguments are nested too deeply",
        '{"note":null}': "",
        '{"note":5}': "arguments.note is not of type string or null",
        '{"amount":"$5.00"}': "arguments.amount is not of type integer",
        '{"amount":"$c0"}': "",
        '{"amount":"$c99"}': "arguments.amount is not of type integer",
        '{"note":"$c99"}': "",
        '{"amount":true}': "arguments.amount is not of type integer",
        "{": "arguments are not JSON",
        "": "arguments are not JSON",
        '{"note":"' + "long " * 500_000 + '"}': "",
    }
    found = problems(spark, list(cases))
    assert [p for p, _ in found] == list(cases.values())
    assert json.loads(found[0][1])["arguments"] == {"note": "\ud83d"}
    assert json.loads(found[1][1])["arguments"] == deep


def test_no_messages_and_extra_columns(spark):
    empty = spark.createDataFrame([], MESSAGES)
    assert format_chats(spark, empty, TOOLS).collect() == []
    message = spark.createDataFrame([(None, None, None, None, None, None, "x")], MESSAGES + ", problems string")
    rows = format_chats(spark, message, TOOLS).collect()
    assert [(r["conv_id"], r["kind"], r["problems"]) for r in rows] == [(None, "message", "")]
