"""Exact vector search and tool-call linking on small rows."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import tool_calls, vector_search


@pytest.mark.parametrize("queries_at_once", [8192, 3])
def test_top_k_equals_brute_force(spark, queries_at_once):
    draw = np.random.default_rng(9)
    vectors = draw.integers(-200, 200, (400, 6))
    vectors[50:200] = vectors[7]
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (None, [1.0] * 6), (504, [1.0]), rows[3]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, vector array<double>, score int").repartition(5)
    got = vector_search.top_k(spark, table, F.col("vec_id") % 50 == 0, 5, queries_at_once).collect()
    want = set()
    for q in range(0, 400, 50):
        order = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(400) if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(order)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert vector_search.top_k(spark, table.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_double_precision_are_exact(spark):
    big = [float(2**31 + 1), 1.0]
    rows = spark.createDataFrame([(1, big), (2, big), (3, [float(2**31), 2.0])], "vec_id long, vector array<double>")
    got = vector_search.top_k(spark, rows, F.col("vec_id") == 1, 2).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [
        (2, (2**31 + 1) ** 2 + 1), (3, (2**31 + 1) * 2**31 + 2),
    ]


def call(name, arguments, key):
    return {"id": key, "name": name, "arguments": arguments}


def test_calls_are_linked_ordered_and_checked(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None, [call("add", '{"b": "$c2", "a": 1}', "c1"), call("add", '{"a":1,"b":2}', "c2")], None),
        (1, 9, "tool", "3", None, "c2"), (1, 2, "tool", "4", None, "c1"), (1, 3, "tool", "?", None, "lost"),
        (1, 4, "assistant", "é", [call("add", '{"a":true}', "c3"), call("sub", "{}", "c4"), call("add", "{", "c5")], None),
        (2, 0, "assistant", "x", [call("add", '{"a":"$q","b":1}', "p"), call("add", '{"a":"$p","b":1}', "q")], None),
        (2, 0, "assistant", "x", [call("add", '{"a":"$q","b":1}', "p"), call("add", '{"a":"$p","b":1}', "q")], None),
        (3, None, None, None, None, None),
    ]
    tools = {"add": {"type": "object", "required": ["a", "b"], "properties": {"a": {"type": "integer"}, "b": {"type": "integer"}}}}
    records = tool_calls.format_chats(spark, spark.createDataFrame(rows, tool_calls.MESSAGES), tools)
    ordered = tool_calls.in_order(records).orderBy("conv_id", "position").collect()
    chats = {c: [(json.loads(r["record"]).get("id", r["kind"]), r["kind"], r["problems"]) for r in ordered if r["conv_id"] == c] for c in (1, 2, 3)}
    assert chats[1] == [
        ("message", "message", ""), ("message", "message", ""),
        ("c2", "call", ""), ("c2", "result", ""), ("c1", "call", ""), ("c1", "result", ""),
        ("lost", "result", "no call"), ("message", "message", ""),
        ("c3", "call", "no result; arguments.b is missing; arguments.a is not of type integer"),
        ("c4", "call", "no result; unknown tool"), ("c5", "call", "no result; arguments are not JSON"),
    ]
    assert [p for _, kind, p in chats[2] if kind == "call"] == ["no result; calls wait for each other"] * 2
    assert chats[3] == [("message", "message", "")]
    assert ordered[2]["record"] == '{"arguments":{"a":1,"b":2},"id":"c2","name":"add","type":"call"}'


def test_calls_whose_ids_come_back_or_are_missing_all_stay(spark):
    # Chat turns made up for the test.
    rows = []
    for conv_id, key in ((1, "call_0"), (2, None), (None, "call_0")):
        for turn in (0, 10, 20):
            rows.append((conv_id, turn, "assistant", "x", [call("add", f'{{"a":{turn}}}', key)], None))
            rows.append((conv_id, turn + 1, "tool", f"result {turn}", None, key))
    rows += [(3, None, "assistant", t, [call("add", f'{{"a":"{t}"}}', "c")], None) for t in ("one", "two")]
    rows += [
        (4, 0, "assistant", "x", [call("add", '{"a":1}', "c")], None),
        (4, 1, "assistant", "x", [call("add", '{"a":"$c"}', "c")], None), (4, 2, "tool", "2", None, "c"),
    ]
    records = tool_calls.format_chats(spark, spark.createDataFrame(rows, tool_calls.MESSAGES).repartition(5), {"add": {}})
    ordered = tool_calls.in_order(records).orderBy("conv_id", "position").collect()
    chats = {c: [r for r in ordered if r["conv_id"] == c] for c in (1, 2, 3, 4, None)}
    for conv_id in (1, 2, None):
        assert [r["kind"] for r in chats[conv_id]] == ["message", "call", "result"] * 3
        assert [r["problems"] for r in chats[conv_id]] == [""] * 9
        found = [json.loads(r["record"]) for r in chats[conv_id]]
        assert [r["arguments"]["a"] for r in found[1::3]] == [0, 10, 20]
        assert [r["content"] for r in found[2::3]] == ["result 0", "result 10", "result 20"]
    assert sorted(json.loads(r["record"])["arguments"]["a"] for r in chats[3] if r["kind"] == "call") == ["one", "two"]
    assert [(r["kind"], r["problems"]) for r in chats[4] if r["kind"] != "message"] == [("call", "no result"), ("call", ""), ("result", "")]
