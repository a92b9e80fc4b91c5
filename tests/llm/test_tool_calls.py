"""Tool calls linked to results. The conversations are made up for the tests."""

from __future__ import annotations

import json

from ludex.llm.tool_calls import link_tool_calls, mismatch

SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"type": "array", "items": {"type": "number"}}}, "additionalProperties": False}, "note": {"properties": {"text": {"type": ["string", "null"]}}}}
CALLS = "conv_id long, call_id string, name string, arguments string, after string, result int"
RESULTS = "conv_id long, call_id string, content string, depth int"


def test_calls_are_linked_ordered_and_checked(spark):
    chain = [(1, f"c{i}", "add", json.dumps({"b": [i], "a": i}), f"c{i - 1}" if i else None, 0) for i in range(40)]
    odd = [
        (2, "x", "add", '{"a":1}', "y", 0), (2, "y", "add", '{"a":1}', "x", 0), (2, "z", "add", '{"a":1}', "gone", 0),
        (2, "lost", "add", '{"a":1}', None, 0), (2, "twice", "add", '{"a":1}', None, 0), (2, "twice", "add", '{"a":2}', None, 0),
        (2, "broken", "add", '{"a":', None, 0), (2, "kind", "add", '{"a":true}', None, 0), (2, "tool", "sub", "{}", None, 0),
        (2, None, "add", '{"a":1}', None, 0), (None, "n", "add", '{"a":1}', None, 0), (2, "nan", "add", '{"a":1,"b":[NaN]}', None, 0), (2, "null", None, None, None, 0),
        (2, "half", "note", '{"text":"\\ud800"}', None, 0), (2, "list", "note", '{"text":null}', None, 0), (2, "whole", "add", '{"a":1.0}', None, 0), (2, "part", "add", '{"a":1.5}', None, 0),
    ]
    results = [(c[0], c[1], f"é{c[1]}", 1) for c in chain + odd if c[1] != "lost"] + [(2, "z", "later", 1), (3, "c1", "elsewhere", 1)]
    calls = spark.createDataFrame(chain + odd + chain[:3], CALLS).repartition(4)
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, spark.createDataFrame(results, RESULTS), SCHEMAS).collect()}
    assert len(found) == 40 + len(odd) - 1
    for i in range(40):
        row = found[1, f"c{i}"]
        assert row.depth == i and row.problem is None
        assert row.message == f'{{"call":{{"arguments":{{"a":{i},"b":[{i}]}},"id":"c{i}","name":"add"}},"result":"éc{i}"}}'
    problems = {k[1]: r.problem for k, r in found.items() if k[0] != 1}
    assert problems == {
        "x": "calls depend on each other", "y": "calls depend on each other", "z": None, "lost": "no result", "twice": "repeated id",
        "broken": "arguments are not JSON", "kind": "arguments.a is no integer", "tool": "unknown tool", None: "no id", "n": None,
        "nan": "arguments are not JSON", "null": "unknown tool",
        "half": "arguments hold a character that is no text", "list": None, "whole": None, "part": "arguments.a is no integer",
    }
    assert json.loads(found[2, "z"].message)["result"] == "later"


def test_all_results_of_a_call_are_written(spark):
    calls = spark.createDataFrame([(1, c, "add", '{"a":1}', None, 0) for c in ("many", "same", "none")], CALLS)
    results = [(1, "many", x, 0) for x in ("b", "c", "a", "b", None)] + [(1, "same", "b", 0)] * 2 + [(1, "none", None, 0)]
    found = {r.call_id: json.loads(r.message) for r in link_tool_calls(calls, spark.createDataFrame(results, RESULTS), SCHEMAS).collect()}
    assert found["many"]["result"] == "a" and found["many"]["other_results"] == ["b", "c"]
    assert found["same"]["result"] == "b" and found["none"]["result"] is None
    assert "other_results" not in found["same"] and "other_results" not in found["none"]


def test_schema_rules():
    assert mismatch({"a": 1, "c": 2}, SCHEMAS["add"]) == "arguments.c is unknown"
    assert mismatch({"b": []}, SCHEMAS["add"]) == "arguments.a is missing"
    assert mismatch({"a": 1, "b": [1, "x"]}, SCHEMAS["add"]) == "arguments.b[1] is no number"
    assert mismatch(1, {"type": ["string", "null"]}) == "arguments is no string or null"
    assert mismatch("x", {"enum": ["y"]}) == "arguments is none of the allowed values"


def test_no_calls(spark):
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).count() == 0
