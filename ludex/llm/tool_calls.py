"""Tool calls of conversations linked to their results, ordered, checked and written as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.tables import checkpoint_root

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def is_kind(value: Any, kind: str) -> bool:
    """Whether a JSON value has a schema's type. Whole numbers may be written with a fraction of zero."""
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES.get(kind, ())) or kind == "integer" and isinstance(value, float) and value.is_integer()


def mismatch(value: Any, schema: dict, path: str = "arguments") -> str | None:
    """The first way in which a value breaks a schema (type, enum, required, properties, additionalProperties, items)."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_kind(value, kind) for kind in kinds):
        return f"{path} is no {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path} is none of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := [name for name in schema.get("required", []) if name not in value]:
            return f"{path}.{missing[0]} is missing"
        if schema.get("additionalProperties") is False and (extra := sorted(value.keys() - known)):
            return f"{path}.{extra[0]} is unknown"
        return next((found for name in sorted(known.keys() & value) if (found := mismatch(value[name], known[name], f"{path}.{name}"))), None)
    if isinstance(value, list) and "items" in schema:
        return next((found for i, item in enumerate(value) if (found := mismatch(item, schema["items"], f"{path}[{i}]"))), None)
    return None


def canonical(value: Any) -> str:
    """JSON with sorted keys and no spare white space."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def message(name: str | None, call_id: str | None, arguments: str | None, results: list[str], schemas: dict[str, dict]) -> tuple[str | None, str | None]:
    """The linked call as canonical JSON, or what is wrong with its arguments."""
    if name not in schemas:
        return None, "unknown tool"
    try:
        value = json.loads(arguments or "")
        canonical(value).encode()  # half a surrogate pair is no text
        if problem := mismatch(value, schemas[name]):
            return None, problem
        linked = {"call": {"id": call_id, "name": name, "arguments": value}, "result": results[0] if results else None}
        return canonical(linked | ({"other_results": results[1:]} if results[1:] else {})), None
    except UnicodeEncodeError:
        return None, "arguments hold a character that is no text"
    except (ValueError, RecursionError):
        return None, "arguments are not JSON"


def call_depths(calls: DataFrame) -> DataFrame:
    """How many calls must come before each call of ``conv``, ``call``, ``after``; null if they go in a circle.

    Every round doubles the distance that a call looks back, so long chains take few rounds.
    """
    checkpoint_root(calls.sparkSession)
    known = calls.select("conv", F.col("call").alias("after"), F.lit(True).alias("known"))
    steps = calls.join(known, ["conv", "after"], "left").select("conv", "call", F.when(F.col("known"), F.col("after")).alias("up"), F.when(F.col("known"), 1).otherwise(0).alias("depth"))
    waiting = None
    while True:
        steps = steps.checkpoint()
        now = steps.where("up is not null").count()
        if now in (0, waiting):  # each round ends some chain, unless only circles are left
            return steps.select("conv", "call", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))
        waiting = now
        above = steps.select("conv", F.col("call").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        steps = steps.join(above, ["conv", "up"], "left").select("conv", "call", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call: ``conv_id``, ``call_id``, ``depth``, ``message``, ``problem``.

    ``calls`` has ``conv_id``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``after``, the call whose
    result it uses or null; ``results`` has ``conv_id``, ``call_id``, ``content``. Ordering a conversation by
    ``depth`` puts every call after those it depends on. ``message`` holds the call and its result as canonical
    JSON; where it is null, ``problem`` says why: no id, a repeated id, a circle, no result, an unknown tool,
    or arguments that are not JSON or break the tool's schema.

    Equal rows count once. Calls that share an id give one row, a problem. Of several different results
    the first in text order is the message's ``result``, and ``other_results`` lists the rest in that order; a
    null one is written only if there is no other. An ``after`` that names no call of the conversation is
    ignored. A null conversation is one of its own. Other columns are not read.
    """
    conv, call = F.coalesce(F.to_json(F.struct("conv_id")), F.lit("")).alias("conv"), F.col("call_id").cast("string").alias("call")
    body = F.struct("name", "arguments", F.col("after").cast("string").alias("after"))
    all_calls = calls.select("conv_id", conv, call, body.alias("body"))
    distinct = all_calls.where("call is not null").groupBy("conv", "call").agg(F.first("conv_id").alias("conv_id"), F.min("body").alias("body"), (F.min("body") != F.max("body")).alias("repeated"))
    answers = results.where("call_id is not null").groupBy(conv, call).agg(F.array_sort(F.collect_set("content")).alias("results"))
    depths = call_depths(distinct.select("conv", "call", "body.after"))
    linked = distinct.join(answers.hint("shuffle_hash"), ["conv", "call"], "left").join(depths, ["conv", "call"])
    fault = F.when(F.col("repeated"), "repeated id").when(F.col("depth").isNull(), "calls depend on each other").when(F.col("results").isNull(), "no result")
    rows = linked.select("conv_id", "call", "depth", "body.name", "body.arguments", "results", fault.alias("fault"))
    nameless = all_calls.where("call is null").distinct().select("conv_id", "call", F.lit(0).alias("depth"), "body.name", "body.arguments", F.lit(None).cast("array<string>").alias("results"), F.lit("no id").alias("fault"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("name", "call", "arguments", "results", "fault")]
            found = [(None, fault) if fault else message(*row, schemas) for *row, fault in zip(*columns)]
            texts = [pa.array([x[i] for x in found], "string") for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["call"], batch["depth"], *texts], ["conv_id", "call_id", "depth", "message", "problem"])

    return rows.union(nameless).mapInArrow(write, f"conv_id {calls.schema['conv_id'].dataType.simpleString()}, call_id string, depth int, message string, problem string")
