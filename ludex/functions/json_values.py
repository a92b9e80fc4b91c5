"""JSON texts as values: validity, kinds, objects with repeated fields, canonical text.

Spark's parser gives a VARIANT for a text, but it ignores what follows the first
value and refuses objects in which a field repeats, at any depth. Texts are
therefore parsed inside an array that ends with a mark: the mark is only found
where it belongs if the text is one whole value. What is refused goes through
Python's parser in Arrow batches, which tells broken texts from repeated fields
and writes the latter with their last values. Other texts never leave the JVM.
"""

from __future__ import annotations

import json
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.columns import col_of

FIELDS_TYPE = "map<string,variant>"
END = "end of value 5f0c2e"
"""Mark that follows a text when it is parsed."""

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class Number(str):
    """A number's plain decimal text."""


def plain_number(text: str) -> Number:
    """The number without exponent and without zeros that do not count."""
    value = Decimal(text)
    if not value:
        return Number("0")
    return Number(format(value.normalize(), "f") if abs(value.adjusted()) < 400 else text)


def no_constant(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def last_values(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    return dict(pairs)


def json_text(value: Any) -> str:
    """A parsed value as JSON text."""
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value)


def parse(text: str, fields: Any = last_values) -> Any:
    return json.loads(text, object_pairs_hook=fields, parse_int=plain_number, parse_float=plain_number, parse_constant=no_constant)


def plain_text(text: str | None) -> str | None:
    """The JSON value with repeated fields resolved to their last value and plain numbers; None if it is not valid."""
    try:
        return None if text is None else json_text(parse(text))
    except (ValueError, RecursionError):
        return None


def _plain(body: Column) -> Column:
    return F.arrow_udf(lambda texts: pa.array([plain_text(t) for t in texts.to_pylist()], "string"), "string")(body)


def whole_value(body: str | Column) -> Column:
    """VARIANT of a text that is one valid value without repeated fields, else NULL."""
    body = col_of(body)
    marked = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END}"]')))
    whole = lambda v: (F.try_variant_get(v, "$[1]", "string") == END) & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.get(F.transform(F.array(marked), lambda v: F.when(whole(v), F.try_variant_get(v, "$[0]", "variant"))), F.lit(0))


def parse_value(body: str | Column, whole: str | Column | None = None) -> Column:
    """VARIANT of a JSON text, a repeated field keeping its last value; NULL when
    the text is not one valid value.

    ``whole`` names a column that holds ``whole_value`` of the text. Without it
    each text is parsed twice: before and after those for Python are picked.
    """
    body = col_of(body)
    value = whole_value(body) if whole is None else col_of(whole)
    return F.coalesce(value, F.try_parse_json(_plain(F.when(value.isNull(), body))))


def is_valid_json(body: str | Column) -> Column:
    """True when the text is one valid JSON value (repeated fields allowed)."""
    parts = F.from_json(F.concat(F.lit("["), col_of(body), F.lit(f',"{END}"]')), "array<string>", STRICT)
    return F.coalesce(F.get(F.transform(F.array(parts), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == END)), F.lit(0)), F.lit(False))


def _first_char(body: Column) -> Column:
    return F.regexp_extract(body, r"^[ \t\n\r]*(.)", 1)


def kind_of_valid(body: str | Column) -> Column:
    """Kind of a text already known to be valid JSON, from its first character:
    'object', 'array', 'string', 'null', 'boolean' or 'number'."""
    first = _first_char(col_of(body))
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first == "n", F.lit("null"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def json_kind(body: str | Column) -> Column:
    """'broken' for invalid text, else the value's kind."""
    body = col_of(body)
    return F.when(is_valid_json(body), kind_of_valid(body)).otherwise(F.lit("broken"))


def variant_kind(value: str | Column) -> Column:
    """Kind of a VARIANT value: 'null', 'array', 'object', 'string',
    'boolean' or 'number'; NULL for a missing value."""
    v = col_of(value)
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("ARRAY<"), F.lit("array"))
        .when(kind.startswith("OBJECT<"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def resolved_fields(body: str | Column, whole: str | Column | None = None) -> Column:
    """Top-level fields of a JSON object as map<string,variant>, repeated
    fields resolved to their last value; NULL for non-objects. ``whole`` as in ``parse_value``."""
    return F.try_variant_get(parse_value(body, whole), "$", FIELDS_TYPE)


def document_json(body: str | Column, key: str | Column, whole: str | Column | None = None) -> Column:
    """The object ``body`` as JSON text with field ``_id`` set to ``key``.

    ``_id`` replaces any value the record carries; a repeated field keeps its
    last value. NULL unless the body is a JSON object. ``whole`` as in ``parse_value``.
    """
    others = F.map_filter(resolved_fields(body, whole), lambda name, _: name != "_id")
    return F.to_json(F.map_concat(F.create_map(F.lit("_id"), col_of(key).cast("variant")), others))


UNEVEN = r"(^|[\[:,])[ \t\n\r]*-?[0-9]+(\.[0-9]*0[ \t\n\r]*([,\]}]|$)|(\.[0-9]+)?[eE]|[0-9]{30})"
"""Finds numbers that can be written in a shorter way, such as 10.0 and 1e1, at any depth."""


def canonical_json(body: str | Column) -> Column:
    """Text that is equal for equal JSON values: fields in key order, no spacing, one escaping, repeated fields
    resolved to their last value, equal numbers alike, at every depth. 9.99 and "9.99" differ.

    Numbers are exact up to 38 digits. Only texts with a number that could be shorter or with a repeated field
    leave the JVM.
    """
    body = col_of(body)
    value = F.when(~body.rlike(UNEVEN), whole_value(body))
    return F.coalesce(F.to_json(F.coalesce(value, F.try_parse_json(_plain(F.when(value.isNull(), body))))), body)


def file_entries(text: str | None) -> list[dict[str, str]] | None:
    """Keys and JSON texts of a whole keyed-JSON file in order, repeated keys kept; None unless it is an object."""

    class Pairs(list):
        """An object's fields as they stand in the file."""

    def settle(value: Any) -> Any:
        if isinstance(value, Pairs):
            return {k: settle(v) for k, v in value}
        return [settle(v) for v in value] if isinstance(value, list) else value

    try:
        pairs = None if text is None else parse(text, Pairs)
        return [{"key": k, "body": json_text(settle(v))} for k, v in pairs] if isinstance(pairs, Pairs) else None
    except (ValueError, RecursionError):
        return None


def keyed_entries(text: str | Column) -> Column:
    """Entries (key, body) of a text that is one JSON object, in order, repeated keys kept; NULL for any other text."""
    text = col_of(text)
    kind = "array<struct<key:string,body:string>>"
    marked = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":0}}]')), f"array<{FIELDS_TYPE}>", STRICT)
    whole = lambda v: F.when((F.size(v) == 2) & F.map_contains_key(F.get(v, F.lit(1)), END), F.map_entries(F.get(v, F.lit(0))))
    entries = F.get(F.transform(F.array(marked), whole), F.lit(0))
    native = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), F.to_json(e["value"]).alias("body")))
    slow = F.arrow_udf(lambda texts: pa.array([file_entries(t) for t in texts.to_pylist()], pa.list_(pa.struct([("key", "string"), ("body", "string")]))), kind)
    return F.coalesce(native, slow(F.when(native.isNull(), text)))
