"""Flatten: raw documents to the typed eight-column flat layer.

Typing rules, shared by both inputs:

* price: a decimal number (optionally signed, blanks around it allowed) as
  float; other text such as 'x' or '$4.99' gives NULL;
* positive, negative: a decimal number truncated toward zero to int ('3.7'
  gives 3); other text, or a value outside the int range, gives NULL;
* release_date: text parsed strictly as 'MMM d, yyyy'; anything else NULL.

Games without a name, or whose name carries the delisted marker exactly as
the store writes it, are dropped; the case-insensitive test is staging's job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions import columns as C
from ludex.functions import json_values as J
from ludex.functions.lookups import REMOVED_MARKER
from ludex.plans.staging import FLAT_COLUMNS

TYPED_FIELDS = ("price", "positive", "negative", "release_date")
JSON_FIELDS = [name for name in FLAT_COLUMNS if name != "game_id"]
"""Fields that the flat layer takes from a document; the long texts beside them are skipped."""


def listed_games(df: DataFrame) -> DataFrame:
    """The flat layer's rows: games that have a name without the exact delisted marker."""
    return df.select(*FLAT_COLUMNS).filter(has_listed_name())


def has_listed_name() -> Column:
    return F.col("name").isNotNull() & ~F.col("name").contains(REMOVED_MARKER)


def _typed(price: Column, positive: Column, negative: Column, release: Column) -> list[Column]:
    return [
        C.decimal_text_to_float(price).alias("price"),
        C.decimal_text_to_int(positive).alias("positive"),
        C.decimal_text_to_int(negative).alias("negative"),
        C.parse_release_date(release).alias("release_date"),
    ]


def type_documents(docs: DataFrame) -> DataFrame:
    """Apply the typing rules to a document collection whose values are text
    (``_id``, name, genres, price, positive, negative, estimated_owners,
    release_date); nothing is dropped."""
    return docs.select(
        F.col("_id").alias("game_id"),
        "name",
        "genres",
        *_typed(F.col("price"), F.col("positive"), F.col("negative"), F.col("release_date")),
        "estimated_owners",
    ).select(*FLAT_COLUMNS)


def flatten_games(docs: DataFrame) -> DataFrame:
    """The flat layer from a typed document collection."""
    return listed_games(type_documents(docs))


def flatten_value_failures(docs: DataFrame) -> DataFrame:
    """(game_id, field_name, raw_value) for every document and typed field
    whose text is present but did not type; text is kept exactly."""
    typed = _typed(F.col("price"), F.col("positive"), F.col("negative"), F.col("release_date"))
    both = docs.select(
        F.col("_id").alias("game_id"),
        *[F.col(f).cast("string").alias(f"r_{f}") for f in TYPED_FIELDS],
        *[c.alias(f"t_{f}") for f, c in zip(TYPED_FIELDS, typed)],
    )
    stack = ", ".join(f"'{f}', r_{f}, t_{f} IS NULL" for f in TYPED_FIELDS)
    return (
        both.selectExpr("game_id", f"stack({len(TYPED_FIELDS)}, {stack}) as (field_name, raw_value, untyped)")
        .filter(F.col("raw_value").isNotNull() & F.col("untyped"))
        .select("game_id", "field_name", "raw_value")
    )


def json_number(value: Column, to: str, from_text: Callable[[Column], Column]) -> Column:
    """A JSON number as ``to`` (a fraction is cut off for whole numbers), or a
    string by the rule for text; NULL for other kinds and out of range."""
    number = F.try_variant_get(value, "$", "double").try_cast(to)
    return F.when(J.variant_kind(value) == "number", number).otherwise(from_text(json_string(value)))


def json_string(value: Column) -> Column:
    """Text of a JSON string value; NULL for other kinds."""
    return F.when(J.variant_kind(value) == "string", F.try_variant_get(value, "$", "string"))


def typed_fields(fields: Column) -> list[Column]:
    """The flat columns after ``game_id`` of a document given as a map or struct of its JSON fields.

    name and estimated_owners must be JSON strings; genres a JSON array
    (non-string elements become NULL); price and counts a JSON number or a
    numeric string; release_date a string. A missing field is NULL.
    """
    return [
        json_string(fields["name"]).alias("name"),
        json_strings(fields["genres"]).alias("genres"),
        json_number(fields["price"], "float", C.decimal_text_to_float).alias("price"),
        json_number(fields["positive"], "int", C.decimal_text_to_int).alias("positive"),
        json_number(fields["negative"], "int", C.decimal_text_to_int).alias("negative"),
        json_string(fields["estimated_owners"]).alias("estimated_owners"),
        C.parse_release_date(json_string(fields["release_date"])).alias("release_date"),
    ]


def json_strings(value: Column) -> Column:
    """A JSON array's elements, those that are no strings as NULL; NULL for other kinds."""
    return F.transform(F.try_variant_get(value, "$", "array<variant>"), json_string)


def type_json_documents(raw: DataFrame, *extra: str) -> DataFrame:
    """The flat columns of raw JSON documents (_id, doc) and ``extra`` ones as they are; nothing is dropped."""
    fields = raw.select("_id", *extra, F.from_json("doc", ", ".join(f"{name} variant" for name in JSON_FIELDS)).alias("f"))
    return fields.select(*extra, F.col("_id").alias("game_id"), *typed_fields(F.col("f")))


def flatten_documents(raw: DataFrame) -> DataFrame:
    """The flat layer from raw JSON documents (_id, doc)."""
    return listed_games(type_json_documents(raw))
