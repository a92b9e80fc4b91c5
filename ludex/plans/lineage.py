"""How far each landed app key got on its way to the warehouse, and why it went no further."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions import json_values as J
from ludex.plans import ingest
from ludex.plans.flatten import has_listed_name, json_string
from ludex.plans.staging import reject_reason
from ludex.sources.tables import materialize, new_scratch_dir


def trace_landed_games(records: DataFrame) -> DataFrame:
    """One row per landed key: ``app_key``, ``last_stage``, ``reason``, ``dump_file``.

    Stages are 'landed', 'raw', 'flat' and 'staged'. The reason says what keeps the key from the next one and is NULL
    for staged games: 'broken_file' if all its records lie in broken files, 'not_object', 'no_name',
    'removed_marker', or what staging gives. ``dump_file`` holds the record that decides: the key's newest outside
    broken files, else the last broken file by name.
    """
    spark = records.sparkSession
    broken = materialize(spark, ingest.broken_files(records), new_scratch_dir(spark, "broken-files"))
    newest = ingest.newest_of(ingest.without_files(records, broken)).select(
        "app_key", "dump_file", (J.kind_of_valid("body") == "object").alias("is_object"), J.resolved_fields("body").alias("f")
    )
    named = newest.select("app_key", "dump_file", "is_object", json_string(F.col("f")["name"]).alias("name"), json_string(F.col("f")["estimated_owners"]).alias("estimated_owners"))
    at = lambda stage, reason: F.struct(F.lit(stage).alias("last_stage"), reason.alias("reason"))
    reached = (
        F.when(~F.col("is_object"), at("landed", F.lit("not_object")))
        .when(F.col("name").isNull(), at("raw", F.lit("no_name")))
        .when(~has_listed_name(), at("raw", F.lit("removed_marker")))
        .when(reject_reason().isNotNull(), at("flat", reject_reason()))
        .otherwise(at("staged", F.lit(None).cast("string")))
    )
    keys = records.groupBy("app_key").agg(F.max("dump_file").alias("last_file"))
    traced = keys.join(named.select("app_key", "dump_file", reached.alias("at")), "app_key", "left")
    found = F.coalesce("at", at("landed", F.lit("broken_file")))
    return traced.select("app_key", found.alias("at"), F.coalesce("dump_file", "last_file").alias("dump_file")).select("app_key", "at.*", "dump_file")
