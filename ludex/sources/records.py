"""Landed dump records: one row per top-level key of a dump file.

A dump file is one JSON object ``{app_key: record, ...}``. The landing zone
stores it as rows ``(dump_file, file_pos, landed_at, app_key, body)``, where
``body`` is the record's JSON text. A file that landed twice gives identical
rows; the same app key can appear in many files, and twice in one file.

Ordering rule: the newest record of a key is the one with the greatest
``(dump_file, file_pos)``, comparing file paths as text (paths carry the dump
day, so text order is dump order). Landing time plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.functions.json_values import keyed_entries

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("file_pos", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("app_key", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed records stored as Parquet."""
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


def read_keyed_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Turn whole keyed-JSON dump files into landed-record rows.

    Each file is one JSON object; it is read as one text value per file (a
    file cannot be split, so scale comes from many files), exploded into its
    top-level keys in file order. Each value is kept as JSON text. A file that is not a
    JSON object yields a single row with NULL key and position, so callers can
    reject the file rather than silently load nothing.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("dump_file"),
        F.current_timestamp().alias("landed_at"),
        F.col("value"),
    )
    entries = files.withColumn("entries", keyed_entries("value"))
    good = entries.filter(F.col("entries").isNotNull()).select(
        "dump_file",
        "landed_at",
        F.posexplode("entries").alias("file_pos", "entry"),
    )
    good = good.select(
        "dump_file",
        F.col("file_pos").cast("long"),
        "landed_at",
        F.col("entry.key").alias("app_key"),
        F.col("entry.body").alias("body"),
    )
    bad = entries.filter(F.col("entries").isNull()).select(
        "dump_file",
        F.lit(None).cast("long").alias("file_pos"),
        "landed_at",
        F.lit(None).cast("string").alias("app_key"),
        F.col("value").alias("body"),
    )
    return good.unionByName(bad)
