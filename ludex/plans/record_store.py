"""A store of landed records that grows by appending.

Each load (a micro-batch of the stream, or a set of newly landed files) writes its own rows under its own
name and touches nothing else, so its cost follows the new rows, not the store:

* ``positions``  every row's file, position, key and landing time, and whether its body is valid JSON;
* ``documents``  the newest record of each key and file: its document, or its body if that is no object;
* ``games``      the same records typed for the flat layer.

Readers pick the newest record of each key outside broken files. An old dump that lands late therefore never
wins, a file that a later load shows to be broken stops counting at once, and a load that is written again
replaces itself. ``compact`` sheds the superseded records now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import json_values as J
from ludex.plans import flatten
from ludex.sources.tables import path_exists, write_table

PLACE = ["dump_file", "file_pos"]


def _write(df: DataFrame, root: str, name: str, load: str) -> None:
    write_table(df, f"{root.rstrip('/')}/{name}/load={load}")


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def add_load(records: DataFrame, root: str, load: str, documents: bool = True, games: bool = True) -> None:
    """Add landed records to the store under ``root`` as the load named ``load``.

    ``documents`` and ``games`` say which stores are kept besides the positions; games need documents.
    """
    positions = records.select(*PLACE, "app_key", "landed_at", J.is_valid_json("body").alias("valid"))
    _write(positions, root, "positions", load)
    if not (documents or games):
        return
    newest = records.groupBy("app_key", "dump_file").agg(F.max(F.struct("file_pos", "body")).alias("newest"))
    newest = newest.select("app_key", "dump_file", "newest.file_pos", "newest.body").withColumn("whole", J.whole_value("body"))
    rejected = F.when(J.kind_of_valid("body") != "object", F.col("body"))
    _write(newest.select("app_key", *PLACE, J.document_json("body", "app_key", "whole").alias("doc"), rejected.alias("body")), root, "documents", load)
    if games:
        stored = _read(records.sparkSession, root, "documents").where(F.col("load") == load)
        _write(flatten.type_json_documents(stored.withColumnRenamed("app_key", "_id"), *PLACE), root, "games", load)


def broken_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of which any load held a body that is not valid JSON."""
    return _read(spark, root, "positions").where(~F.col("valid")).select("dump_file").distinct()


def _usable(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _read(spark, root, name).drop("load").join(broken_files(spark, root), "dump_file", "left_anti")


def _newest(versions: DataFrame, key: str) -> DataFrame:
    """The row with the greatest file and position of each key."""
    values = [c for c in versions.columns if c not in (key, *PLACE)]
    newest = versions.groupBy(key).agg(F.max(F.struct(*PLACE, *values)).alias("newest"))
    return newest.select(key, "newest.*")


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The raw document layer (_id, doc)."""
    newest = _newest(_usable(spark, root, "documents"), "app_key")
    return newest.where("doc is not null").select(F.col("app_key").alias("_id"), "doc")


def games(spark: SparkSession, root: str) -> DataFrame:
    """The flat layer; a game whose newest record is unlisted or no object is absent."""
    return flatten.listed_games(_newest(_usable(spark, root, "games"), "game_id"))


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """Broken files, and keys whose newest record is not an object: reason, dump_file, app_key, body."""
    none = F.lit(None).cast("string")
    files = broken_files(spark, root).select(F.lit("broken_file").alias("reason"), "dump_file", none.alias("app_key"), none.alias("body"))
    keys = _newest(_usable(spark, root, "documents"), "app_key").where("doc is null")
    return files.unionByName(keys.select(F.lit("not_object").alias("reason"), "dump_file", "app_key", "body"))


def file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per dump file: rows, records, keys, broken records, first and last landing time."""
    landed = [F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")]
    records = _read(spark, root, "positions").groupBy(*PLACE, "app_key", "valid").agg(F.count("*").alias("copies"), *landed)
    return records.groupBy("dump_file").agg(
        F.sum("copies").alias("row_total"),
        F.count("*").alias("records"),
        F.count_distinct("app_key").alias("key_count"),
        F.count_if(~F.col("valid")).alias("broken"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per load: rows, keys and broken rows."""
    return _read(spark, root, "positions").groupBy("load").agg(
        F.count("*").alias("rows"), F.count_distinct("app_key").alias("keys"), F.count_if(~F.col("valid")).alias("broken_rows")
    )


def compact(spark: SparkSession, root: str, new_root: str, settled: str) -> None:
    """Copy the store to ``new_root`` as one load without superseded records.

    ``settled`` is a dump file's path: no more rows may arrive for files before it, so of those only each
    key's newest record is kept. Later files are kept whole, as they may still turn out broken. Run it
    between loads and go on with the new root.
    """
    is_settled = F.col("dump_file") < settled
    _write(_read(spark, root, "positions").drop("load"), new_root, "positions", "compacted")
    for name, key in (("documents", "app_key"), ("games", "game_id")):
        if path_exists(spark, f"{root.rstrip('/')}/{name}"):
            versions = _usable(spark, root, name)
            _write(_newest(versions.where(is_settled), key).unionByName(versions.where(~is_settled)), new_root, name, "compacted")
