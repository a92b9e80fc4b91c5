"""Ingest: landed dump records to the raw document layer.

Rules, in order:

1. A dump file holding any body that is not valid JSON is broken; none of its
   rows count.
2. Identical rows (a file that landed twice) count once.
3. Per app key (exact text) the newest record wins (see ``ludex.sources.records``).
4. A key whose newest body is not a JSON object is rejected.
5. Otherwise the document is that object with ``_id`` set to the app key; a
   repeated field keeps its last value.

The newest record per key is a ``max`` over (dump_file, file_pos, body). The
aggregate runs partially on the map side, so a hot key that holds a large
share of all rows is reduced to one row per map partition before the shuffle.
Only the winning bodies are parsed a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import json_values as J
from ludex.functions.columns import dump_day
from ludex.sources.tables import materialize, new_scratch_dir, remove_own_scratch, replace_table, table_path


def broken_files(records: DataFrame) -> DataFrame:
    """Distinct dump files that hold a body that is not valid JSON."""
    return records.filter(~J.is_valid_json("body")).select("dump_file").distinct()


def countable_records(records: DataFrame) -> DataFrame:
    """Records outside broken files.

    The broken-file list is an aggregate with one row per broken file; the
    planner broadcasts it when its measured size is small and shuffles
    otherwise.
    """
    return records.join(broken_files(records), "dump_file", "left_anti")


def without_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records outside a stored list of files, whose size the planner knows."""
    return records.join(files, "dump_file", "left_anti")


def newest_per_key(records: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per app key with its newest countable record.

    Columns: app_key, dump_file, file_pos, body and, with ``with_versions``,
    the number of distinct (dump_file, file_pos) rows of the key.
    """
    return newest_of(countable_records(records), with_versions)


def newest_of(usable: DataFrame, with_versions: bool = False) -> DataFrame:
    """``newest_per_key`` over records already free of broken files."""
    newest = usable.groupBy("app_key").agg(F.max(F.struct("dump_file", "file_pos", "body")).alias("newest"))
    newest = newest.select("app_key", "newest.dump_file", "newest.file_pos", "newest.body")
    if not with_versions:
        return newest
    # counted apart, so that only the newest body of each key is shuffled
    positions = usable.select("app_key", "dump_file", "file_pos").distinct()
    return newest.join(positions.groupBy("app_key").agg(F.count("*").alias("versions")), "app_key")


def latest_keyed_records(records: DataFrame) -> DataFrame:
    return newest_per_key(records, with_versions=True)


def _with_kind(newest: DataFrame) -> DataFrame:
    # Broken files are gone, so every body here is valid JSON.
    return newest.withColumn("kind", J.kind_of_valid("body"))


def documents_with_source(records: DataFrame) -> DataFrame:
    """Raw documents plus the position of the record each came from:
    _id, doc, dump_file, file_pos."""
    newest = _with_kind(newest_per_key(records)).filter(F.col("kind") == "object")
    return newest.withColumn("whole", J.whole_value("body")).select(
        F.col("app_key").alias("_id"),
        J.document_json("body", "app_key", "whole").alias("doc"),
        "dump_file",
        "file_pos",
    )


def ingest_documents(records: DataFrame) -> DataFrame:
    """The raw document layer (_id, doc) for a set of landed records."""
    return documents_with_source(records).select("_id", "doc")


def raw_load_rejects(records: DataFrame) -> DataFrame:
    """Broken files and app keys whose newest record is not an object.

    Columns: reason ('broken_file' or 'not_object'), dump_file, app_key, body.
    """
    spark = records.sparkSession
    broken = materialize(spark, broken_files(records), new_scratch_dir(spark, "broken-files"))
    files = broken.select(
        F.lit("broken_file").alias("reason"),
        "dump_file",
        F.lit(None).cast("string").alias("app_key"),
        F.lit(None).cast("string").alias("body"),
    )
    keys = (
        _with_kind(newest_of(without_files(records, broken)))
        .filter(F.col("kind") != "object")
        .select(F.lit("not_object").alias("reason"), "dump_file", "app_key", "body")
    )
    return files.unionByName(keys)


def dump_file_validation(records: DataFrame) -> DataFrame:
    """One row per landed file: sizes, keys, broken and non-object bodies,
    copies and first landing time; ``valid`` when nothing is broken.

    Each body is classified once, then positions are collapsed (copies of a
    position are identical), and the file summary is built from positions.
    """
    kinds = records.select(
        "dump_file",
        "file_pos",
        "app_key",
        "landed_at",
        J.json_kind("body").alias("kind"),
    )
    positions = kinds.groupBy("dump_file", "file_pos").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("app_key").alias("app_key"),
        F.max(F.col("kind") == "broken").alias("broken"),
        F.max(~F.col("kind").isin("broken", "object")).alias("not_object"),
        F.min("landed_at").alias("first_landed"),
    )
    per_file = positions.groupBy("dump_file").agg(
        F.sum("copies").cast("long").alias("row_total"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min("copies").alias("min_copies"),
        F.max("copies").alias("max_copies"),
        F.count_if("broken").cast("long").alias("broken"),
        F.count_if("not_object").cast("long").alias("not_object"),
        F.min("first_landed").alias("first_landed"),
    )
    keys = (
        positions.groupBy("dump_file", "app_key")
        .agg(F.count(F.lit(1)).alias("positions"))
        .groupBy("dump_file")
        .agg(
            F.count(F.lit(1)).cast("long").alias("key_count"),
            F.count_if(F.col("positions") >= 2).cast("long").alias("repeated_keys"),
        )
    )
    return per_file.join(keys, "dump_file").select(
        "dump_file",
        dump_day("dump_file").alias("dump_day"),
        "row_total",
        "records",
        F.when(F.col("min_copies") == F.col("max_copies"), F.col("min_copies")).cast("long").alias("copies"),
        "key_count",
        "repeated_keys",
        "broken",
        "not_object",
        "first_landed",
        (F.col("broken") == 0).alias("valid"),
    )


def document_field_profile(docs: DataFrame) -> DataFrame:
    """(field_name, value_kind, records) over raw documents (_id, doc)."""
    fields = docs.select(F.explode(F.from_json("doc", J.FIELDS_TYPE)).alias("field_name", "value"))
    return fields.groupBy("field_name", J.variant_kind("value").alias("value_kind")).agg(
        F.count(F.lit(1)).cast("long").alias("records")
    )


def approx_daily_key_counts(records: DataFrame) -> DataFrame:
    """Rows landed and approximate distinct app keys per dump day, from a
    mergeable sketch per day (days can be combined without a rescan)."""
    from ludex.plans.market import approx_distinct

    return records.groupBy(dump_day("dump_file").alias("dump_day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows_landed"),
        approx_distinct("app_key").alias("distinct_keys"),
    )


def ingest_catalog_dump(
    spark: SparkSession, records: DataFrame, root: str
) -> DataFrame:
    """Replace the raw layer under ``root`` from landed records.

    Writes ``raw_documents`` (replaced whole, only after the new content is
    fully computed), ``raw_rejects`` with reasons and ``ingest_audit`` with
    counts of source rows, loaded documents and rejects. Returns the stored
    documents (_id, doc).

    The broken-file list and the newest record per key are each computed
    once and stored in a run-private folder; documents and rejects both read
    the stored newest records, so the source is scanned twice in all (once
    to find broken files, once to pick the newest records).
    """
    scratch = new_scratch_dir(spark, "ingest")
    try:
        broken = materialize(spark, broken_files(records), f"{scratch}/broken_files")
        newest = materialize(
            spark, _with_kind(newest_of(without_files(records, broken))), f"{scratch}/newest"
        )
        docs = newest.filter(F.col("kind") == "object").withColumn("whole", J.whole_value("body")).select(
            F.col("app_key").alias("_id"), J.document_json("body", "app_key", "whole").alias("doc")
        )
        raw = replace_table(spark, docs, table_path(root, "raw_documents"))
        rejects = broken.select(
            F.lit("broken_file").alias("reason"),
            "dump_file",
            F.lit(None).cast("string").alias("app_key"),
            F.lit(None).cast("string").alias("body"),
        ).unionByName(
            newest.filter(F.col("kind") != "object").select(
                F.lit("not_object").alias("reason"), "dump_file", "app_key", "body"
            )
        )
        rejects = materialize(spark, rejects, table_path(root, "raw_rejects"))
        audit = (
            records.agg(F.count(F.lit(1)).alias("n")).select(F.lit("source_records").alias("stage"), "n")
            .unionByName(raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit("raw_documents").alias("stage"), "n"))
            .unionByName(
                rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).select(F.col("reason").alias("stage"), "n")
            )
            .select("stage", F.col("n").cast("long").alias("row_count"))
        )
        materialize(spark, audit, table_path(root, "ingest_audit"))
    finally:
        remove_own_scratch(spark, scratch)
    return raw
