"""History over landed records: change log, point-in-time rebuild and
incremental merge of newly landed files.

The change log compares each version of a key with the previous one. A key
that appears in every dump would put all its versions into one window group,
so the comparison is split in two levels: versions are ordered inside each
(app_key, dump_file) group, and only the first version of each group is
compared with the last version of the key's previous file, taken from a
per-(key, file) summary. Bodies are compared through a SHA-256 digest of
their canonical JSON, so the second level moves digests, not bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import columns as C
from ludex.functions import json_values as J
from ludex.functions.lookups import REMOVED_MARKER
from ludex.operators.sequence import with_previous
from ludex.plans.flatten import json_number, json_string
from ludex.functions.columns import dump_day
from ludex.plans import ingest, record_store
from ludex.sources.tables import materialize, table_path


def record_change_log(records: DataFrame) -> DataFrame:
    """Versions that introduce a key ('insert') or change its content
    ('update'); columns app_key, dump_file, file_pos, body, change.

    All decisions run on a narrow index (key, file, position, digest), so
    each body is digested once and the windows shuffle no bodies; the bodies
    of the emitted versions are fetched by one join at the end. Copies of one
    position (a file landed twice) are identical, so they sit next to each
    other, compare equal and emit nothing extra.
    """
    countable = ingest.countable_records(records)
    index = countable.select(
        "app_key", "dump_file", "file_pos", F.sha2(J.canonical_json("body"), 256).alias("digest")
    )
    versions = with_previous(index, "app_key", "dump_file", "file_pos", "digest")
    change = F.when(~F.col("has_prev"), F.lit("insert")).when(
        F.col("digest") != F.col("prev_value"), F.lit("update")
    )
    emitted = versions.select("app_key", "dump_file", "file_pos", change.alias("change")).filter(
        F.col("change").isNotNull()
    )
    keys = ["app_key", "dump_file", "file_pos"]
    return (
        countable.select(*keys, "body")
        .join(emitted, keys)
        .dropDuplicates(keys)
        .select("app_key", "dump_file", "file_pos", "body", "change")
    )


def _typed_versions(records: DataFrame) -> DataFrame:
    """Countable versions with the fields the history reports compare:
    price (flatten's typing), name and owner range (JSON strings), plus the
    dump day."""
    fields = J.resolved_fields("body")
    return ingest.countable_records(records).select(
        "app_key",
        "dump_file",
        "file_pos",
        dump_day("dump_file").alias("dump_day"),
        json_number(fields["price"], "float", C.decimal_text_to_float).alias("price"),
        json_string(fields["name"]).alias("name"),
        json_string(fields["estimated_owners"]).alias("estimated_owners"),
    )


def price_change_history(records: DataFrame) -> DataFrame:
    """Versions whose price differs from the key's previous version, both
    known: app_key, dump_file, file_pos, dump_day, old_price, new_price,
    change (new minus old, as double)."""
    versions = with_previous(_typed_versions(records), "app_key", "dump_file", "file_pos", "price")
    return (
        versions.filter(
            F.col("has_prev") & F.col("price").isNotNull() & F.col("prev_value").isNotNull()
            & (F.col("price") != F.col("prev_value"))
        )
        .dropDuplicates(["app_key", "dump_file", "file_pos"])
        .select(
            "app_key",
            "dump_file",
            "file_pos",
            "dump_day",
            F.col("prev_value").alias("old_price"),
            F.col("price").alias("new_price"),
            (F.col("price").cast("double") - F.col("prev_value").cast("double")).alias("change"),
        )
    )


def delisting_log(records: DataFrame) -> DataFrame:
    """Versions in which a key's name gains the delisted marker (any letter
    case) while the previous version's name lacked it: app_key, dump_file,
    file_pos, dump_day, name."""
    marked = _typed_versions(records).withColumn(
        "delisted", F.coalesce(F.lower("name").contains(REMOVED_MARKER.lower()), F.lit(False))
    )
    versions = with_previous(marked, "app_key", "dump_file", "file_pos", "delisted")
    return (
        versions.filter(F.col("delisted") & F.col("has_prev") & ~F.col("prev_value"))
        .dropDuplicates(["app_key", "dump_file", "file_pos"])
        .select("app_key", "dump_file", "file_pos", "dump_day", "name")
    )


def owner_range_changes(records: DataFrame) -> DataFrame:
    """Versions whose owner-range text differs from the key's previous
    version, both present: app_key, dump_file, file_pos, dump_day, old_owners,
    new_owners, old_tier, new_tier and owners_change (new midpoint minus old,
    NULL unless both texts are known ranges). Shows which games moved up or
    down the audience scale between dumps."""
    versions = with_previous(_typed_versions(records), "app_key", "dump_file", "file_pos", "estimated_owners")
    known = C.owners_midpoint("estimated_owners") > 0
    prev_known = C.owners_midpoint("prev_value") > 0
    return (
        versions.filter(
            F.col("has_prev") & F.col("estimated_owners").isNotNull() & F.col("prev_value").isNotNull()
            & (F.col("estimated_owners") != F.col("prev_value"))
        )
        .dropDuplicates(["app_key", "dump_file", "file_pos"])
        .select(
            "app_key",
            "dump_file",
            "file_pos",
            "dump_day",
            F.col("prev_value").alias("old_owners"),
            F.col("estimated_owners").alias("new_owners"),
            C.owners_tier("prev_value").alias("old_tier"),
            C.owners_tier("estimated_owners").alias("new_tier"),
            F.when(known & prev_known, C.owners_midpoint("estimated_owners") - C.owners_midpoint("prev_value")).alias(
                "owners_change"
            ),
        )
    )


def latest_dump_day(records: DataFrame):
    """Scalar column: the latest dump day present."""
    return records.agg(F.max(dump_day("dump_file"))).scalar()


def catalog_as_of(records: DataFrame, day=None) -> DataFrame:
    """The raw layer as it stood after dump day ``day`` (default: the latest).

    Only rows whose file's dump day is on or before ``day`` count; landing
    time plays no part. Columns _id, doc, dump_file, file_pos.
    """
    cutoff = latest_dump_day(records) if day is None else F.lit(day).cast("date")
    return ingest.documents_with_source(records.filter(dump_day("dump_file") <= cutoff))


def write_catalog_as_of(spark: SparkSession, records: DataFrame, root: str, day=None) -> DataFrame:
    """Write the backfilled layer to ``root/raw_as_of`` (its own location)."""
    return materialize(spark, catalog_as_of(records, day), table_path(root, "raw_as_of"))


def merge_new_dumps(spark: SparkSession, records: DataFrame, root: str, cutoff=None) -> DataFrame:
    """Load the rows landed before ``cutoff`` (default: the median landing
    time) into a record store under ``root``, then merge in the later ones.

    Returns the raw documents (_id, doc). Merging reads only the new rows;
    rejects and counts are read from the store (``ludex.plans.record_store``).
    """
    if cutoff is None:
        cutoff = records.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
        early = F.unix_micros("landed_at") < F.lit(cutoff)
    else:
        early = F.col("landed_at") < F.lit(cutoff).cast("timestamp")
    record_store.add_load(records.where(early), root, "first", games=False)
    record_store.add_load(records.where(~early), root, "later", games=False)
    return record_store.documents(spark, root)
