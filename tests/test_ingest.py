"""Ingest of landed records: newest record per key, rejects, documents,
file validation, change history, point-in-time rebuild and merges."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from ludex.plans import history, ingest, record_store
from ludex.sources.tables import read_replaced, table_path
from tests import records_fixture as R


def test_latest_keyed_records(spark):
    got = {r.app_key: ((r.dump_file, r.file_pos), r.body, r.versions)
           for r in ingest.latest_keyed_records(R.records_df(spark)).collect()}
    assert got == R.newest()
    # A file that landed twice counts once; the broken file counts not at all.
    assert got["100"][2] == 4
    assert got["200"][0] == (R.F2, 4)


def test_documents(spark):
    docs = {r._id: json.loads(r.doc) for r in ingest.ingest_documents(R.records_df(spark)).collect()}
    assert docs == R.expected_documents()
    assert docs["500"]["_id"] == "500"
    assert docs["600"]["name"] == "Second"
    assert "0123" in docs and "123" in docs
    assert docs["700"]["name"] == "Café"
    # 400's newest record is a number, 800 a string, 900 a list: rejected,
    # even though older object records exist.
    assert not {"400", "800", "900"} & set(docs)
    # 300's older record was null, its newest is an object: loaded.
    assert docs["300"]["name"] == "Gamma back"
    # The late file of an older dump does not override newer data.
    assert docs["100"]["price"] == "4.99"
    assert docs["1100"]["name"] == "Only in late file"


def test_rejects(spark):
    got = {tuple(r) for r in ingest.raw_load_rejects(R.records_df(spark)).collect()}
    assert got == {
        ("broken_file", R.BROKEN, None, None),
        ("not_object", R.F2, "400", "42"),
        ("not_object", R.F3, "800", '"delisted"'),
        ("not_object", R.F3, "900", "[]"),
    }


def test_dump_file_validation(spark):
    rows = {r.dump_file: r for r in ingest.dump_file_validation(R.records_df(spark)).collect()}
    f2 = rows[R.F2]
    assert (f2.row_total, f2.records, f2.copies, f2.key_count, f2.repeated_keys) == (16, 8, 2, 7, 1)
    assert (f2.broken, f2.not_object, f2.valid) == (0, 1, True)
    assert rows[R.BROKEN].broken == 1 and rows[R.BROKEN].valid is False
    assert str(rows[R.F1].dump_day) == "2026-01-01"


def test_record_change_log(spark):
    got = [(r.app_key, r.dump_file, r.file_pos, r.change) for r in history.record_change_log(R.records_df(spark)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == R.expected_change_log()
    # Reordered fields with the same values are not a change.
    assert ("100", R.F3, 0, "update") not in set(got)


def test_catalog_as_of(spark):
    records = R.records_df(spark)
    latest = {r._id: json.loads(r.doc) for r in history.catalog_as_of(records).collect()}
    assert latest == R.expected_documents()
    first_day = {r._id: (json.loads(r.doc), r.dump_file) for r in history.catalog_as_of(records, "2026-01-01").collect()}
    # The late file belongs to an older dump day, so it counts here.
    assert first_day["100"][0]["name"] == "Alpha"
    assert first_day["1100"][1] == R.LATE_OLD
    assert "300" not in first_day


def test_merge_equals_full_ingest_for_any_cutoff(spark, out_dir):
    records = R.records_df(spark)
    expected = R.expected_documents()
    for i, cutoff in enumerate(["2026-01-01 12:00:00", "2026-01-03 12:00:00", "2026-01-05 12:00:00", None]):
        root = f"{out_dir}/merge{i}"
        got = {r._id: json.loads(r.doc) for r in history.merge_new_dumps(spark, records, root, cutoff).collect()}
        assert got == expected, cutoff
        record_store.add_load(records, root, "again", games=False)
        again = {r._id: json.loads(r.doc) for r in record_store.documents(spark, root).collect()}
        assert again == expected


def test_ingest_writes_layer_and_audit(spark, out_dir):
    raw = ingest.ingest_catalog_dump(spark, R.records_df(spark), out_dir)
    assert raw.count() == len(R.expected_documents())
    audit = {r.stage: r.row_count for r in spark.read.parquet(table_path(out_dir, "ingest_audit")).collect()}
    assert audit == {"source_records": len(R.RECORDS), "raw_documents": len(R.expected_documents()),
                     "broken_file": 1, "not_object": 3}
    # A failing run leaves the stored layer as it was.
    bad = R.records_df(spark).withColumn("file_pos", F.lit("x").cast("long") / F.lit(0))
    try:
        ingest.ingest_catalog_dump(spark, bad.withColumn("file_pos", F.raise_error("stop")), out_dir)
    except Exception:
        pass
    assert read_replaced(spark, table_path(out_dir, "raw_documents")).count() == len(R.expected_documents())


def test_document_field_profile(spark):
    docs = ingest.ingest_documents(R.records_df(spark))
    got = {(r.field_name, r.value_kind): r.records for r in ingest.document_field_profile(docs).collect()}
    assert got[("_id", "string")] == len(R.expected_documents())
    assert got[("tags", "object")] == 1
    assert got[("screenshots", "array")] == 1
    assert got[("price", "number")] >= 1 and got[("price", "string")] == 1


def test_price_change_history(spark):
    got = [(r.app_key, r.dump_file, r.file_pos, round(r.old_price, 2), round(r.new_price, 2), round(r.change, 2))
           for r in history.price_change_history(R.records_df(spark)).collect()]
    # 9.99 as a number, then "4.99" as text: a change; the reordered copy on
    # the third day keeps the price, so it is not one.
    assert got == [("100", R.F2, 0, 9.99, 4.99, -5.0)]


def test_delisting_log(spark):
    rows = [
        (R.F1, 0, R._t(1), "1", R.game("Kept")),
        (R.F1, 1, R._t(1), "2", R.game("Gone (Removed from steam store)")),
        (R.F2, 0, R._t(2), "1", R.game("Kept (REMOVED FROM STEAM STORE)")),
        (R.F2, 1, R._t(2), "2", R.game("Gone (removed from steam store)")),
        (R.F3, 0, R._t(3), "1", R.game("Kept (Removed from steam store)")),
    ]
    got = [(r.app_key, r.dump_file, str(r.dump_day)) for r in history.delisting_log(R.records_df(spark, rows)).collect()]
    assert got == [("1", R.F2, "2026-01-02")]


def test_previous_value_across_files(spark):
    from ludex.operators.sequence import with_previous

    rows = [("k", "f1", 0, 1), ("k", "f1", 1, 2), ("k", "f2", 0, 3), ("k", "f3", 5, 4), ("j", "f2", 0, 9)]
    df = spark.createDataFrame(rows, "key string, file string, pos long, v int")
    got = sorted((r.key, r.file, r.pos, r.prev_value, r.has_prev) for r in
                 with_previous(df, "key", "file", "pos", "v").collect())
    assert got == [("j", "f2", 0, None, False), ("k", "f1", 0, None, False), ("k", "f1", 1, 1, True),
                   ("k", "f2", 0, 2, True), ("k", "f3", 5, 3, True)]


def test_owner_range_changes(spark):
    rows = [
        (R.F1, 0, R._t(1), "1", R.game("A", estimated_owners="0 - 20000")),
        (R.F1, 1, R._t(1), "2", R.game("B", estimated_owners="0 - 0")),
        (R.F2, 0, R._t(2), "1", R.game("A", estimated_owners="50000 - 100000")),
        (R.F2, 1, R._t(2), "2", R.game("B", estimated_owners="0 - 20000")),
        (R.F2, 2, R._t(2), "3", R.game("C", estimated_owners=None)),
        (R.F3, 0, R._t(3), "1", R.game("A", estimated_owners="20000 - 50000")),
        (R.F3, 1, R._t(3), "2", R.game("B", estimated_owners="0 - 20000")),
        (R.F3, 2, R._t(3), "3", R.game("C", estimated_owners="0 - 20000")),
    ]
    got = sorted(
        (r.app_key, r.dump_file, r.old_owners, r.new_owners, r.old_tier, r.new_tier, r.owners_change)
        for r in history.owner_range_changes(R.records_df(spark, rows)).collect()
    )
    # A key's first version and a move from a missing range are no changes;
    # the no-data range has no midpoint, so its change is NULL.
    assert got == [
        ("1", R.F2, "0 - 20000", "50000 - 100000", 2, 4, 65000),
        ("1", R.F3, "50000 - 100000", "20000 - 50000", 4, 3, -40000),
        ("2", R.F2, "0 - 0", "0 - 20000", 1, 2, None),
    ]


def test_owner_range_changes_match_brute_force(spark):
    from itertools import groupby

    from tests.conftest import data_root

    records = spark.read.parquet(os.path.join(data_root(), "sf0.01", "catalog_records.parquet"))
    got = sorted(
        (r.app_key, r.dump_file, r.file_pos, r.old_owners, r.new_owners)
        for r in history.owner_range_changes(records).collect()
    )
    def owners_of(body):
        value = json.loads(body)
        owners = value.get("estimated_owners") if isinstance(value, dict) else None
        return owners if isinstance(owners, str) else None

    countable = {(r.app_key, r.dump_file, r.file_pos, owners_of(r.body)) for r in (
        ingest.countable_records(records).select("app_key", "dump_file", "file_pos", "body").collect()
    )}
    expected = []
    for key, versions in groupby(sorted(countable, key=lambda v: (v[0], v[1], v[2])), key=lambda v: v[0]):
        prev = None
        for i, (_, dump_file, pos, owners) in enumerate(versions):
            if i and owners is not None and prev is not None and owners != prev:
                expected.append((key, dump_file, pos, prev, owners))
            prev = owners
    assert json.dumps(got) == json.dumps(sorted(expected))
