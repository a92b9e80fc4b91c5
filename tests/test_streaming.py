"""The landing stream and its record store against the batch ingest, with files that split dump files across
micro-batches, a broken row arriving after the rest of its file, and a restart from the checkpoint."""

from __future__ import annotations

import json

import pytest

from ludex.functions import json_values as J
from ludex.plans import flatten, ingest, record_store
from ludex.sources.records import RECORD_SCHEMA
from ludex.streaming.landing import LandingStream, genre_counts
from tests import records_fixture as R


def _land(spark, rows, folder):
    R.records_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _check(spark, store):
    """The store holds what the batch jobs make of all records."""
    got = {r._id: json.loads(r.doc) for r in record_store.documents(spark, store).collect()}
    assert got == R.expected_documents()
    batch_flat = flatten.flatten_documents(ingest.ingest_documents(R.records_df(spark)))
    assert sorted(map(tuple, record_store.games(spark, store).collect())) == sorted(map(tuple, batch_flat.collect()))
    assert {r.genre_name: r.game_count for r in genre_counts(spark, store).collect()} == {"Indie": 6}
    audit = {r.dump_file: (r.row_total, r.records, r.key_count, r.broken) for r in record_store.file_audit(spark, store).collect()}
    assert audit[R.F2] == (16, 8, 7, 0) and audit[R.BROKEN] == (2, 2, 2, 1)
    rejects = {(r.reason, r.app_key) for r in record_store.rejects(spark, store).collect()}
    assert rejects == {("broken_file", None), ("not_object", "400"), ("not_object", "800"), ("not_object", "900")}


def test_stream_matches_batch_and_survives_restart(spark, out_dir):
    landing, store, checkpoint = (f"{out_dir}/{name}" for name in ("landing", "store", "checkpoint"))
    ordered = sorted(R.RECORDS, key=lambda r: (r[2], r[0], r[1]))
    # The broken file's valid row lands in the first batch, where it becomes
    # key 100's newest record; its broken row arrives in the next batch.
    cut = next(i for i, r in enumerate(ordered) if r[0] == R.BROKEN) + 1
    assert ordered[cut - 1][3] == "100" and ordered[cut][0] == R.BROKEN
    for rows in (ordered[:cut], ordered[cut : cut + 5], ordered[cut + 5 :]):
        _land(spark, rows, landing)
        LandingStream(spark, landing, store, checkpoint, max_files_per_trigger=1).run_until_caught_up()
    _check(spark, store)
    counts = record_store.load_counts(spark, store).collect()
    assert sum(r.rows for r in counts) == len(R.RECORDS) and sum(r.broken_rows for r in counts) == 1 and len(counts) == 3

    for settled in ("", R.F3, "z"):
        record_store.compact(spark, store, f"{store}-{settled.replace('/', '-')}", settled)
        _check(spark, f"{store}-{settled.replace('/', '-')}")


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_a_stopped_batch_is_repaired_when_it_runs_again(spark, out_dir, monkeypatch, writes):
    """The second batch shows the file of the first to be broken; it stops after some of its writes."""
    file = "landing/catalog/2026-01-0{}/shard-001.json"
    # made-up records; one body is cut short
    first = [(file.format(1), 0, None, "1", '{"name":"old"}'), (file.format(2), 0, None, "1", '{"name":"broken"}'), (file.format(2), 1, None, "2", '{"name":"broken"}')]
    second = [(file.format(2), 2, None, "3", '{"name":'), (file.format(3), 0, None, "4", '{"name":"new"}')]
    stream = LandingStream(spark, "unused", out_dir, "unused")
    stream.process_batch(spark.createDataFrame(first, RECORD_SCHEMA), 0)
    batch, write, done = spark.createDataFrame(second, RECORD_SCHEMA), record_store._write, []

    def stopping(*args):
        if len(done) == writes:
            raise OSError("stopped")
        done.append(args)
        write(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(record_store, "_write", stopping)
        stream.process_batch(batch, 1)
    stream.process_batch(batch, 1)
    assert {r._id: json.loads(r.doc)["name"] for r in record_store.documents(spark, out_dir).collect()} == {"1": "old", "4": "new"}
    assert {r.game_id: r.name for r in record_store.games(spark, out_dir).collect()} == {"1": "old", "4": "new"}


def test_a_load_parses_each_body_once_for_its_documents(spark, out_dir, monkeypatch):
    plans, write = {}, record_store._write

    def noting(df, root, name, load):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, root, name, load)

    monkeypatch.setattr(record_store, "_write", noting)
    record_store.add_load(R.records_df(spark), out_dir, "all")
    assert plans["documents"].count(f',"{J.END}"]') == 1
