"""Sources and sinks: keyed-JSON dump files, document collections, table
replacement."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ludex.plans import flatten, ingest
from ludex.sources import documents, records
from ludex.sources.tables import read_replaced, replace_table, table_path


def test_keyed_json_files_to_documents(spark, out_dir):
    folder = f"{out_dir}/dumps".removeprefix("file:")
    os.makedirs(folder)
    # Made-up dump files: one object per file, keyed by app id.
    with open(os.path.join(folder, "2026-01-01.json"), "w") as fh:
        fh.write('{"10": {"name": "Alpha", "price": 9.99, "_id": "x"}, "11": null, "10": {"name": "Alpha 2"}}')
    with open(os.path.join(folder, "2026-01-02.json"), "w") as fh:
        fh.write('{"12": {"name": "Caf\\u00e9", "genres": ["Indie"], "screenshots": {"n": 1}}, "13": [1, 2]}')
    with open(os.path.join(folder, "2026-01-03.json"), "w") as fh:
        fh.write('{"14": {"name": "cut short"')
    rows = records.read_keyed_json(spark, folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.dump_file), []).append(r)
    first = sorted(by_file["2026-01-01.json"], key=lambda r: r.file_pos)
    assert [(r.file_pos, r.app_key) for r in first] == [(0, "10"), (1, "11"), (2, "10")]
    assert json.loads(first[0].body) == {"name": "Alpha", "price": 9.99, "_id": "x"}
    assert first[1].body == "null"
    broken = by_file["2026-01-03.json"]
    assert len(broken) == 1 and broken[0].app_key is None
    docs = {r._id: json.loads(r.doc) for r in ingest.ingest_documents(records.read_keyed_json(spark, folder)).collect()}
    assert docs == {"10": {"_id": "10", "name": "Alpha 2"},
                    "12": {"_id": "12", "name": "Café", "genres": ["Indie"], "screenshots": {"n": 1}}}


def test_document_collections_round_trip(spark, out_dir):
    raw = spark.createDataFrame(
        [("1", '{"_id": "1", "name": "A", "price": 4.99, "positive": "3.7", "genres": ["X"]}'),
         ("2", '{"_id": "2", "name": "B", "price": "x"}')],
        "_id string, doc string",
    )
    view = documents.documents_as_text_fields(raw)
    assert {r._id: (r.price, r.positive) for r in view.collect()} == {"1": ("4.99", "3.7"), "2": ("x", None)}
    flat = flatten.flatten_games(view)
    assert {r.game_id: (r.price, r.positive) for r in flat.collect()} == {"1": (4.989999771118164, 3), "2": (None, None)}
    path = f"{out_dir}/docs"
    documents.write_documents(view, path, "json")
    back = documents.read_documents(spark, path, "json", schema="_id string, name string, price string")
    assert sorted((r._id, r.price) for r in back.collect()) == [("1", "4.99"), ("2", "x")]


def test_replace_keeps_old_table_when_the_new_one_fails(spark, out_dir):
    path = table_path(out_dir, "t")
    with pytest.raises(FileNotFoundError):
        read_replaced(spark, path)
    for rows in (5, 7, 2):
        assert replace_table(spark, spark.range(rows), path).count() == rows
        # some tasks finish, one fails: nothing of the new version may show
        late = F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("boom")))
        for _ in range(2):
            with pytest.raises(PySparkException, match="boom"):
                replace_table(spark, spark.range(0, 100, 1, 8).select(late.alias("id")), path)
            assert read_replaced(spark, path).count() == rows
    grown = read_replaced(spark, path).union(spark.range(1))
    assert replace_table(spark, grown, path).count() == read_replaced(spark, path).count() == 3
