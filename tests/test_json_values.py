"""JSON texts with repeated fields, text after the value, and numbers written in different ways."""

from __future__ import annotations

import json

import pytest

from ludex.functions import json_values as J
from ludex.operators import quality as Q
from ludex.plans import flatten, ingest, warehouse
from ludex.sources.records import RECORD_SCHEMA, read_keyed_json
from ludex.sources.tables import new_scratch_dir

VALID = ['{"a":1}', ' {"a":{"b":1,"b":2}} ', '[{"x":1,"x":{"y":1,"y":3}}]', "null", " 42 ", '"text"', "[]", '{"a":1,"a":2}', '{"é":"\\u00e9\\n"}', "1e400"]
BROKEN = ['{"a":1} x', '{"a":1}}', '{"a":1}]', '1,"v":2', "1,2", '{"a":', "", " ", "NaN", "{'a':1}", '{"a":1}{"a":2}', "1],[2", '{"a":01}']


def test_only_whole_values_are_valid(spark):
    rows = [(t, True) for t in VALID] + [(t, False) for t in BROKEN] + [(None, False)]
    found = spark.createDataFrame(rows, "body string, valid boolean").select("body", "valid", J.is_valid_json("body").alias("found")).collect()
    assert [r.body for r in found if r.valid != r.found] == []


def test_repeated_fields_keep_their_last_value(spark):
    body = '{"tags":{"Indie":1,"Indie":7},"_id":"old","n":1,"n":[{"k":1,"k":2}]}'
    row = spark.createDataFrame([(body,)], "body string").select(J.document_json("body", J.F.lit("9")).alias("doc")).first()
    assert json.loads(row.doc) == {"_id": "9", "tags": {"Indie": 7}, "n": [{"k": 2}]}


@pytest.mark.parametrize(
    ("a", "b", "same"),
    [("10", "1e1", True), ('{"p":9.90}', '{"p":9.9}', True), ('{"a":1,"b":0.0}', '{"b":0,"a":1.0}', True), ("9.99", '"9.99"', False), ("0.0001", "1e-4", True), ("[1,2]", "[2,1]", False), ('{"a":1,"a":2}', '{"a":2}', True),
     ('{"id":76561197960287930}', '{"id":76561197960287931}', False), ("[10]", "[1e1]", True), ('{"a":[{"p":1.50}]}', '{"a":[{"p":1.5}]}', True), ("[0.1]", "[0.10000000000000001]", False),
     ('{"t":{"x":1,"x":2}}', '{ "t" : {"x":2} }', True), ('{"t":{"x":1,"x":2}}', '{"t":{"x":1}}', False), ('{"t":{"b":1.0,"a":"é"}}', '{"t":{"a":"\\u00e9","b":1}}', True)],
)
def test_canonical_text_is_equal_for_equal_values(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(J.canonical_json("a").alias("a"), J.canonical_json("b").alias("b")).first()
    assert (row.a == row.b) is same and row.a is not None


def test_a_repeated_field_does_not_cost_its_file(spark):
    bodies = ['{"name":"A","tags":{"x":1,"x":2}}', '{"name":"B"}']
    rows = [("landing/catalog/2026-01-01/shard-001.json", i, None, str(i), b) for i, b in enumerate(bodies)]
    rows += [("landing/catalog/2026-01-02/shard-001.json", 0, None, "1", '{"name":"late"} x')]
    docs = ingest.ingest_documents(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    assert {r._id: json.loads(r.doc)["name"] for r in docs} == {"0": "A", "1": "B"}


def test_keyed_files_keep_repeats_and_reject_trailing_text(spark):
    folder = new_scratch_dir(spark, "dumps")
    texts = ['{"1":{"name":"A","name":"B"},"2":{"p":1},"1":{"name":"C"}}', '{"1":{"name":"A"}} x', '{"5":{"b":1,"a":"42"},"5":null}', "[1]"]
    for text in texts:
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(folder)
    files: dict[str, list] = {}
    for r in read_keyed_json(spark, folder).orderBy("dump_file", "file_pos").collect():
        files.setdefault(r.dump_file, []).append((r.app_key, json.loads(r.body) if r.app_key else None))
    assert sorted(files.values(), key=str) == sorted(
        [[("1", {"name": "B"}), ("2", {"p": 1}), ("1", {"name": "C"})], [(None, None)], [("5", {"b": 1, "a": "42"}), ("5", None)], [(None, None)]], key=str
    )


def test_json_numbers_are_typed_like_numbers(spark):
    values = [("1e10", "1e7"), ("1e-4", "1.2e7"), ("9.99", "3.7"), ('"9.99"', '"3.7"'), ('"1e3"', '"1e3"'), ("true", "9e12"), ("-0.5", "-3.7")]
    rows = [(str(i), f'{{"_id":"{i}","name":"g","price":{p},"positive":{n}}}') for i, (p, n) in enumerate(values)]
    found = {r.game_id: (r.price, r.positive) for r in flatten.flatten_documents(spark.createDataFrame(rows, "_id string, doc string")).collect()}
    expected = [(1e10, 10_000_000), (1e-4, 12_000_000), (9.99, 3), (9.99, 3), (None, None), (None, None), (-0.5, -3)]
    for i, (price, positive) in enumerate(expected):
        assert found[str(i)][0] == (None if price is None else pytest.approx(price, rel=1e-6)) and found[str(i)][1] == positive


def test_orphan_rows_are_counted_not_their_values(spark):
    tables = {"child": spark.createDataFrame([(1,), (7,), (7,), (7,), (None,)], "k int"), "parent": spark.createDataFrame([(1,)], "k int")}
    checks = [Q.Check("child", "k", "relationships", parent=("parent", "k")), Q.Check("parent", "k", "relationships", parent=("child", "k"))]
    assert {r.table_name: (r.failures, r.passed) for r in Q.quality_report(tables, checks).collect()} == {"child": (3, False), "parent": (0, True)}


def test_failing_checks_fail_the_build_and_sql_reads_the_tables(spark):
    flat = spark.createDataFrame(
        [("1", "One", ["B", "A", "A"], None, 3, 1, "0 - 20000", None), ("2", "Two", None, 1.0, 0, 0, "0 - 20000", None)],
        "game_id string, name string, genres array<string>, price float, positive int, negative int, estimated_owners string, release_date date",
    )
    root = new_scratch_dir(spark, "warehouse")
    with pytest.raises(Q.QualityCheckFailed):
        warehouse.build_warehouse(spark, flat, root)
    assert spark.read.parquet(f"{root}/quality_report.parquet").count() == 37
    assert {r.game_id: r.genre_names for r in warehouse.warehouse_sql(spark, root).collect()} == {"1": ["A", "A", "B"], "2": []}
    assert warehouse.warehouse_sql(spark, root, "SELECT count(*) AS n FROM dim_game; ").first().n == 2
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        warehouse.warehouse_sql(spark, root, "DROP TABLE dim_game")
