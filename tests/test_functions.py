"""Column rules: lenient typing, dates, price bands, owner ranges, labels,
JSON kinds and dense keys."""

from __future__ import annotations

import datetime


from ludex.functions import columns as C
from ludex.functions import json_values as J
from ludex.functions.lookups import owner_ranges
from ludex.operators.keys import dense_key


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_decimal_text(spark):
    df = one_col(spark, ["2.5", "x", "$4.99", "", " 3 ", "-1", "3.7", "-3.7", "2147483648", "1e5", None, ".5"])
    got = [(r.f, r.i) for r in df.select(C.decimal_text_to_float("v").alias("f"), C.decimal_text_to_int("v").alias("i")).collect()]
    assert got == [(2.5, 2), (None, None), (None, None), (None, None), (3.0, 3), (-1.0, -1), (3.700000047683716, 3),
                   (-3.700000047683716, -3), (2147483648.0, None), (None, None), (None, None), (0.5, 0)]


def test_release_dates(spark):
    texts = ["Oct 21, 2008", "Oct 1, 2008", "Oct 2008", " Oct 1, 2008", "2008-10-01", "Feb 30, 2020",
             "1 Oct, 2008", "Coming soon", "", None]
    got = [r.d for r in one_col(spark, texts).select(C.parse_release_date("v").alias("d")).collect()]
    assert got == [datetime.date(2008, 10, 21), datetime.date(2008, 10, 1)] + [None] * 8


def test_price_bands(spark):
    prices = [0.0, 0.01, 5.0, 5.01, 10.0, 20.0, 30.0, 60.0, 60.01, -1.0, None]
    got = [r.b[0] for r in one_col(spark, prices, "float").select(C.price_bucket("v").alias("b")).collect()]
    assert got == ["①", "②", "②", "③", "③", "④", "⑤", "⑥", "⑦", "②", "⑦"]


def test_owner_lookups(spark):
    texts = [t for t, _, _ in owner_ranges()] + ["0 - 0", "20,000 - 50,000", "200000000 - 500000000", None]
    got = [(r.t, r.m) for r in one_col(spark, texts).select(
        C.owners_tier("v").alias("t"), C.owners_midpoint("v").alias("m")).collect()]
    assert got[:5] == [(2, 10000), (3, 35000), (4, 75000), (5, 150000), (5, 350000)]
    assert got[5:13] == [(6, m) for m in [750000, 1500000, 3500000, 7500000, 15000000, 35000000, 75000000, 150000000]]
    assert got[13:] == [(1, 0)] * 4


def test_rounding_is_half_away_from_zero(spark):
    df = one_col(spark, [0.25, -0.25, 2.5, 71.66666, 1.005], "double")
    got = [(r.a, r.b) for r in df.select(C.round_half_away("v", 1).alias("a"), C.round_half_away("v", 0).alias("b")).collect()]
    assert got == [(0.3, 0.0), (-0.3, -0.0), (2.5, 3.0), (71.7, 72.0), (1.0, 1.0)]


def test_label_text_round_trip(spark):
    df = spark.createDataFrame([(["A", None, "B"],), ([],), (None,), (["x,y"],)], "g array<string>")
    got = [(r.t, r.b) for r in df.select(C.labels_text("g").alias("t")).select("t", C.labels_from_text("t").alias("b")).collect()]
    assert got == [("A,B", ["A", "B"]), ("", [""]), (None, None), ("x,y", ["x", "y"])]


def test_json_kinds(spark):
    bodies = ['{"a":1}', '{"a":1,"a":2}', "null", "42", '"s"', "[1]", "true", '{"a":', "", "{'a':1}"]
    got = [r.k for r in one_col(spark, bodies).select(J.json_kind("v").alias("k")).collect()]
    assert got == ["object", "object", "null", "number", "string", "array", "boolean", "broken", "broken", "broken"]


def test_canonical_json_ignores_order_and_spacing(spark):
    bodies = ['{"b": 1, "a": [1, {"y": 2, "x": "\\u00e9"}]}', '{"a":[1,{"x":"é","y":2}],"b":1}',
              '{"a":[1,{"x":"é","y":2}],"b":0,"b":1}', '{"a":[1,{"x":"é","y":2}],"b":"1"}']
    got = [r.c for r in one_col(spark, bodies).select(J.canonical_json("v").alias("c")).collect()]
    assert got[0] == got[1] == got[2] != got[3]


def test_dense_key_is_dense_ordered_and_spread(spark):
    ids = [str(i) for i in range(1, 2001)]
    df = spark.createDataFrame([(i,) for i in ids], "game_id string").repartition(7)
    keyed = dense_key(df, "game_id", "k", num_partitions=5)
    got = [(r.game_id, r.k) for r in keyed.collect()]
    assert sorted(got, key=lambda x: x[1]) == list(zip(sorted(ids), range(1, len(ids) + 1)))
    assert keyed.rdd.getNumPartitions() > 1


def test_scan_pushes_filters_and_prunes_columns(spark, sf001):
    from ludex import jobs

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = jobs.price_points(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    for f in ["Not(EqualTo(estimated_owners,0 - 0))", "GreaterThan(price,0.0)", "LessThanOrEqual(price,60.0)"]:
        assert f in pushed
    assert "genres" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    from ludex.plans import market, staging, star
    from ludex.sources.tables import read_table

    flat = read_table(spark, sf001, "game_flat")
    results = []
    for parts in (1, 13):
        stg = staging.stage_games(flat.repartition(parts))
        fact = sorted(tuple(r) for r in star.fact_game_stats(stg).collect())
        genres = sorted(tuple(r) for r in star.dim_genre(stg).collect())
        trend = sorted(tuple(r) for r in market.genre_trend(stg).collect())
        results.append((fact, genres, trend))
    assert results[0] == results[1]
    fact_ids = [r[0] for r in results[0][0]]
    assert sorted(fact_ids) == list(range(1, len(fact_ids) + 1))
