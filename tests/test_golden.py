"""A 14-game hand-made catalogue taken through flatten, staging, the star
schema, the reports and the quality checks, with results worked out by hand.

Names and ids are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludex.plans import flatten, market, staging, star, warehouse

DOCS = [
    ("10", "Alpha", ["Action", "Indie"], "9.99", "90", "10", "20000 - 50000", "Oct 21, 2008"),
    ("100", "Beta", ["Indie"], "9.99", "5", "5", "0 - 20000", "Jan 1, 2000"),
    ("9", "Gamma", ["Action", "Action"], "9.99", "30", "10", "100000 - 200000", "Dec 31, 2024"),
    ("20", "Delta", ["RPG", ""], "0", "8", "2", "500000 - 1000000", "Jan 1, 2025"),
    ("21", "Epsilon", [], "5", "6", "4", "50000 - 100000", "Mar 5, 2015"),
    ("22", "Zeta", None, "60", "9", "0", "0 - 20000", "Mar 5, 2015"),
    ("23", "Eta", ["indie"], "69.99", "10", "10", "200000000 - 500000000", "Dec 31, 1999"),
    ("24", "Theta", ["RPG"], None, "20", "0", "0 - 20000", "Oct 2008"),
    ("25", "", ["Indie"], "0.99", "0", "0", "0 - 20000", "Oct 1, 2008"),
    ("30", None, ["Gone"], "1", "1", "1", "0 - 20000", "Jan 1, 2010"),
    ("31", "Old (Removed from steam store)", ["Gone"], "1", "1", "1", "0 - 20000", "Jan 1, 2010"),
    ("32", "Older (REMOVED FROM STEAM STORE)", ["Gone"], "1", "1", "1", "0 - 20000", "Jan 1, 2010"),
    ("33", "Iota", ["Gone"], "1", "1", "1", "0 - 0", "Jan 1, 2010"),
    ("34", "Kappa", ["Gone"], "1", "1", "1", None, "Jan 1, 2010"),
]
SCHEMA = ("_id string, name string, genres array<string>, price string, positive string, "
          "negative string, estimated_owners string, release_date string")


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    from ludex.sources.tables import new_scratch_dir

    docs = spark.createDataFrame(DOCS, SCHEMA)
    flat = flatten.flatten_games(docs)
    root = new_scratch_dir(spark, "golden")
    tables = warehouse.write_warehouse(spark, flat, root)
    report = warehouse.run_quality_report(spark, tables, root, fail_on_error=False)
    return {"docs": docs, "flat": flat, "tables": tables, "report": report, "stg": tables["stg_game"], "root": root}


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_row_counts(built):
    t = built["tables"]
    assert built["flat"].count() == 12
    counts = {name: t[name].count() for name in t}
    assert counts == {"stg_game": 9, "dim_game": 9, "dim_genre": 4, "dim_owners_tier": 6,
                      "bridge_game_genre": 9, "fact_game_stats": 9}


def test_keys(built):
    t = built["tables"]
    assert rows(t["dim_genre"], "genre_id", "genre_name") == [(1, "Action"), (2, "Indie"), (3, "RPG"), (4, "indie")]
    assert rows(t["bridge_game_genre"], "game_id", "genre_id") == sorted(
        [("10", 1), ("10", 2), ("100", 2), ("9", 1), ("9", 1), ("20", 3), ("23", 4), ("24", 3), ("25", 2)])
    assert rows(t["fact_game_stats"], "fact_id", "game_id", "tier_id") == [
        (1, "10", 3), (2, "100", 2), (3, "20", 6), (4, "21", 4), (5, "22", 2), (6, "23", 1),
        (7, "24", 2), (8, "25", 2), (9, "9", 5)]


def test_reports(built):
    stg = built["stg"]
    assert [tuple(r) for r in market.catalog_kpis(stg).collect()] == [(9, 4, 219, 23.71)]
    trend = market.genre_trend(stg)
    assert [tuple(r) for r in trend.collect()] == [
        ("Action", 2008, 1), ("Action", 2024, 1), ("Indie", 2000, 1), ("Indie", 2008, 2)]
    assert [tuple(r) for r in market.genre_leaderboard(trend).collect()] == [(1, "Indie", 3), (2, "Action", 2)]
    pp = [(round(r.price, 2), r.positive_rate_pct, r.avg_owners, r.game_count) for r in market.price_points(stg).collect()]
    assert pp == [(9.99, 71.7, 65000.0, 3)]
    bands = [tuple(r) for r in market.price_bands(stg).collect()]
    assert bands == [("① Free (= $0)", 1, 80.0, 750000.0), ("② $0.01 – $5", 1, 60.0, 75000.0),
                     ("③ $5 – $10", 3, 71.7, 65000.0), ("⑦ > $60", 2, 75.0, 5000.0)]
    demand = [tuple(r) for r in market.genre_demand(stg).collect()]
    assert demand == [("RPG", 760000, 2, 380000.0), ("Action", 335000, 2, 111667.0),
                      ("Indie", 55000, 3, 18333.0), ("indie", 0, 1, 0.0)]
    assert market.supply_demand(stg).count() == 0
    assert [tuple(r) for r in market.supply_demand(stg, min_games=3).collect()] == [("Indie", 3, 55000)]


def test_quality_report_finds_the_six_failures(built):
    report = built["report"].collect()
    assert len(report) == 37
    failed = sorted((r.table_name, r.column_name, r.check_name, r.failures) for r in report if not r.passed)
    assert failed == [
        ("dim_game", "price", "not_null", 1), ("dim_game", "release_year", "not_null", 1),
        ("stg_game", "estimated_owners", "accepted_values", 1), ("stg_game", "price", "not_null", 1),
        ("stg_game", "release_date", "not_null", 1), ("stg_game", "release_year", "not_null", 1)]


def test_checks_see_duplicates_and_orphans(spark):
    from ludex.operators import quality as Q

    keys = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert Q.unique_violations(keys, "k").collect()[0]["occurrences"] == 3
    assert Q.unique_violations(keys, "k").count() == 1
    child = spark.createDataFrame([("x",), ("x",), (None,), ("b",)], "k string")
    orphans = Q.relationship_violations(child, "k", keys, "k").collect()
    assert [(r.value, r.failures) for r in orphans] == [("x", 2)]


def test_staging_rejects_partition_the_flat_layer(built):
    flat = built["flat"]
    rejects = staging.staging_rejects(flat)
    assert rows(rejects, "game_id", "reason") == [("32", "removed_marker"), ("33", "no_data_range"), ("34", "no_owner_range")]
    assert rejects.count() + staging.stage_games(flat).count() == flat.count()


def test_fact_with_tier_and_reviewed(built):
    fwt = star.fact_with_tier(built["tables"]["fact_game_stats"], built["tables"]["dim_owners_tier"])
    assert rows(fwt.filter(F.col("game_id") == "23"), "tier_label", "range_min", "range_max") == [("No Data", 0, 0)]
    assert staging.reviewed_games(built["stg"]).count() == 8


def test_build_warehouse_rerun_is_stable(spark, built):
    first = rows(warehouse.build_warehouse(spark, built["flat"], built["root"], fail_on_error=False), "table_name", "row_count", "failed_checks")
    again = rows(warehouse.build_warehouse(spark, built["flat"], built["root"], fail_on_error=False), "table_name", "row_count", "failed_checks")
    assert first == again
    assert dict((t, f) for t, _, f in first) == {"stg_game": 4, "dim_game": 2, "dim_genre": 0, "dim_owners_tier": 0,
                                                 "bridge_game_genre": 0, "fact_game_stats": 0}


def test_empty_catalogue(spark):
    docs = spark.createDataFrame([], SCHEMA)
    stg = staging.stage_games(flatten.flatten_games(docs))
    assert [tuple(r) for r in market.catalog_kpis(stg).collect()] == [(0, 0, None, None)]
    for report in (market.genre_trend, market.price_points, market.price_bands, market.genre_demand,
                   market.genre_cooccurrence, market.genre_growth_rates, market.genre_trend_slope):
        assert report(stg).count() == 0
    assert market.top_genre_demand(market.genre_demand(stg), None).count() == 0
    assert star.fact_game_stats(stg).count() == 0
    assert [r.game_count for r in market.tier_distribution(stg).collect()] == [0] * 6


def test_studio_release_cadence_by_hand(spark):
    import datetime as dt

    from ludex.plans import catalogue

    # Studio and game names are made up for the test.
    rows_in = [
        ("1", "A", ["North", "North", ""], "0 - 20000", "Jan 1, 2020"),
        ("2", "B", ["North", None], "0 - 20000", "Jan 1, 2020"),
        ("3", "C", ["North", "South"], "0 - 20000", "Jan 11, 2020"),
        ("4", "D", ["North"], "0 - 20000", "Feb 10, 2020"),
        ("5", "E", ["North"], "0 - 20000", "sometime"),
        ("6", "F (Removed from Steam store)", ["North"], "0 - 20000", "Dec 1, 2019"),
        ("7", "G", ["South"], "0 - 0", "Jan 1, 2021"),
        ("8", "H", ["South"], "0 - 20000", "Jan 11, 2020"),
        ("9", "I", ["East"], "0 - 20000", "Jan 1, 2020"),
        ("10", "J", ["East"], "0 - 20000", "Jan 3, 2020"),
    ]
    docs = spark.createDataFrame(
        rows_in, "_id string, name string, developers array<string>, estimated_owners string, release_date string"
    ).withColumn("positive", F.lit("1")).withColumn("negative", F.lit("1"))
    got = {r.developer: tuple(r)[1:] for r in catalogue.studio_release_cadence(docs).collect()}
    day = dt.date
    assert got == {
        "North": (3, day(2020, 1, 1), day(2020, 2, 10), 20.0, 20.0, 10, 30),
        "East": (2, day(2020, 1, 1), day(2020, 1, 3), 2.0, 2.0, 2, 2),
    }


def test_self_publishing_by_hand(spark):
    from ludex.plans import catalogue

    # Studio and game names are made up for the test.
    rows_in = [
        ("1", "A", ["Solo"], ["Solo"], "9", "1", "0 - 20000", "Jan 1, 2020"),
        ("2", "B", ["North"], ["Big", ""], "1", "1", "0 - 20000", "Jan 2, 2020"),
        ("3", "C", ["North", None], [None, "North"], "0", "0", "0 - 20000", "Mar 3, 2020"),
        ("4", "D", [""], ["Big"], "1", "1", "0 - 20000", "Mar 3, 2020"),
        ("5", "E", ["solo"], ["Solo"], "3", "1", "0 - 20000", "Jan 5, 2021"),
        ("6", "F (Removed from Steam store)", ["Solo"], ["Solo"], "1", "1", "0 - 20000", "Jan 5, 2021"),
        ("7", "G", ["Solo"], ["Solo"], "1", "1", "0 - 20000", "sometime"),
        ("8", "H", ["Solo"], None, "1", "1", "0 - 20000", "Jan 5, 2021"),
        ("9", "I", ["Solo"], ["Solo"], "1", "1", "0 - 0", "Jan 5, 2021"),
    ]
    docs = spark.createDataFrame(
        rows_in,
        "_id string, name string, developers array<string>, publishers array<string>, positive string, "
        "negative string, estimated_owners string, release_date string",
    )
    got = {r.release_year: tuple(r)[1:] for r in catalogue.self_publishing(docs).collect()}
    assert got == {2020: (3, 2, 66.7, 90.0, 50.0), 2021: (1, 0, 0.0, None, 75.0)}
