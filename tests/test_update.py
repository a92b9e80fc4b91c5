"""Warehouse updates that keep surrogate keys. All records are made up for the tests."""

from __future__ import annotations

import json

import pytest

from ludex.plans import flatten, ingest, update, warehouse
from ludex.plans.star import WAREHOUSE_TABLES
from ludex.sources.records import RECORD_SCHEMA
from ludex.sources.tables import new_scratch_dir, table_path
from tests.helpers import bag


def dump(day: int, games: dict[str, list[str] | None]) -> list[tuple]:
    """One dump file; a game without a genre list has been removed from the store."""
    gone = {"name": "Removed (Removed from steam store)"}
    body = lambda k, genres: {"name": f"G{k}", "price": 1, "positive": day, "negative": 1, "estimated_owners": "0 - 20000", "release_date": "Jan 2, 2020", "genres": genres}
    return [(f"landing/catalog/2026-01-{day:02d}/s.json", i, None, k, json.dumps(gone if g is None else body(k, g))) for i, (k, g) in enumerate(games.items())]


FIRST = dump(1, {"10": ["B", "D"], "9": ["D", "D"], "100": None, "5": []}) + dump(2, {"2": ["B"]})
SECOND = dump(3, {"9": None, "1": ["A", "D"], "2": ["C"], "77": ["A"]})
THIRD = dump(4, {"9": ["B"], "3": ["Z"]})


def keys(spark, root: str) -> tuple[dict, dict]:
    fact, genres = (spark.read.parquet(table_path(root, t)).collect() for t in ("fact_game_stats", "dim_genre"))
    return {r.game_id: r.fact_id for r in fact}, {r.genre_name: r.genre_id for r in genres}


def test_keys_last_through_updates(spark):
    root = new_scratch_dir(spark, "update")
    load = lambda rows, name: update.update_warehouse(spark, spark.createDataFrame(rows, RECORD_SCHEMA), root, name, fail_on_error=False)
    load(FIRST, "1")
    assert keys(spark, root) == ({"10": 1, "2": 2, "5": 3, "9": 4}, {"B": 1, "D": 2})

    result = load(SECOND, "2")
    expected = {"10": 1, "2": 2, "5": 3, "1": 5, "77": 6}, {"B": 1, "D": 2, "A": 3, "C": 4}
    assert keys(spark, root) == expected
    assert {r.game_id: r.genre_ids for r in result.collect()} == {"10": [1, 2], "2": [4], "5": [], "1": [2, 3], "77": [3]}

    tables = {t: bag(spark.read.parquet(table_path(root, t)).collect()) for t in WAREHOUSE_TABLES}
    load(SECOND, "2")  # as after a stop
    assert tables == {t: bag(spark.read.parquet(table_path(root, t)).collect()) for t in WAREHOUSE_TABLES}

    load(THIRD, "3")
    games, genres = keys(spark, root)
    assert games == expected[0] | {"9": 4, "3": 7} and genres == expected[1] | {"Z": 5}

    full = new_scratch_dir(spark, "full")
    records = spark.createDataFrame(FIRST + SECOND + THIRD, RECORD_SCHEMA)
    warehouse.write_warehouse(spark, flatten.flatten_documents(ingest.ingest_documents(records)), full)
    for root_of_keys in (root, full):  # the tables differ in their keys only
        fact = spark.read.parquet(table_path(root_of_keys, "fact_game_stats")).drop("fact_id")
        pairs = spark.read.parquet(table_path(root_of_keys, "bridge_game_genre")).join(spark.read.parquet(table_path(root_of_keys, "dim_genre")), "genre_id").drop("genre_id")
        now = [bag(fact.collect()), bag(pairs.collect()), *(bag(spark.read.parquet(table_path(root_of_keys, t)).collect()) for t in ("stg_game", "dim_game", "dim_owners_tier"))]
        assert root_of_keys == root or now == before
        before = now
    assert spark.read.parquet(table_path(root, "quality_report")).count() == 37


@pytest.mark.parametrize(("days", "middle"), [((3,), 3), ((1, 4), 1), ((1, 4, 9), 4), ((), None)])
def test_middle_day(spark, days, middle):
    records = spark.createDataFrame([r for d in days for r in dump(d, {"1": [], "2": []})], RECORD_SCHEMA)
    found = update.middle_dump_day(records)
    assert (found and found.day) == middle
    assert records.where(update.dumped_until(found)).count() == 2 * sum(d <= (middle or 0) for d in days)
