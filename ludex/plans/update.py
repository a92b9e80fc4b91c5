"""Bringing a warehouse up to date while games and genres keep their surrogate keys.

A key map holds every key that was ever given, also those of games and genres that have left, so none is reused and
one that comes back gets its old key. The map is replaced whole before the tables are written: an update that stops
half-way finds either the old map or the new one, and running it again gives the same keys.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import columns as C
from ludex.functions.columns import dump_day
from ludex.operators.keys import dense_key
from ludex.plans import record_store, star, warehouse
from ludex.plans.staging import genre_pairs
from ludex.sources.tables import materialize, read_replaced, replace_table, table_path, was_replaced


def keep_keys(spark: SparkSession, names: DataFrame, path: str, key: str) -> DataFrame:
    """The key map at ``path`` with a key for each of ``names`` (one distinct column): known ones keep theirs, new
    ones are numbered on from the largest, in byte order. Without a map yet, numbering starts at 1."""
    (name,) = names.columns
    if not was_replaced(spark, path):
        return replace_table(spark, dense_key(names, name, key), path)
    known = read_replaced(spark, path)
    new = names.join(known, name, "left_anti")
    if new.isEmpty():
        return known
    largest = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    numbered = dense_key(new, name, key).withColumn(key, F.col(key) + largest)
    return replace_table(spark, known.unionByName(numbered), path)


def update_tables(spark: SparkSession, flat: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the six tables under ``root`` for a new flat layer with the keys of the one before; the first time all
    keys are new and equal those of a full build. Returns the stored tables."""
    stg = warehouse.write_stg_game(spark, flat, root)
    games = keep_keys(spark, stg.select("game_id"), f"{root}/keys/game", "fact_id")
    used = genre_pairs(stg).select("genre_name").distinct()
    genres = keep_keys(spark, used, f"{root}/keys/genre", "genre_id")
    fact = stg.select("game_id", C.owners_tier("estimated_owners").alias("tier_id"), "positive", "negative").join(games, "game_id")
    stored = {"stg_game": stg}

    def store(name: str, table: DataFrame) -> DataFrame:
        stored[name] = materialize(spark, table, table_path(root, name))
        return stored[name]

    store("dim_game", star.dim_game(stg))
    dim_genre = store("dim_genre", genres.join(used, "genre_name", "left_semi").select("genre_id", "genre_name"))
    store("dim_owners_tier", star.dim_owners_tier(spark))
    store("bridge_game_genre", star.bridge_game_genre(stg, dim_genre))
    store("fact_game_stats", fact.select("fact_id", "game_id", "tier_id", "positive", "negative"))
    return stored


def update_warehouse(spark: SparkSession, records: DataFrame, root: str, load: str, fail_on_error: bool = True) -> DataFrame:
    """Add newly landed records to the store under ``root`` as the load named ``load``, update the six tables and run
    the 37 checks. Returns the fact with each game's ``genre_ids``.

    Only the new records are parsed. A load that is added again replaces itself, so a stopped update is simply run
    again, and one without changes gives the same tables.
    """
    record_store.add_load(records, f"{root}/records", load)
    flat = materialize(spark, record_store.games(spark, f"{root}/records"), table_path(root, "game_flat"))
    tables = update_tables(spark, flat, root)
    warehouse.run_quality_report(spark, tables, root, fail_on_error)
    return fact_with_genres(tables["fact_game_stats"], tables["bridge_game_genre"])


def fact_with_genres(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Fact rows with ``genre_ids``: the genres of the game's bridge rows in order, repeats kept, empty without any."""
    genres = bridge.groupBy("game_id").agg(F.sort_array(F.collect_list("genre_id")).alias("genre_ids"))
    return fact.join(genres, "game_id", "left").withColumn("genre_ids", F.coalesce("genre_ids", F.array().cast("array<bigint>"))).select(*fact.columns, "genre_ids")


def middle_dump_day(records: DataFrame) -> datetime.date | None:
    """The day that ends the first half of the distinct dump days."""
    days = records.select(dump_day("dump_file").alias("day")).where("day is not null").distinct()
    return days.agg(F.get(F.sort_array(F.collect_set("day")), F.floor((F.count("*") - 1) / 2).cast("int"))).first()[0]


def dumped_until(day: datetime.date | None) -> Column:
    """Whether a landed record belongs to a dump of that day or before; false without a day."""
    return F.coalesce(dump_day("dump_file") <= F.lit(day).cast("date"), F.lit(False))
