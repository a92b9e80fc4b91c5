"""The star schema: game and genre dimensions, owner tiers, bridge and fact.

All tables derive from staging. The fact holds one row per staged game (a
snapshot, not a history); genres are many-to-many through the bridge, where a
label listed twice on a game gives two identical rows, as the source lists it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.functions import columns as C
from ludex.operators.keys import dense_key
from ludex.plans.staging import genre_pairs

TIER_SCHEMA = T.StructType(
    [
        T.StructField("tier_id", T.IntegerType(), False),
        T.StructField("tier_label", T.StringType(), False),
        T.StructField("range_min", T.IntegerType(), False),
        T.StructField("range_max", T.IntegerType(), False),
    ]
)

# Tables of the warehouse, in build order.
WAREHOUSE_TABLES = (
    "stg_game",
    "dim_game",
    "dim_genre",
    "dim_owners_tier",
    "bridge_game_genre",
    "fact_game_stats",
)


def dim_game(stg: DataFrame) -> DataFrame:
    return stg.select("game_id", "name", "price", "release_year")


def dim_genre(stg: DataFrame) -> DataFrame:
    """Distinct usable labels of staged games, keyed 1..N in byte order."""
    labels = genre_pairs(stg).select("genre_name").distinct()
    return dense_key(labels, "genre_name", "genre_id").select("genre_id", "genre_name")


def dim_owners_tier(spark: SparkSession) -> DataFrame:
    """The six owner tiers, a constant relation."""
    return spark.createDataFrame(C.tier_rows(), TIER_SCHEMA)


def bridge_game_genre(stg: DataFrame, genres: DataFrame) -> DataFrame:
    """(game_id, genre_id) per usable label; repeated labels repeat rows.

    The genre dimension has one row per distinct label. The join lets the
    planner choose: it broadcasts the dimension when its measured size is
    small and falls back to a shuffled join otherwise.
    """
    return genre_pairs(stg).join(genres, "genre_name").select("game_id", "genre_id")


def fact_game_stats(stg: DataFrame) -> DataFrame:
    """One row per staged game, keyed 1..N in text order of game_id."""
    mapped = stg.select(
        "game_id",
        C.owners_tier("estimated_owners").alias("tier_id"),
        "positive",
        "negative",
    )
    return dense_key(mapped, "game_id", "fact_id").select(
        "fact_id", "game_id", "tier_id", "positive", "negative"
    )


def fact_with_tier(fact: DataFrame, tiers: DataFrame) -> DataFrame:
    """Fact rows with their tier's label and bounds (six tier rows: broadcast)."""
    return fact.join(F.broadcast(tiers), "tier_id").select(
        "fact_id", "game_id", "tier_id", "positive", "negative", "tier_label", "range_min", "range_max"
    )
