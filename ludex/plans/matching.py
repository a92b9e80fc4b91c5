"""Games set against each other: listings of one game under several keys, and the closest competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions import json_values as J
from ludex.functions.columns import usable_labels
from ludex.operators.alike import similar_rows
from ludex.operators.components import connected_components
from ludex.plans.flatten import has_listed_name, json_string, json_strings


def duplicate_listings(raw: DataFrame) -> DataFrame:
    """Listed games of raw documents (_id, doc) that are there under more than one key: ``group_id``, ``game_id``, ``name``.

    Two listings match if they share a developer and their names are equal but for letter case and spare spaces;
    matches chain. ``group_id`` is a group's smallest key. Nameless listings and those without developers match none.
    """
    fields = raw.select(F.col("_id").alias("game_id"), F.from_json("doc", J.FIELDS_TYPE).alias("f"))
    games = fields.select("game_id", json_string(F.col("f")["name"]).alias("name"), json_strings(F.col("f")["developers"]).alias("developers")).where(has_listed_name())
    title = F.trim(F.regexp_replace(F.lower("name"), " +", " ")).alias("title")
    credits = games.select("game_id", title, F.explode(F.array_distinct(usable_labels("developers"))).alias("developer")).where("title <> ''")
    # every listing is linked to the first one with its title and developer, so a group of n takes n links
    firsts = credits.groupBy("title", "developer").agg(F.min("game_id").alias("first"), F.count("*").alias("listings")).where("listings > 1")
    links = credits.join(firsts, ["title", "developer"]).select(F.col("game_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("game_id"), F.col("root").alias("group_id"))
    return games.join(groups, "game_id").select("group_id", "game_id", "name")


def similar_games(docs: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` competitors of every listed game, by the cosine of their users' tag votes.

    Votes that are missing or not above 0 do not count, nor do nameless tags; games without others have no rows.
    """
    votes = F.filter("tags", lambda t: (t["tag"] != "") & (t["votes"] > 0))
    features = F.transform(votes, lambda t: F.struct(t["tag"].alias("feature"), t["votes"].alias("weight")))
    found = similar_rows(docs.where(has_listed_name()).select(F.col("_id").alias("id"), features.alias("features")), k)
    return found.withColumnRenamed("id", "game_id")
