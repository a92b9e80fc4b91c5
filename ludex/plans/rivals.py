"""How crowded a launch date was: the games of the same genres that came out around the same time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions import columns as C
from ludex.functions.lookups import OWNER_TIERS

MOST_GENRES = 10
"""Games with more genres are compared one by one, as the number of sets doubles with each genre."""


def genre_sets(labels: Column) -> Column:
    """All subsets of a label array as texts. The first is empty; the bits of a subset's position tell its labels.

    Each label follows its length, so different subsets never give the same text."""
    named = F.transform(labels, lambda label: F.concat(F.length(label).cast("string"), F.lit(":"), label))
    return F.aggregate(named, F.array(F.lit("")), lambda found, label: F.concat(found, F.transform(found, lambda s: F.concat(s, label))))


def games_nearby(sets: DataFrame, days: int) -> DataFrame:
    """Per genre set and release date: ``above``, the games around that date that have the whole set, by least tier.
    Dates around which only one game has the set are left out, as it has no rival there.

    ``above[t]`` counts those of a higher tier than t, so ``above[0]`` counts all. Games are summed up by day first, so
    a common genre takes a row for each day, however many games it has.
    """
    tiers = range(len(OWNER_TIERS) + 1)
    daily = sets.groupBy("genre_set", "release_date").agg(*(F.count_if(F.col("tier_id") > t).alias(f"above_{t}") for t in tiers))
    around = Window.partitionBy("genre_set").orderBy(F.unix_date("release_date")).rangeBetween(-days, days)
    above = F.array(*(F.sum(f"above_{t}").over(around) for t in tiers)).alias("above")
    return daily.select("genre_set", "release_date", above).where(F.col("above")[0] > 1)


def broad_game_pairs(games: DataFrame, broad: Column, days: int) -> DataFrame:
    """Both sides' counts for every two rivals of which at least one has very many genres."""
    nearby = F.explode(F.sequence(F.date_sub("release_date", days), F.date_add("release_date", days)))
    a = games.where(broad).select(F.struct("*").alias("a"), F.explode("labels").alias("label"), nearby.alias("day"))
    # one row for each day of the calendar at most, so it can always be sent to all tasks
    near = F.broadcast(games.where(broad).select(nearby.alias("release_date")).distinct())
    b = games.join(near, "release_date", "left_semi").select(F.struct("*").alias("b"), F.explode("labels").alias("label"), F.col("release_date").alias("day"))
    shared_first = F.array_intersect("a.labels", "b.labels")[0] == F.col("label")
    pairs = a.join(b, ["label", "day"]).where(shared_first & (F.col("a.game_id") != F.col("b.game_id")))

    def counts(game: str, rival: str) -> DataFrame:
        bigger = (F.col(f"{rival}.tier_id") > F.col(f"{game}.tier_id")).cast("long")
        return pairs.select(f"{game}.game_id", f"{game}.release_date", F.lit(1).cast("long").alias("rivals"), bigger.alias("bigger_rivals"))

    # two broad games meet twice, once from each side
    return counts("a", "b").unionByName(counts("b", "a").join(games.where(broad).select("game_id"), "game_id", "left_anti"))


def launch_rivals(stg: DataFrame, days: int = 14) -> DataFrame:
    """Per staged game with a release date and a genre: ``rivals``, the other games that share a genre with it and came
    out at most ``days`` days before or after, and ``bigger_rivals``, those of a higher owner tier.

    A rival counts once, however many genres it shares. No pairs are formed: the games that share any of several
    genres are those with the first, plus those with the second, less those with both, and so on over all sets of a
    game's genres.
    """
    labels = F.array_sort(F.array_distinct(C.usable_labels("genres")))
    games = stg.select("game_id", "release_date", C.owners_tier("estimated_owners").alias("tier_id"), labels.alias("labels"))
    games = games.where(F.col("release_date").isNotNull() & (F.size("labels") > 0))
    broad = F.size("labels") > MOST_GENRES

    sets = games.where(~broad).select("game_id", "release_date", "tier_id", F.posexplode(genre_sets(F.col("labels"))).alias("position", "genre_set")).where("position > 0")
    sign = F.when(F.bit_count("position") % 2 == 1, 1).otherwise(-1)
    shares = sets.join(games_nearby(sets, days), ["genre_set", "release_date"]).select(
        "game_id", "release_date", (sign * (F.col("above")[0] - 1)).alias("rivals"), (sign * F.get("above", F.col("tier_id"))).alias("bigger_rivals")
    )
    # games without rivals count too
    none = games.select("game_id", "release_date", F.lit(0).cast("long").alias("rivals"), F.lit(0).cast("long").alias("bigger_rivals"))
    counts = reduce(DataFrame.unionByName, [none, shares, broad_game_pairs(games, broad, days)])
    return counts.groupBy("game_id", "release_date").agg(F.sum("rivals").alias("rivals"), F.sum("bigger_rivals").alias("bigger_rivals"))
