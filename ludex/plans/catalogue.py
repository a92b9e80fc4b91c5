"""Reports over the document collection's fields that the flat layer drops:
developers, user tags and supported platforms.

They apply the same rules as staging (listed name, known owner range) and the
flatten's typing to the document collection, keeping the extra fields.
Developer and tag lists are exploded per game; aggregates are partial on the
map side, so a prolific developer or a common tag does not gather in one task.
The collection has one document per game, so games are counted as rows and
their ids are not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions import columns as C
from ludex.functions.lookups import REMOVED_MARKER
from ludex.sources.tables import materialize, new_scratch_dir


def listed_documents(docs: DataFrame, *extra: str) -> DataFrame:
    """Documents that the flatten keeps and staging stages, typed, with the
    given extra document columns and ``release_year``."""
    typed = docs.select(
        F.col("_id").alias("game_id"),
        "name",
        "estimated_owners",
        C.decimal_text_to_int("positive").alias("positive"),
        C.decimal_text_to_int("negative").alias("negative"),
        C.parse_release_date("release_date").alias("release_date"),
        *extra,
    )
    kept = typed.filter(~F.col("name").contains(REMOVED_MARKER)).filter(
        C.is_listed_name("name") & C.has_known_owner_range("estimated_owners")
    )
    return kept.withColumn("release_year", C.release_year("release_date"))


def credit_catalogue(docs: DataFrame, field: str, name: str) -> DataFrame:
    """Per credited studio in the list ``field`` (exact text; blank and NULL
    names skipped; a name listed twice on a game counts once): distinct games,
    mean positive share of its reviewed games in percent (1 digit), summed
    owner midpoints, first and last release year. The result's first column
    is called ``name``."""
    games = listed_documents(docs, field).select(
        "release_year",
        C.positive_share("positive", "negative").alias("share"),
        C.owners_midpoint("estimated_owners").alias("midpoint"),
        F.explode(F.array_distinct(C.usable_labels(field))).alias(name),
    )
    return games.groupBy(name).agg(
        F.count("*").alias("game_count"),
        C.round_half_away(F.avg("share") * 100, 1).alias("positive_rate_pct"),
        F.sum("midpoint").cast("long").alias("total_owners"),
        F.min("release_year").alias("first_release_year"),
        F.max("release_year").alias("last_release_year"),
    )


def developer_catalogue(docs: DataFrame) -> DataFrame:
    return credit_catalogue(docs, "developers", "developer")


def publisher_catalogue(docs: DataFrame) -> DataFrame:
    return credit_catalogue(docs, "publishers", "publisher")


def studio_release_cadence(docs: DataFrame) -> DataFrame:
    """How often each developer ships, from the dates of its staged games.

    Per developer with at least two distinct release dates: release_days
    (distinct dates), first and last date, and the gaps in days between
    consecutive dates: mean (1 digit), median, shortest and longest. Games
    without a parsed release date are left out; a name listed twice on a game
    counts once.

    Games are first reduced to distinct (developer, date) pairs, partially on
    the map side. A developer then brings at most one row per calendar day to
    its ordering window, so even a developer credited on a third of all games
    holds no more rows there than its span has days.
    """
    days = (
        listed_documents(docs, "developers")
        .filter(F.col("release_date").isNotNull())
        .select("release_date", F.explode(F.array_distinct(C.usable_labels("developers"))).alias("developer"))
        .distinct()
    )
    ordered = Window.partitionBy("developer").orderBy("release_date")
    gaps = days.withColumn("gap", F.datediff("release_date", F.lag("release_date").over(ordered)).cast("long"))
    return (
        gaps.groupBy("developer")
        .agg(
            F.count(F.lit(1)).cast("long").alias("release_days"),
            F.min("release_date").alias("first_release_date"),
            F.max("release_date").alias("last_release_date"),
            C.round_half_away(F.avg("gap"), 1).alias("mean_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.min("gap").alias("shortest_gap_days"),
            F.max("gap").alias("longest_gap_days"),
        )
        .filter(F.col("release_days") >= 2)
    )


def genre_tag_affinity(docs: DataFrame) -> DataFrame:
    """How strongly each user tag goes with each genre.

    For staged games: games(genre, tag) carrying both, games(genre),
    games(tag) and all games; ``lift`` = (games(genre, tag) / games(genre)) /
    (games(tag) / all games), above 1 when the tag is more common in the
    genre than overall. Pairs come from each game's own genre and tag lists
    (a row-local product), never from joining games of a genre with each
    other. All pairs that occur are returned.
    """
    games = listed_documents(docs, "genres", "tags").select(
        F.array_distinct(C.usable_labels("genres")).alias("genre_list"),
        F.array_distinct(F.filter(F.transform("tags", lambda t: t["tag"]), lambda t: t.isNotNull() & (t != ""))).alias(
            "tag_list"
        ),
    )
    all_games = games.agg(F.count("*")).scalar()
    per_genre = (
        games.select(F.explode("genre_list").alias("genre_name"))
        .groupBy("genre_name").agg(F.count("*").alias("genre_games"))
    )
    per_tag = (
        games.select(F.explode("tag_list").alias("tag"))
        .groupBy("tag").agg(F.count("*").alias("tag_games"))
    )
    pairs = (
        games.select(F.explode("genre_list").alias("genre_name"), "tag_list")
        .select("genre_name", F.explode("tag_list").alias("tag"))
        .groupBy("genre_name", "tag")
        .agg(F.count("*").alias("pair_games"))
    )
    return (
        pairs.join(per_genre, "genre_name")
        .join(per_tag, "tag")
        .select(
            "genre_name",
            "tag",
            F.col("pair_games").cast("long").alias("game_count"),
            F.col("genre_games").cast("long"),
            F.col("tag_games").cast("long"),
            (
                (F.col("pair_games") / F.col("genre_games")) / (F.col("tag_games") / all_games)
            ).alias("lift"),
        )
    )


def tag_listings(games: DataFrame, *extra: str) -> DataFrame:
    """One row per tag of a game's list, blank ones skipped: ``extra`` columns, tag, votes and
    ``first_listing``, false where a game repeats a tag (so that counting it counts games)."""
    names = F.transform("tags", lambda t: t["tag"])
    listings = F.transform(
        "tags",
        lambda t, i: F.struct(t["tag"].alias("tag"), t["votes"].alias("votes"), (F.array_position(names, t["tag"]) == i + 1).alias("first_listing")),
    )
    return games.select(*extra, F.inline(listings)).filter(F.col("tag") != "")


def tag_popularity(docs: DataFrame) -> DataFrame:
    """Per user tag (exact text): games carrying it, summed votes and mean
    votes per game."""
    return tag_listings(listed_documents(docs, "tags")).groupBy("tag").agg(
        F.count_if("first_listing").alias("game_count"),
        F.sum("votes").alias("total_votes"),
        (F.sum("votes") / F.count_if("first_listing")).alias("avg_votes_per_game"),
    )


def platform_support(docs: DataFrame) -> DataFrame:
    """Per release year: staged games and how many support each system
    (a NULL flag or NULL platforms counts as not supported)."""
    games = listed_documents(docs, "platforms").filter(F.col("release_year").isNotNull())
    return games.groupBy("release_year").agg(
        F.count(F.lit(1)).cast("long").alias("game_count"),
        *[_supporting(system).alias(f"{system}_games") for system in ("windows", "mac", "linux")],
    )


def _supporting(system: str):
    return F.count_if(F.coalesce(F.col(f"platforms.{system}"), F.lit(False))).cast("long")


def tag_trend(docs: DataFrame) -> DataFrame:
    """Per user tag and release year: distinct staged games carrying the tag
    and their summed votes (a tag listed twice on a game counts its votes
    twice, as the document lists them)."""
    games = listed_documents(docs, "tags").filter(F.col("release_year").isNotNull())
    return tag_listings(games, "release_year").groupBy("tag", "release_year").agg(
        F.count_if("first_listing").alias("game_count"), F.sum("votes").alias("total_votes")
    )


def category_mix(docs: DataFrame) -> DataFrame:
    """Per release year and store category: distinct staged games in the
    category, all staged games of the year, and the category's share of them
    in percent."""
    games = listed_documents(docs, "categories").filter(F.col("release_year").isNotNull())
    per_year = games.groupBy("release_year").agg(F.count("*").alias("year_games"))
    per_category = (
        games.select("release_year", F.explode(F.array_distinct(C.usable_labels("categories"))).alias("category"))
        .groupBy("release_year", "category")
        .agg(F.count("*").alias("game_count"))
    )
    return per_category.join(per_year, "release_year").select(
        "release_year",
        "category",
        "game_count",
        "year_games",
        (F.col("game_count").cast("double") * 100 / F.col("year_games").cast("double")).alias("share_pct"),
    )


def self_publishing(docs: DataFrame) -> DataFrame:
    """Per release year: staged games that credit both a developer and a
    publisher, how many of them are self-published (a developer name, exact
    text, also appears among the publishers), that share in percent, and the
    mean positive share in percent (1 digit) of self-published and of other
    games. One aggregation over a handful of year keys, combined map-side."""
    developers = C.usable_labels("developers")
    publishers = C.usable_labels("publishers")
    games = (
        listed_documents(docs, "developers", "publishers")
        .filter(F.col("release_year").isNotNull())
        .filter((F.size(developers) > 0) & (F.size(publishers) > 0))
        .select(
            "release_year",
            C.positive_share("positive", "negative").alias("share"),
            F.arrays_overlap(developers, publishers).alias("own"),
        )
    )
    return games.groupBy("release_year").agg(
        F.count(F.lit(1)).cast("long").alias("game_count"),
        F.count_if("own").cast("long").alias("self_published_games"),
        C.round_half_away(F.count_if("own") * 100.0 / F.count(F.lit(1)), 1).alias("self_published_pct"),
        C.round_half_away(F.avg(F.when(F.col("own"), F.col("share"))) * 100, 1).alias("self_published_positive_pct"),
        C.round_half_away(F.avg(F.when(~F.col("own"), F.col("share"))) * 100, 1).alias("other_positive_pct"),
    )


def genre_concentration(docs: DataFrame) -> DataFrame:
    """How far each genre's players are in the hands of few publishers.

    A game counts once for each pair of its distinct genres and publishers, with its full owner midpoint. Per genre:
    publishers, summed owners, the publisher with the largest share (of equals the first in byte order), that share,
    and the sum of all squared shares, which is 1 for a single publisher. Without any owners there are no shares.
    """
    games = listed_documents(docs, "genres", "publishers").select(
        C.owners_midpoint("estimated_owners").alias("owners"),
        F.array_distinct(C.usable_labels("publishers")).alias("publishers"),
        F.explode(F.array_distinct(C.usable_labels("genres"))).alias("genre_name"),
    )
    pairs = games.select("genre_name", "owners", F.explode("publishers").alias("publisher"))
    held = pairs.groupBy("genre_name", "publisher").agg(F.sum("owners").alias("owners"))
    owners = F.col("owners").cast("double")
    genres = held.groupBy("genre_name").agg(
        F.count("*").alias("publisher_count"),
        F.sum("owners").alias("total_owners"),
        F.min(F.struct((-F.col("owners")).alias("minus"), "publisher")).alias("top"),
        F.sum(owners * owners).alias("squares"),
    )
    total = F.when(F.col("total_owners") > 0, F.col("total_owners").cast("double"))
    return genres.select(
        "genre_name", "publisher_count", "total_owners",
        F.when(total.isNotNull(), F.col("top.publisher")).alias("top_publisher"),
        (-F.col("top.minus") / total).alias("top_share"),
        (F.col("squares") / (total * total)).alias("concentration"),
    )


def market_niches(docs: DataFrame, min_games: int = 50) -> DataFrame:
    """Sets of one to three user tags that at least ``min_games`` staged games carry together, and the players they draw.

    ``tag_a``, ``tag_b`` and ``tag_c`` are in byte order, NULL in smaller sets. ``beats_parts`` says whether a set has
    more owners per game than every smaller set of its tags, NULL for single tags.

    A set can only be frequent if its parts are, so games bring to each size only pairs of frequent sets that differ in
    their last tag. What is shuffled grows with the games, not with the number of possible sets.
    """
    spark = docs.sparkSession
    tags = F.array_distinct(C.usable_labels("tags.tag"))
    games = listed_documents(docs, "tags").select("game_id", C.owners_midpoint("estimated_owners").alias("owners"), F.explode(tags).alias("tag"))
    carried = games.select("game_id", "owners", F.array("tag").alias("niche"))
    figures = []
    for size in (1, 2, 3):
        carried = materialize(spark, carried, new_scratch_dir(spark, f"niches-{size}"))
        counted = carried.groupBy("niche").agg(F.count("*").alias("game_count"), F.sum("owners").alias("total_owners"))
        frequent = materialize(spark, counted.where(F.col("game_count") >= min_games), new_scratch_dir(spark, f"frequent-{size}"))
        figures.append(frequent)
        start, last = F.slice("niche", 1, size - 1), F.element_at("niche", size)
        alike = carried.join(frequent.select("niche"), "niche").groupBy("game_id", "owners", start.alias("start"))
        ends = alike.agg(F.sort_array(F.collect_list(last)).alias("ends")).select("game_id", "owners", "start", "ends", F.posexplode("ends").alias("i", "end"))
        later = F.explode(F.slice("ends", F.col("i") + 2, F.size("ends")))
        carried = ends.select("game_id", "owners", "start", "end", later.alias("next")).select(
            "game_id", "owners", F.concat("start", F.array("end", "next")).alias("niche")
        )
    niches = reduce(DataFrame.unionByName, figures).withColumn("owners_per_game", F.col("total_owners") / F.col("game_count"))

    without_one = F.transform("niche", lambda tag: F.array_remove("niche", tag))
    parts = F.array_union(without_one, F.transform("niche", lambda tag: F.array(tag)))
    wholes = niches.where(F.size("niche") > 1).select("niche", F.explode(parts).alias("part"))
    best = wholes.join(niches.select(F.col("niche").alias("part"), "owners_per_game"), "part").groupBy("niche").agg(F.max("owners_per_game").alias("best_part"))
    return niches.join(best, "niche", "left").select(
        *(F.get("niche", F.lit(i)).alias(f"tag_{letter}") for i, letter in enumerate("abc")),
        "game_count", "total_owners", "owners_per_game", (F.col("owners_per_game") > F.col("best_part")).alias("beats_parts"),
    )
