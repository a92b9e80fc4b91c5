"""Staging: the listed games with a known owner range, plus derived views.

Staging keeps a flat-layer game when its name is present, the name does not
carry the delisted marker in any letter case, and its owner range is present
and not the no-data range. Rows with NULL prices, counts, genres or dates stay;
the quality checks report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions import columns as C
from ludex.functions.lookups import NO_DATA_RANGE, REMOVED_MARKER

FLAT_COLUMNS = [
    "game_id",
    "name",
    "genres",
    "price",
    "positive",
    "negative",
    "estimated_owners",
    "release_date",
]


def stage_games(flat: DataFrame) -> DataFrame:
    """Staged games: the flat columns plus ``release_year`` (bigint)."""
    return flat.select(*FLAT_COLUMNS).filter(
        C.is_listed_name("name") & C.has_known_owner_range("estimated_owners")
    ).withColumn("release_year", C.release_year("release_date"))


def reject_reason() -> Column:
    """Why staging leaves out a flat game: the first reason that applies, NULL if none does."""
    return (
        F.when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.lower("name").contains(REMOVED_MARKER.lower()), F.lit("removed_marker"))
        .when(F.col("estimated_owners").isNull(), F.lit("no_owner_range"))
        .when(F.col("estimated_owners") == NO_DATA_RANGE, F.lit("no_data_range"))
    )


def staging_rejects(flat: DataFrame) -> DataFrame:
    """Flat games that staging leaves out, with the first reason that applies."""
    return flat.select("game_id", reject_reason().alias("reason")).filter(F.col("reason").isNotNull())


def reviewed_games(stg: DataFrame) -> DataFrame:
    """Staged games except those with exactly zero positive and zero negative
    reviews; a NULL count never equals 0, so such games stay."""
    both_zero = F.col("positive").eqNullSafe(0) & F.col("negative").eqNullSafe(0)
    return stg.filter(~both_zero)


def genre_pairs(stg: DataFrame, *extra: str) -> DataFrame:
    """One (game_id, genre_name) row per usable label of a staged game.

    Labels that are NULL or '' are skipped; case and blanks count; a label
    listed twice gives two rows. ``extra`` columns of the game are carried.
    """
    return genre_listings(stg, *extra).drop("first_listing")


def genre_listings(stg: DataFrame, *extra: str) -> DataFrame:
    """``genre_pairs`` with ``first_listing``, false where a game repeats a label.

    As staging has one row per game, counting first listings counts a genre's
    games without a shuffle of their ids.
    """
    labels = C.usable_labels("genres")
    listings = F.transform(
        labels,
        lambda label, i: F.struct(label.alias("genre_name"), (F.array_position(labels, label) == i + 1).alias("first_listing")),
    )
    return stg.select("game_id", *extra, F.inline(listings))


def genre_labels_text(stg: DataFrame) -> DataFrame:
    """Genre lists as comma-joined text, and that text split back."""
    text = C.labels_text("genres")
    return stg.select(
        "game_id",
        text.alias("genres_text"),
        C.labels_from_text(text).alias("genres_back"),
    )


def game_price_buckets(stg: DataFrame) -> DataFrame:
    return stg.select("game_id", "price", C.price_bucket("price").alias("price_bucket"))


def game_owner_estimates(stg: DataFrame) -> DataFrame:
    return stg.select(
        "game_id",
        "estimated_owners",
        C.owners_tier("estimated_owners").alias("tier_id"),
        C.owners_midpoint("estimated_owners").alias("midpoint"),
    )


def game_review_scores(stg: DataFrame) -> DataFrame:
    total = C.review_total("positive", "negative")
    return stg.select(
        "game_id",
        total.alias("total_reviews"),
        C.round_half_away(
            F.try_divide(F.col("positive").cast("double") * 100, total.cast("double")), 1
        ).alias("positive_rate_pct"),
    )
