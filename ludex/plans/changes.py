"""Why a genre's figures moved between two dump days: new games, games that left, and changes in those that stayed."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions import columns as C
from ludex.functions import json_values as J
from ludex.plans import flatten, ingest
from ludex.plans.update import dumped_until

MEASURES = ("games", "owners", "reviews")


def staged_state(newest: str) -> Column:
    """Genres and measures of the record ``newest`` if its game is staged, else NULL."""
    state = F.struct(
        F.array_distinct(C.usable_labels(f"{newest}.genres")).alias("genres"),
        F.lit(1).cast("long").alias("games"),
        C.owners_midpoint(f"{newest}.estimated_owners").alias("owners"),
        F.coalesce(C.review_total(f"{newest}.positive", f"{newest}.negative"), F.lit(0)).alias("reviews"),
    )
    return F.when(C.is_listed_name(f"{newest}.name") & C.has_known_owner_range(f"{newest}.estimated_owners"), state)


def explain_genre_changes(records: DataFrame, before: datetime.date | None, after: datetime.date | None) -> DataFrame:
    """Per genre and measure ('games', 'owners', 'reviews'): its value on the two days and what the difference is made of.

    ``from_new`` comes from games that are in the genre on the later day alone, ``from_gone`` from those on the
    earlier day alone, ``from_changed`` from those on both; they add up to the difference. ``top_game_id`` is the game
    that adds most by absolute amount, NULL if none adds anything.

    Both days' states are gathered in one pass over the records, one row per game; genres are only unfolded after that.
    """
    usable = ingest.countable_records(records).where(dumped_until(before) | dumped_until(after))
    record = F.struct("dump_file", "file_pos", "body")
    games = usable.groupBy(F.col("app_key").alias("game_id")).agg(
        F.max(F.when(dumped_until(before), record)).alias("old"), F.max(F.when(dumped_until(after), record)).alias("new")
    )
    fields = games.select("game_id", *(J.resolved_fields(f"{day}.body").alias(day) for day in ("old", "new")))
    typed = fields.select("game_id", *(F.struct(*flatten.typed_fields(F.col(day))).alias(day) for day in ("old", "new")))
    states = typed.select("game_id", staged_state("old").alias("old"), staged_state("new").alias("new"))

    none = F.array().cast("array<string>")
    labels = F.array_union(F.coalesce("old.genres", none), F.coalesce("new.genres", none))
    in_genres = states.withColumn("genre_name", F.explode(labels))
    was, is_now = (F.coalesce(F.array_contains(f"{day}.genres", F.col("genre_name")), F.lit(False)) for day in ("old", "new"))
    values = F.array(*(
        F.struct(F.lit(m).alias("measure"), F.when(was, F.col(f"old.{m}")).alias("old"), F.when(is_now, F.col(f"new.{m}")).alias("new"))
        for m in MEASURES
    ))
    parts = in_genres.select("game_id", "genre_name", F.inline(values))

    gain = F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))
    total = lambda amount, when=F.lit(True): F.coalesce(F.sum(F.when(when, amount)), F.lit(0))
    return parts.groupBy("genre_name", "measure").agg(
        total(F.col("old")).alias("value_before"),
        total(F.col("new")).alias("value_after"),
        total(gain, F.col("old").isNull()).alias("from_new"),
        total(gain, F.col("new").isNull()).alias("from_gone"),
        total(gain, F.col("old").isNotNull() & F.col("new").isNotNull()).alias("from_changed"),
        F.min(F.when(gain != 0, F.struct((-F.abs(gain)).alias("size"), "game_id")))["game_id"].alias("top_game_id"),
    )
