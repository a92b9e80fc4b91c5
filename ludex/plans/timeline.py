"""Each game's states over time, from the landed dumps, and the tables and reports that follow from them.

A game's state on a dump day is the newest record of its key of that day, outside broken files. The states are
stored once (``write_daily_states``); everything else here reads that table. A game brings at most one row per
calendar day to a window, so even a key that holds a tenth of all landed rows stays small there.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ludex.functions import columns as C
from ludex.functions import json_values as J
from ludex.functions.columns import dump_day
from ludex.plans import flatten, ingest
from ludex.sources.tables import materialize, table_path


def by_day() -> WindowSpec:
    """Each game's rows in order of their day."""
    return Window.partitionBy("game_id").orderBy("dump_day")


def daily_states(records: DataFrame) -> DataFrame:
    """``game_id``, ``dump_day``, ``listed`` and the flat columns of each key's newest record of each dump day.

    ``listed`` is false where the flat layer would drop the record or the body is no JSON object. Files without a
    day in their path are left out, as are broken ones. Records landed late or twice change nothing.
    """
    usable = ingest.countable_records(records).withColumn("dump_day", dump_day("dump_file")).where("dump_day is not null")
    newest = usable.groupBy("app_key", "dump_day").agg(F.max(F.struct("dump_file", "file_pos", "body")).alias("newest"))
    fields = newest.select(F.col("app_key").alias("game_id"), "dump_day", J.resolved_fields("newest.body").alias("f"))
    return fields.select("game_id", "dump_day", *flatten.typed_fields(F.col("f"))).withColumn("listed", flatten.has_listed_name())


def write_daily_states(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    return materialize(spark, daily_states(records), table_path(root, "daily_states"))


def game_history(states: DataFrame) -> DataFrame:
    """One row per period in which a game was listed with the same name, price and release year.

    ``valid_from`` is the day of the period's first state, ``valid_to`` that of the state that ends it: one with
    other values or an unlisted one. NULLs equal each other. The row without an end is the current one.
    """
    state = F.when(F.col("listed"), F.struct("name", "price", C.release_year("release_date").alias("release_year")))
    changes = states.select("game_id", "dump_day", state.alias("state")).withColumn("before", F.lag("state").over(by_day()))
    changes = changes.where(~F.col("state").eqNullSafe(F.col("before"))).withColumn("valid_to", F.lead("dump_day").over(by_day()))
    return changes.where("state is not null").select(
        "game_id", "state.*", F.col("dump_day").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def last_dump_month(records: DataFrame) -> datetime.date | None:
    """First day of the latest month with a dump, broken files included."""
    return records.agg(F.max(F.trunc(dump_day("dump_file"), "month"))).first()[0]


def monthly_snapshots(states: DataFrame, last_month: datetime.date | None) -> DataFrame:
    """One row per month and game that is staged at its end: tier, review counts and ``new_reviews`` since the month before.

    A state lasts until the game's next one, so it is repeated for its own months only. ``new_reviews`` is NULL
    in a game's first month, after one in which it was not staged, and where a count is missing.
    """
    month = F.trunc("dump_day", "month")
    staged = F.col("listed") & C.is_listed_name("name") & C.has_known_owner_range("estimated_owners")
    values = F.when(staged, F.struct(C.owners_tier("estimated_owners").alias("tier_id"), "positive", "negative"))
    month_ends = states.groupBy("game_id", month.alias("month")).agg(F.max_by(values, "dump_day").alias("state"))

    by_month = Window.partitionBy("game_id").orderBy("month")
    reviews = C.review_total("state.positive", "state.negative")
    lasting = (
        month_ends.withColumn("reviews", reviews)
        .withColumn("gained", F.col("reviews") - F.lag("reviews").over(by_month))
        .withColumn("until", F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last_month).cast("date")))
        .where("state is not null")
    )
    months = lasting.withColumn("snapshot_month", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    gained = F.when(F.col("snapshot_month") == F.col("month"), F.col("gained")).when(F.col("reviews").isNotNull(), F.lit(0))
    return months.select("snapshot_month", "game_id", "state.*", gained.cast("long").alias("new_reviews"))


def write_monthly_snapshots(snapshots: DataFrame, path: str, months: tuple[datetime.date, datetime.date] | None = None) -> DataFrame:
    """Store snapshots by month and return the table.

    With ``months`` (first and last), only those are replaced; the others stay untouched. A month whose games are
    all gone keeps its rows that way, so replace the whole table if that can happen.
    """
    if months:
        snapshots = snapshots.where(F.col("snapshot_month").between(*months))
    writer = snapshots.repartition("snapshot_month", F.pmod(F.xxhash64("game_id"), F.lit(8))).write.mode("overwrite").partitionBy("snapshot_month")
    writer.option("partitionOverwriteMode", "dynamic" if months else "static").parquet(path)
    spark = snapshots.sparkSession
    return spark.read.schema(snapshots.schema).parquet(path).select(snapshots.columns)


def priced_states(states: DataFrame) -> DataFrame:
    """Listed states with a price and both review counts: ``game_id``, ``dump_day``, ``price``, ``reviews``, ``release_date``, ``positive``."""
    counted = states.where("listed and price is not null and positive is not null and negative is not null")
    return counted.select("game_id", "dump_day", "price", C.review_total("positive", "negative").alias("reviews"), "release_date", "positive")


def price_cut_effects(states: DataFrame) -> DataFrame:
    """Each price cut with the reviews gained per day during it and during the price before.

    A price run is a series of successive states with one price; a cut is a run that is cheaper than the one before
    but not free. Rates go from the first day of a run to that of the next, so the last run has none.
    """
    runs = priced_states(states).withColumn("before", F.lag("price").over(by_day())).where("before is null or price <> before")
    start = F.struct("dump_day", "reviews")
    around = runs.select(
        "game_id", "price", F.col("before").alias("old_price"),
        start.alias("this"), F.lag(start).over(by_day()).alias("last"), F.lead(start).over(by_day()).alias("next"),
    )

    def per_day(run: str, after: str) -> Column:
        return (F.col(f"{after}.reviews") - F.col(f"{run}.reviews")) / F.datediff(f"{after}.dump_day", f"{run}.dump_day")

    return around.where("price > 0 and price < old_price").select(
        "game_id",
        F.col("this.dump_day").alias("cut_from"),
        F.col("next.dump_day").alias("cut_to"),
        "old_price",
        F.col("price").alias("new_price"),
        per_day("this", "next").alias("cut_reviews_per_day"),
        per_day("last", "this").alias("before_reviews_per_day"),
    )


def launch_price_outcomes(states: DataFrame, launch_days: int = 30, outcome_days: int = 90) -> DataFrame:
    """Per band of launch prices: games, median reviews gained per day after launch and mean share of positive ones.

    A game's launch is its first priced state on or after its release date (the last one known), at most
    ``launch_days`` later; its outcome the first state ``outcome_days`` or more after that. Games without both are
    left out, and those without any review at the outcome from the share alone.
    """
    priced = priced_states(states)
    release = priced.where("release_date is not null").groupBy("game_id").agg(F.max_by("release_date", "dump_day").alias("release"))
    state = F.struct("dump_day", "price", "reviews", "positive")
    launches = priced.join(release, "game_id").where("dump_day >= release").groupBy("game_id", "release").agg(F.min(state).alias("launch"))
    launches = launches.where(F.datediff("launch.dump_day", "release") <= launch_days).select("game_id", "launch")
    later = priced.join(launches, "game_id").where(F.datediff("dump_day", "launch.dump_day") >= outcome_days)
    games = later.groupBy("game_id", "launch").agg(F.min(state).alias("outcome"))
    per_day = (F.col("outcome.reviews") - F.col("launch.reviews")) / F.datediff("outcome.dump_day", "launch.dump_day")
    return games.groupBy(C.price_bucket("launch.price").alias("price_bucket")).agg(
        F.count("*").alias("game_count"),
        F.median(per_day).alias("median_reviews_per_day"),
        F.avg(F.try_divide(100.0 * F.col("outcome.positive"), F.col("outcome.reviews"))).alias("positive_rate_pct"),
    )
