"""Keyword search in the games' store descriptions.

The searchable form is four tables: ``postings`` (how often a game uses a word, sorted by word, so that a search reads
only the parts that hold its words), ``words`` (how many games use each), ``games`` and ``totals``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.plans.flatten import has_listed_name
from ludex.sources.tables import materialize, read_table, table_path

WORD = r"[\p{L}\p{M}\p{N}]+"

TASK_WORDS = 1_000_000
"""Words that one task counts and sorts, in about 500 MB of memory."""


def words_of(text: str | Column) -> Column:
    """A text's runs of letters, marks and numbers, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def described_games(docs: DataFrame) -> DataFrame:
    """Listed games whose description has words."""
    games = docs.where(has_listed_name()).select(F.col("_id").alias("game_id"), "name", "about_the_game", words_of("about_the_game").alias("words"))
    return games.where(F.size("words") > 0)


def first_description(docs: DataFrame) -> str | None:
    """The description of the game with the smallest id, NULL if no game has one."""
    return described_games(docs).agg(F.min_by("about_the_game", "game_id")).first()[0]


def build_search_index(spark: SparkSession, docs: DataFrame, root: str) -> None:
    """Write the searchable form of all descriptions under ``root``, replacing what is there.

    Postings are dealt out by word and game, so a word that every game uses is spread over many files. There are as many
    parts as the descriptions' length asks for, so the memory of a task does not grow with the catalogue.
    """
    games = described_games(docs).withColumn("length", F.size("words"))
    stored = materialize(spark, games.select("game_id", "name", "length"), table_path(root, "games"))
    total = materialize(spark, stored.agg(F.count("*").alias("games"), F.avg("length").alias("mean_length")), table_path(root, "totals")).first()
    parts = 1 + int(total.games * (total.mean_length or 0)) // TASK_WORDS
    used = games.select("game_id", "length", F.explode("words").alias("word")).repartitionByRange(parts, "word", "game_id")
    postings = used.groupBy("word", "game_id", "length").agg(F.count("*").alias("uses")).sortWithinPartitions("word", "game_id")
    postings = materialize(spark, postings, table_path(root, "postings"))
    materialize(spark, postings.groupBy("word").agg(F.count("*").alias("games")), table_path(root, "words"))


def search_games(spark: SparkSession, root: str, pitch: str | None, k: int = 20) -> DataFrame:
    """The ``k`` games whose descriptions match a pitch best: ``rank``, ``game_id``, ``name``, ``score``.

    Scores are BM25 sums (saturation 1.2, length weight 0.75) over the pitch's different words: rare words count more,
    repeats less and less, long descriptions less. Games that share no word with the pitch are not returned. Reads the
    tables of ``build_search_index`` alone.
    """
    asked = [row.word for row in spark.range(1).select(F.explode(F.array_distinct(words_of(F.lit(pitch).cast("string")))).alias("word")).collect()]
    total = read_table(spark, root, "totals").first()
    games_with = F.col("games")
    rarity = F.log(1 + (total.games - games_with + 0.5) / (games_with + 0.5))
    # at most one row for each word of the pitch
    weights = F.broadcast(read_table(spark, root, "words").where(F.col("word").isin(asked)).select("word", rarity.alias("rarity")))
    length = F.col("length") / F.lit(total.mean_length)
    part = F.col("rarity") * 2.2 * F.col("uses") / (F.col("uses") + 0.3 + 0.9 * length)
    scores = read_table(spark, root, "postings").where(F.col("word").isin(asked)).join(weights, "word").groupBy("game_id").agg(F.round(F.sum(part), 6).alias("score"))
    best_first = [F.desc("score"), F.asc("game_id")]
    best = scores.orderBy(*best_first).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*best_first)))
    return read_table(spark, root, "games").join(F.broadcast(best), "game_id").select("rank", "game_id", "name", "score")
