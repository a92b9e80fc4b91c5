"""Predicting a game's owner tier from what is known before its launch."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions import columns as C
from ludex.functions.lookups import FREE_PRICE_LABEL, OWNER_TIERS, PRICE_BANDS, TOP_PRICE_LABEL

BANDS = [FREE_PRICE_LABEL, *(label for _, label in PRICE_BANDS), TOP_PRICE_LABEL]


def launch_features(games: DataFrame) -> DataFrame:
    """``game_id`` and inputs of the model, from price, genres and release date alone."""
    price = F.coalesce(F.col("price").cast("double"), F.lit(0.0))
    bands = [(C.price_bucket("price") == label).cast("double").alias(f"band_{i}") for i, label in enumerate(BANDS)]
    return games.select(
        "game_id", *bands,
        F.log1p(F.greatest(price, F.lit(0.0))).alias("log_price"),
        F.coalesce(F.month("release_date"), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.array_distinct(C.usable_labels("genres")), F.array().cast("array<string>")).alias("genres"),
    )


def train_audience_model(games: DataFrame, genre_slots: int = 256) -> PipelineModel:
    """Multinomial logistic regression over staged games; it can be stored and predict games that are not yet out."""
    labelled = launch_features(games).join(games.select("game_id", (C.owners_tier("estimated_owners") - 1).cast("double").alias("label")), "game_id")
    numbers = [f"band_{i}" for i in range(len(BANDS))] + ["log_price", "month"]
    return Pipeline(stages=[
        HashingTF(inputCol="genres", outputCol="genre_slots", numFeatures=genre_slots, binary=True),
        VectorAssembler(inputCols=[*numbers, "genre_slots"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60),
    ]).fit(labelled)


def predict_audience(model: PipelineModel, games: DataFrame) -> DataFrame:
    """``game_id``, ``predicted_tier`` and ``probabilities`` of tiers 1 to 6 for games with price, genres and release date."""
    known = vector_to_array("probability")
    # tiers above the highest one learnt have no probability
    padded = F.concat(known, F.array_repeat(F.lit(0.0), F.lit(len(OWNER_TIERS)) - F.size(known)))
    scored = model.transform(launch_features(games)).select("game_id", padded.alias("probabilities"))
    likeliest = F.array_position("probabilities", F.array_max("probabilities")).cast("int")
    return scored.select("game_id", likeliest.alias("predicted_tier"), "probabilities")


def split_by_release(stg: DataFrame, split_year: int) -> tuple[DataFrame, DataFrame]:
    """Staged games released before the year, and those released in it or later."""
    return stg.where(F.col("release_year") < split_year), stg.where(F.col("release_year") >= split_year)


def prediction_report(predicted: DataFrame, learnt: DataFrame) -> DataFrame:
    """One row: predicted ``games``, the share that is right, and the share that always naming the learnt games'
    commonest tier gets right."""
    tiers = learnt.groupBy(C.owners_tier("estimated_owners").alias("tier_id")).agg(F.count("*").alias("n"))
    commonest = tiers.agg(F.max_by("tier_id", F.struct("n", -F.col("tier_id")))).scalar()
    right = lambda tier: F.avg((F.col("tier_id") == tier).cast("double"))
    return predicted.agg(F.count("*").alias("games"), right(F.col("predicted_tier")).alias("share_right"), right(commonest).alias("share_of_commonest"))
