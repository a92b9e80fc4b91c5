"""Mixing sources to target weights by Poisson replication, with DataFrame operations only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.sources.tables import materialize, new_scratch_dir

DRAW_RATE = 20.0
"""Largest mean of a single draw; a document of a rarer source gets the sum of several draws."""


def uniform(*columns: str | Column) -> Column:
    """A number in [0, 1) fixed by the columns' values."""
    return F.call_function("shiftrightunsigned", F.xxhash64(*columns), F.lit(11)) / float(1 << 53)


def poisson(rate: Column, u: Column) -> Column:
    """The Poisson distribution with mean ``rate``, at most ``DRAW_RATE``, inverted at ``u``: the least n whose cumulative probability exceeds u."""
    most = math.ceil(DRAW_RATE + 12 * math.sqrt(DRAW_RATE))
    start = F.struct(F.lit(0).alias("n"), F.exp(-rate).alias("p"), F.exp(-rate).alias("total"))

    def step(s: Column, i: Column) -> Column:
        p = s["p"] * rate / i
        return F.when(u < s["total"], s).otherwise(F.struct(i.alias("n"), p.alias("p"), (s["total"] + p).alias("total")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, step, lambda s: s["n"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, alpha: float = 0.5, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mean number of copies of each source's documents, so that the sources' shares of text meet the weights
    and the total stays as it is. Without ``weights``, a source weighs its share of the text to the power ``alpha``."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(alpha)))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map()
        weighted = sizes.withColumn("weight", F.coalesce(F.try_element_at(given, F.col("source")), F.lit(0.0)))
    totals = weighted.agg(F.sum("size").alias("total_size"), F.sum("weight").alias("total_weight")).first()
    scale = (totals["total_size"] or 0) / (totals["total_weight"] or math.inf)
    return weighted.select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, alpha: float = 0.5, seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents, each repeated by its own draw from a Poisson distribution whose mean is its source's
    target repetition rate, shuffled over the whole result.

    ``weights`` gives sources their share of the text; sources it leaves out get none. Without it the shares
    follow the sources' sizes to the power ``alpha``, which lifts small sources. The draw depends on the seed,
    the id and the text only, so a rerun or a lost executor gives the same rows. Null sources are one source;
    null texts count as empty; repeated rows are drawn alike. The columns are those of ``docs``.
    """
    # a row per source, written so that Spark knows its size and sends it to the documents if it is small
    spark = docs.sparkSession
    rates = materialize(spark, source_rates(docs, weights, alpha, source_col, text_col), new_scratch_dir(spark, "source-rates"))
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("of"), uniform(F.lit(seed), F.col(id_col), F.col(text_col)).alias("u"))
    rated = rows.join(rates, F.col("of").eqNullSafe(F.col("source"))).where("rate > 0").withColumn("draws", F.ceil(F.col("rate") / DRAW_RATE))
    # sums of Poisson draws are Poisson draws
    draws = rated.select("row", "u", (F.col("rate") / F.col("draws")).alias("rate"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("draws"))).alias("draw"))
    counted = draws.select("row", "rate", uniform("u", "draw").alias("u")).withColumn("copies", poisson(F.col("rate"), F.col("u")))
    copies = counted.where("copies > 0").select("row", "u", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    placed = copies.select("row", F.xxhash64("u", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")
