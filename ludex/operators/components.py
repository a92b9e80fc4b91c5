"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.tables import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of edges ``a``, ``b``.

    Alternates two steps until the edges stop changing: every node links its larger neighbours to its smallest
    one, then its smaller neighbours. Each step is an aggregate and a join by node, so no component and no
    node's neighbours meet in one task's memory. Loops and null ends are ignored; an empty table gives none.
    """
    checkpoint_root(edges.sparkSession)
    downward = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = downward.union(downward.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        downward = smaller.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = downward.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return downward.select(F.col("a").alias("node"), F.col("b").alias("root")).union(downward.select("b", "b").distinct())
        before = now
