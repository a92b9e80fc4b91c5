"""Market reports over staged games.

Each report reads staging directly. Staging holds one row per game and every
column the reports need, so the one-to-one joins back to the fact and game
dimension are skipped; genre reports explode the label array in place of the
bridge join. Aggregations are declarative, so Spark combines partial results
on the map side before any shuffle, which keeps a dominant genre or price
point from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions import columns as C
from ludex.operators.keys import dense_key
from ludex.plans.staging import genre_listings, genre_pairs
from ludex.plans.star import dim_owners_tier

TREND_LO = 2000
TREND_HI = 2024


def _ranked(df: DataFrame, order: list, k: int | None, rank_col: str) -> DataFrame:
    """Top-k rows by ``order`` with a 1-based rank.

    With a k the limit runs first (a top-k sort), so the numbering window sees
    at most k rows. Without one, every row is numbered by the range-partitioned
    dense key, so no single task holds all rows.
    """
    if k is None:
        return dense_key(df, order, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    df = df.orderBy(*order).limit(k)
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _labels_once(stg: DataFrame) -> DataFrame:
    """One row per (game, usable label), and one row with a NULL label for a
    game without any; ``first`` marks exactly one row per game."""
    return stg.select(
        "*", F.posexplode_outer(C.usable_labels("genres")).alias("label_pos", "genre_name")
    ).withColumn("first", F.coalesce(F.col("label_pos") == 0, F.lit(True)))


def catalog_kpis(stg: DataFrame) -> DataFrame:
    """One row: staged games, distinct genres, summed reviews, mean paid price.

    A single aggregate over each game's labels: game-level measures count only
    the game's first row, so no second pass or join is needed.
    """
    first = F.col("first")
    return _labels_once(stg).agg(
        F.count_if(first).cast("long").alias("total_games"),
        F.count_distinct("genre_name").cast("long").alias("total_genres"),
        F.sum(F.when(first, C.review_total("positive", "negative"))).cast("long").alias("total_reviews"),
        C.round_half_away(
            F.avg(F.when(first & (F.col("price") > 0), F.col("price").cast("double"))), 2
        ).alias("avg_price"),
    )


def genre_trend(stg: DataFrame, lo: int = TREND_LO, hi: int = TREND_HI) -> DataFrame:
    """Distinct staged games per genre and release year within [lo, hi]."""
    pairs = genre_listings(stg.filter(F.col("release_year").between(lo, hi)), "release_year")
    return (
        pairs.groupBy("genre_name", "release_year")
        .agg(F.count_if("first_listing").alias("game_count"))
        .orderBy("genre_name", "release_year")
    )


def genre_totals(trend: DataFrame) -> DataFrame:
    """Sum of the yearly counts per genre."""
    return trend.groupBy("genre_name").agg(F.sum("game_count").cast("long").alias("game_count"))


def top_genres(trend: DataFrame, k: int = 8) -> DataFrame:
    """The k genres with the largest summed trend count; ties by name."""
    order = [F.desc("game_count"), F.asc("genre_name")]
    return _ranked(genre_totals(trend), order, k, "rank").select("rank", "genre_name")


def selected_genre_trend(trend: DataFrame, genres: list[str] | None = None, k: int = 8) -> DataFrame:
    """Trend rows for the chosen genres; by default the top k.

    The default selection is at most k rows, so the semi join broadcasts a
    bounded side.
    """
    if genres is None:
        chosen = top_genres(trend, k).select("genre_name")
        return trend.join(F.broadcast(chosen), "genre_name", "left_semi").select(
            "genre_name", "release_year", "game_count"
        )
    return trend.filter(F.col("genre_name").isin(list(dict.fromkeys(genres))))


def genre_leaderboard(trend: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc("game_count"), F.asc("genre_name")]
    return _ranked(genre_totals(trend), order, k, "rank").select("rank", "genre_name", "game_count")


def trend_genre_options(trend: DataFrame) -> DataFrame:
    """Distinct genres of the trend, numbered in byte order."""
    names = trend.select("genre_name").distinct()
    return dense_key(names, "genre_name", "position").select(F.col("position").cast("int"), "genre_name")


def _reviewed_at_least(stg: DataFrame, min_reviews: int) -> DataFrame:
    return stg.filter(C.review_total("positive", "negative") >= min_reviews)


def price_points(stg: DataFrame, max_price: float = 60, min_reviews: int = 10, min_games: int = 3) -> DataFrame:
    """Reception and audience per exact paid price with enough games."""
    games = _reviewed_at_least(stg, min_reviews).filter((F.col("price") > 0) & (F.col("price") <= max_price))
    return (
        games.groupBy("price")
        .agg(
            C.round_half_away(F.avg(C.positive_share("positive", "negative")) * 100, 1).alias("positive_rate_pct"),
            C.round_half_away(F.avg(C.owners_midpoint("estimated_owners")), 0).alias("avg_owners"),
            F.count(F.lit(1)).cast("long").alias("game_count"),
        )
        .filter(F.col("game_count") >= min_games)
        .orderBy("price")
    )


def price_bands(stg: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Games, reception and audience per labelled price band."""
    games = _reviewed_at_least(stg, min_reviews)
    return (
        games.groupBy(C.price_bucket("price").alias("price_bucket"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("game_count"),
            C.round_half_away(F.avg(C.positive_share("positive", "negative")) * 100, 1).alias("avg_positive_rate_pct"),
            C.round_half_away(F.avg(C.owners_midpoint("estimated_owners")), 0).alias("avg_owners_estimate"),
        )
        .orderBy("price_bucket")
    )


def genre_demand(stg: DataFrame) -> DataFrame:
    """Summed and mean owner midpoints and distinct games per genre."""
    pairs = genre_listings(stg.withColumn("midpoint", C.owners_midpoint("estimated_owners")), "midpoint")
    return (
        pairs.groupBy("genre_name")
        .agg(
            F.sum("midpoint").cast("long").alias("total_estimated_owners"),
            F.count_if("first_listing").alias("game_count"),
            C.round_half_away(F.avg("midpoint"), 0).alias("avg_owners_per_game"),
        )
        .orderBy(F.desc("total_estimated_owners"), F.asc("genre_name"))
    )


def top_genre_demand(demand: DataFrame, n: int | None = 15) -> DataFrame:
    order = [F.desc("total_estimated_owners"), F.asc("genre_name")]
    return _ranked(demand, order, n, "rank").select(
        "rank", "genre_name", "total_estimated_owners", "game_count", "avg_owners_per_game"
    )


def supply_demand(stg: DataFrame, min_games: int = 50) -> DataFrame:
    """Distinct games against summed midpoints for genres with enough games."""
    pairs = genre_listings(stg.withColumn("midpoint", C.owners_midpoint("estimated_owners")), "midpoint")
    return (
        pairs.groupBy("genre_name")
        .agg(
            F.count_if("first_listing").alias("total_games"),
            F.sum("midpoint").cast("long").alias("total_owners"),
        )
        .filter(F.col("total_games") >= min_games)
        .orderBy(F.desc("total_owners"), F.asc("genre_name"))
    )


def _with_tier(stg: DataFrame) -> DataFrame:
    tiers = dim_owners_tier(stg.sparkSession)
    return stg.withColumn("tier_id", C.owners_tier("estimated_owners")).join(F.broadcast(tiers), "tier_id")


def price_by_tier(stg: DataFrame) -> DataFrame:
    """Games and mean positive share per exact price and owner tier."""
    return (
        _with_tier(stg)
        .groupBy("price", "tier_label")
        .agg(
            F.count(F.lit(1)).cast("long").alias("game_count"),
            C.round_half_away(F.avg(C.positive_share("positive", "negative")) * 100, 1).alias("positive_rate_pct"),
        )
    )


def genre_by_tier(stg: DataFrame) -> DataFrame:
    """Distinct games and summed tier bounds per genre and owner tier."""
    pairs = genre_listings(_with_tier(stg), "tier_label", "range_min", "range_max")
    return pairs.groupBy("genre_name", "tier_label").agg(
        F.count_if("first_listing").alias("game_count"),
        F.sum("range_min").cast("long").alias("owners_min"),
        F.sum("range_max").cast("long").alias("owners_max"),
    )


def distinct_label_pairs(stg: DataFrame, *extra: str) -> DataFrame:
    """One row per game and distinct usable label (a repeat counts once)."""
    return stg.select("game_id", *extra, F.explode(F.array_distinct(C.usable_labels("genres"))).alias("genre_name"))


def genre_price_bands(stg: DataFrame) -> DataFrame:
    """Distinct games and mean positive share per genre and price band."""
    rows = distinct_label_pairs(
        stg.withColumn("price_bucket", C.price_bucket("price")).withColumn(
            "share", C.positive_share("positive", "negative")
        ),
        "price_bucket",
        "share",
    )
    return rows.groupBy("genre_name", "price_bucket").agg(
        F.count("*").alias("game_count"),
        C.round_half_away(F.avg("share") * 100, 1).alias("positive_rate_pct"),
    )


def genre_year_demand(stg: DataFrame, lo: int = TREND_LO, hi: int = TREND_HI) -> DataFrame:
    """Distinct games and summed midpoints per genre and release year."""
    pairs = genre_listings(
        stg.filter(F.col("release_year").between(lo, hi)).withColumn("midpoint", C.owners_midpoint("estimated_owners")),
        "release_year",
        "midpoint",
    )
    return pairs.groupBy("genre_name", "release_year").agg(
        F.count_if("first_listing").alias("game_count"),
        F.sum("midpoint").cast("long").alias("total_owners"),
    )


def tier_distribution(stg: DataFrame) -> DataFrame:
    """All six owner tiers with their staged game counts and review totals."""
    per_tier = (
        stg.groupBy(C.owners_tier("estimated_owners").alias("tier_id"))
        .agg(
            F.count(F.lit(1)).alias("game_count"),
            F.sum(C.review_total("positive", "negative")).alias("review_total"),
        )
    )
    tiers = dim_owners_tier(stg.sparkSession)
    return tiers.join(F.broadcast(per_tier), "tier_id", "left").select(
        "tier_id",
        "tier_label",
        "range_min",
        "range_max",
        F.coalesce("game_count", F.lit(0)).cast("long").alias("game_count"),
        F.coalesce("review_total", F.lit(0)).cast("long").alias("review_total"),
    )


def year_price_trend(stg: DataFrame) -> DataFrame:
    """Free and paid games and mean paid price per release year."""
    paid = F.col("price") > 0
    return (
        stg.filter(F.col("release_year").isNotNull())
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).cast("long").alias("game_count"),
            F.count_if(F.col("price") == 0).cast("long").alias("free_count"),
            F.count_if(paid).cast("long").alias("paid_count"),
            C.round_half_away(F.avg(F.when(paid, F.col("price").cast("double"))), 2).alias("avg_paid_price"),
        )
        .orderBy("release_year")
    )


def genre_review_quality(stg: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Mean positive share of well-reviewed games per genre."""
    rows = distinct_label_pairs(
        _reviewed_at_least(stg, min_reviews).withColumn("share", C.positive_share("positive", "negative")), "share"
    )
    return rows.groupBy("genre_name").agg(
        F.count("*").alias("game_count"),
        C.round_half_away(F.avg("share") * 100, 1).alias("positive_rate_pct"),
    )


def genre_growth_rates(stg: DataFrame, lo: int = TREND_LO, hi: int = TREND_HI) -> DataFrame:
    """Year-over-year change and share of the year's games per trend row.

    The previous year's count comes from a lag over each genre's rows (at most
    hi - lo + 1 rows per genre); a gap year counts as 0.
    """
    trend = genre_trend(stg, lo, hi)
    by_genre = Window.partitionBy("genre_name").orderBy("release_year")
    prev_year = F.lag("release_year").over(by_genre)
    prev_count = (
        F.when(F.col("release_year") == lo, F.lit(None).cast("long"))
        .when(prev_year == F.col("release_year") - 1, F.lag("game_count").over(by_genre))
        .otherwise(F.lit(0))
        .cast("long")
    )
    year_games = (
        stg.filter(F.col("release_year").between(lo, hi) & (F.size(C.usable_labels("genres")) > 0))
        .groupBy("release_year")
        .agg(F.count("*").alias("year_games"))
    )
    return (
        trend.withColumn("prev_count", prev_count)
        .join(year_games, "release_year")
        .select(
            "genre_name",
            "release_year",
            "game_count",
            "prev_count",
            F.try_divide((F.col("game_count") - F.col("prev_count")).cast("double") * 100, F.col("prev_count").cast("double")).alias("growth_pct"),
            "year_games",
            (F.col("game_count").cast("double") * 100 / F.col("year_games").cast("double")).alias("share_pct"),
        )
    )


def genre_trend_slope(stg: DataFrame, lo: int = TREND_LO, hi: int = TREND_HI) -> DataFrame:
    """Least-squares slope of each genre's yearly counts over [lo, hi].

    Years without a row count as 0. Since the centred years sum to zero over
    the full range, the slope reduces to sum((y - ybar) * c) over the genre's
    present rows divided by sum((y - ybar)^2) over all years, a plain
    aggregate with no per-year densification.
    """
    n = hi - lo + 1
    ybar = (lo + hi) / 2.0
    syy = sum((y - ybar) ** 2 for y in range(lo, hi + 1))
    trend = genre_trend(stg, lo, hi)
    return trend.groupBy("genre_name").agg(
        F.sum("game_count").cast("long").alias("total_games"),
        F.count(F.lit(1)).cast("long").alias("years_present"),
        (F.sum((F.col("release_year") - F.lit(ybar)) * F.col("game_count")) / F.lit(syy if n > 1 else float("nan"))).alias("slope"),
    )


def genre_cooccurrence(stg: DataFrame) -> DataFrame:
    """Pairs of distinct labels listed together, with shared counts and Jaccard.

    Pairs are formed inside each game's own label list (a row-local array
    operation), never by joining games of a genre with each other.
    """
    labels = stg.select("game_id", F.array_sort(F.array_distinct(C.usable_labels("genres"))).alias("labels"))
    pair_arrays = labels.select(
        "game_id",
        F.explode(
            F.flatten(
                F.transform(
                    "labels",
                    lambda a, i: F.transform(
                        F.slice("labels", i + 2, F.greatest(F.size("labels") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    shared = pair_arrays.groupBy(F.col("pair.genre_a").alias("genre_a"), F.col("pair.genre_b").alias("genre_b")).agg(
        F.count("*").alias("shared_games")
    )
    per_label = (
        labels.select("game_id", F.explode("labels").alias("genre"))
        .groupBy("genre")
        .agg(F.count("*").alias("games"))
    )
    a = per_label.select(F.col("genre").alias("genre_a"), F.col("games").alias("games_a"))
    b = per_label.select(F.col("genre").alias("genre_b"), F.col("games").alias("games_b"))
    return (
        shared.join(a, "genre_a")
        .join(b, "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "shared_games",
            "games_a",
            "games_b",
            (F.col("shared_games") / (F.col("games_a") + F.col("games_b") - F.col("shared_games"))).alias("jaccard"),
        )
    )


# Sketch size for approximate distinct counts: 2^14 buckets give a relative
# standard error near 0.8% (under 2% at 95%), and small counts stay exact.
SKETCH_LG_K = 14


def approx_distinct(c, lg_k: int = SKETCH_LG_K):
    """Distinct count from a mergeable HLL sketch (DataSketches). Below a few
    thousand values the sketch keeps exact coupons, so small groups come out
    exact; above, the error follows the sketch size."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("long")


def approx_genre_trend(stg: DataFrame, lo: int = TREND_LO, hi: int = TREND_HI) -> DataFrame:
    """Genre trend with sketch-based distinct counts; the partial sketches
    merge on the map side, so no game ids are shuffled per group."""
    pairs = genre_pairs(stg.filter(F.col("release_year").between(lo, hi)), "release_year")
    return pairs.groupBy("genre_name", "release_year").agg(approx_distinct("game_id").alias("game_count"))


def approx_genre_demand(stg: DataFrame) -> DataFrame:
    pairs = genre_pairs(stg.withColumn("midpoint", C.owners_midpoint("estimated_owners")), "midpoint")
    return pairs.groupBy("genre_name").agg(
        F.sum("midpoint").cast("long").alias("total_estimated_owners"),
        approx_distinct("game_id").alias("game_count"),
        C.round_half_away(F.avg("midpoint"), 0).alias("avg_owners_per_game"),
    )


def approx_catalog_kpis(stg: DataFrame) -> DataFrame:
    """Headline figures with sketch-based distinct counts of games and genres."""
    first = F.col("first")
    return _labels_once(stg).agg(
        approx_distinct(F.when(first, F.col("game_id"))).alias("total_games"),
        approx_distinct("genre_name").alias("total_genres"),
        F.sum(F.when(first, C.review_total("positive", "negative"))).cast("long").alias("total_reviews"),
        C.round_half_away(
            F.avg(F.when(first & (F.col("price") > 0), F.col("price").cast("double"))), 2
        ).alias("avg_price"),
    )


CUBE_DIMENSIONS = ("genre_name", "release_year", "tier_label", "price_bucket")


def market_cube(stg: DataFrame) -> DataFrame:
    """Games, reviews and owners for every combination of genre, release year, owner tier and price band.

    There is one group of rows for each of the 16 subsets of the dimensions, named in ``dims``; dimensions outside
    the subset are NULL, and an unknown release year is a NULL value within it. A game counts once in each row.
    Subsets with the genre read one row per game and distinct label, the others one row per game.
    """
    games = _with_tier(stg).select(
        "genres", "release_year", "tier_label", C.price_bucket("price").alias("price_bucket"),
        F.coalesce(C.review_total("positive", "negative"), F.lit(0)).alias("reviews"), C.owners_midpoint("estimated_owners").alias("owners"),
    )
    labelled = games.withColumn("genre_name", F.explode(F.array_distinct(C.usable_labels("genres"))))

    def cube(rows: DataFrame, always: tuple[str, ...]) -> DataFrame:
        free = [F.col(d) for d in CUBE_DIMENSIONS if d not in ("genre_name", *always)]
        sets = [[*map(F.col, always), *(c for i, c in enumerate(free) if subset >> i & 1)] for subset in range(1 << len(free))]
        used = [d for d in CUBE_DIMENSIONS if d != "genre_name" or always]
        named = F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in used))
        return rows.groupingSets(sets, *map(F.col, used)).agg(
            named.alias("dims"), F.count("*").alias("game_count"),
            F.coalesce(F.sum("reviews"), F.lit(0)).alias("total_reviews"), F.coalesce(F.sum("owners"), F.lit(0)).alias("total_owners"),
        )

    both = cube(labelled, ("genre_name",)).unionByName(cube(games, ()).withColumn("genre_name", F.lit(None).cast("string")))
    return both.select("dims", *CUBE_DIMENSIONS, "game_count", "total_reviews", "total_owners")


def best_launch_prices(stg: DataFrame, min_reviews: int = 10, min_games: int = 3) -> DataFrame:
    """Each genre's price band with the highest mean share of positive reviews; of equal ones the cheapest.

    Only games with ``min_reviews`` reviews count, and only bands with ``min_games`` such games."""
    rated = _reviewed_at_least(stg, min_reviews).select("game_id", "genres", C.price_bucket("price").alias("price_bucket"), C.positive_share("positive", "negative").alias("share"))
    bands = distinct_label_pairs(rated, "price_bucket", "share").groupBy("genre_name", "price_bucket").agg(F.avg("share").alias("mean"), F.count("*").alias("games"))
    ranked = bands.where(F.col("games") >= min_games).groupBy("genre_name").agg(F.collect_list(F.struct("price_bucket", "mean")).alias("bands"), F.max("mean").alias("best"))
    # bands sort by price, and there are seven at most
    equal = F.filter("bands", lambda band: band["mean"] >= F.col("best") - 1e-9)
    return ranked.select("genre_name", F.array_min(F.transform(equal, lambda band: band["price_bucket"])).alias("best_price_bucket"))


def genre_decision_report(stg: DataFrame, min_games: int = 50) -> DataFrame:
    """Per genre with enough games: is it growing, has it players, and which launch price suits it.

    ``verdict`` compares a genre with the medians over the report: 'opportunity' if it has more owners per game and
    fewer games, 'saturated' if it has fewer owners per game and more games, else 'neither'."""
    supply = supply_demand(stg, min_games).withColumn("owners_per_game", F.col("total_owners") / F.col("total_games"))
    usual = lambda measure: supply.agg(F.median(measure)).scalar()
    richer = F.signum(F.col("owners_per_game") - usual("owners_per_game"))
    rarer = F.signum(usual("total_games") - F.col("total_games"))
    verdict = F.when((richer > 0) & (rarer > 0), "opportunity").when((richer < 0) & (rarer < 0), "saturated").otherwise("neither")
    return (
        supply.join(genre_trend_slope(stg).select("genre_name", "slope"), "genre_name", "left")
        .join(best_launch_prices(stg), "genre_name", "left")
        .select("genre_name", "total_games", "total_owners", "owners_per_game", "slope", "best_price_bucket", verdict.alias("verdict"))
    )
