"""Launch rivals against comparing all pairs. All games are made up for the test."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from ludex.functions.lookups import TIER_OF_RANGE
from ludex.plans.rivals import genre_sets, launch_rivals
from ludex.plans.staging import stage_games
from tests.helpers import bag

FLAT = "game_id string, name string, genres array<string>, price float, positive int, negative int, estimated_owners string, release_date date"


def test_rivals_match_all_pairs(spark):
    rng = random.Random(4)
    many = [f"g{i}" for i in range(14)]
    ranges = [*TIER_OF_RANGE, "unknown"]
    rows = []
    for i in range(400):
        genres = rng.choice([rng.choices(["Indie", "indie", "Indie ", "A", "B", "C", "D", "", None], k=rng.randrange(9))] * 20 + [None, [*many, "A"], many[3:]])
        date = rng.choice([datetime.date(2025, 1, 1) + datetime.timedelta(days=rng.randrange(120))] * 9 + [None])
        rows.append((str(i), rng.choice(["Game"] * 15 + ["Game (removed from steam store)"]), genres, 1.0, 1, 1, rng.choice(ranges), date))
    rows.append(("alone", "Game", ["A"], 1.0, 1, 1, "0 - 20000", datetime.date(1999, 1, 1)))
    stg = stage_games(spark.createDataFrame(rows, FLAT))
    games = [(g.game_id, g.release_date, set(g.genres or []) - {None, ""}, TIER_OF_RANGE.get(g.estimated_owners, 1)) for g in stg.collect()]
    games = [g for g in games if g[1] and g[2]]
    assert sum(len(g[2]) > 10 for g in games) > 5
    for days in (0, 14):
        expected = []
        for game, date, labels, tier in games:
            tiers = [t for other, d, l, t in games if other != game and abs((d - date).days) <= days and l & labels]
            expected.append((game, date, len(tiers), sum(t > tier for t in tiers)))
        assert bag(launch_rivals(stg, days).collect()) == bag(expected)
    assert ("alone", datetime.date(1999, 1, 1), 0, 0) in expected
    assert launch_rivals(stg.limit(0)).count() == 0


def test_only_dates_near_games_of_many_genres_are_paired(spark):
    days = [datetime.date(2025, 1, 1) + datetime.timedelta(days=d) for d in (0, 3, 40, 40)]
    genres = [[f"g{i}" for i in range(12)], ["g3"], ["g3"], ["g3", "x"]]
    rows = [(str(i), "Game", g, 1.0, 1, 1, "0 - 20000", d) for i, (g, d) in enumerate(zip(genres, days))]
    rivals = launch_rivals(stage_games(spark.createDataFrame(rows, FLAT)))
    assert bag(rivals.collect()) == bag([(str(i), d, 1, 0) for i, d in enumerate(days)])
    plan = rivals._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "strategy=broadcast" in plan


def test_repeated_listings_and_odd_rows(spark):
    day = datetime.date(2025, 1, 1)
    games = [("1", ["A", "B"]), ("1", ["A", "B"]), ("2", ["B", None, ""]), ("3", [None]), ("4", None), ("5", ["C"])]
    stg = stage_games(spark.createDataFrame([(i, "Game", g, None, None, None, "0 - 20000", day) for i, g in games], FLAT))
    # both rows of a repeated game count, each among the other's rivals too
    assert bag(launch_rivals(stg).collect()) == bag([("1", day, 4, 0), ("2", day, 2, 0), ("5", day, 0, 0)])


def test_genre_sets_are_told_apart(spark):
    day = datetime.date(2025, 1, 1)
    genres = [["a", "b"], ["a1:b"], ["1:a1:b"], ["a", "1:b"], ["b"]]
    stg = stage_games(spark.createDataFrame([(str(i), "Game", g, 1.0, 1, 1, "0 - 20000", day) for i, g in enumerate(genres)], FLAT))
    assert bag(launch_rivals(stg).collect()) == bag([(str(i), day, n, 0) for i, n in enumerate([2, 0, 0, 1, 1])])
    sets = spark.createDataFrame([(["a", "b1:c", "é"],)], "labels array<string>").select(genre_sets(F.col("labels"))).first()[0]
    assert sets == ["", "1:a", "4:b1:c", "1:a4:b1:c", "1:é", "1:a1:é", "4:b1:c1:é", "1:a4:b1:c1:é"]
