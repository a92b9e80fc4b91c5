"""Cube, decision report, concentration, lineage and audience model against plain Python. All games are made up."""

from __future__ import annotations

import datetime
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ludex.functions import columns as C
from ludex.plans import audience, catalogue, flatten, ingest, lineage, market, refresh, staging
from ludex.sources.tables import new_scratch_dir
from tests import records_fixture as R
from tests.helpers import bag

FLAT = "game_id string, name string, genres array<string>, price float, positive int, negative int, estimated_owners string, release_date date"
OWNERS = ["0 - 20000", "20000 - 50000", "100000 - 200000", "500000 - 1000000", "odd"]


def make_games(n: int, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    one = lambda i: (
        str(i), "n", rng.choice([None, [], ["", None], ["A", "A"], ["A", "B"], ["B"], ["C", "A", "C"], ["D"]]), rng.choice([None, 0.0, 4.99, 9.99, 9.99, 70.0]),
        rng.choice([None, 0, 5, 40]), rng.choice([None, 0, 7, 30]), rng.choice(OWNERS), rng.choice([None, datetime.date(2020, 3, 1), datetime.date(2022, 5, 5), datetime.date(2025, 1, 1)]),
    )
    return [one(i) for i in range(n)]


@pytest.fixture(scope="module")
def staged(spark):
    return staging.stage_games(spark.createDataFrame(make_games(400), FLAT))


@pytest.fixture(scope="module")
def games(staged) -> list[dict]:
    """Staged games with the values of other, tested functions."""
    more = staged.select(
        "*", C.owners_midpoint("estimated_owners").alias("owners"), C.price_bucket("price").alias("price_bucket"), C.owners_tier("estimated_owners").alias("tier_id"),
    )
    labels = {t[0]: t[1] for t in C.tier_rows()}
    usable = lambda r: sorted({g for g in r.genres or [] if g})
    return [r.asDict() | {"labels": usable(r), "tier_label": labels[r.tier_id]} for r in more.collect()]


def test_cube_has_every_combination(staged, games):
    free, expected = market.CUBE_DIMENSIONS[1:], defaultdict(lambda: [0, 0, 0])
    for g in games:
        reviews = 0 if None in (g["positive"], g["negative"]) else g["positive"] + g["negative"]
        for with_genre in (False, True):
            for size in range(4):
                for dims in combinations(free, size):
                    for label in g["labels"] if with_genre else [None]:
                        key = (",".join((["genre_name"] if with_genre else []) + list(dims)), label, *(g[d] if d in dims else None for d in free))
                        for i, value in enumerate((1, reviews, g["owners"])):
                            expected[key][i] += value
    assert bag(market.market_cube(staged).collect()) == bag((*k, *v) for k, v in expected.items())
    assert market.market_cube(staged.limit(0)).where("dims <> ''").count() == 0


def test_decision_report(staged, games):
    by_genre = defaultdict(list)
    for g in games:
        for label in g["labels"]:
            by_genre[label].append(g)
    kept = {k: v for k, v in by_genre.items() if len(v) >= 30}
    # as in the supply report, a label listed twice brings a game's owners twice
    owners = {k: sum(g["owners"] * g["genres"].count(k) for g in v) for k, v in kept.items()}
    ratio = {k: owners[k] / len(v) for k, v in kept.items()}
    usual, usual_games = statistics.median(ratio.values()), statistics.median(map(len, kept.values()))
    slopes = {r.genre_name: r.slope for r in market.genre_trend_slope(staged).collect()}
    expected = []
    for k, v in kept.items():
        bands = defaultdict(list)
        for g in v:
            if None not in (g["positive"], g["negative"]) and g["positive"] + g["negative"] >= 10:
                bands[g["price_bucket"]].append(g["positive"] / (g["positive"] + g["negative"]))
        means = {b: statistics.mean(x) for b, x in bands.items() if len(x) >= 3}
        best = min(b for b, m in means.items() if m >= max(means.values()) - 1e-9)
        verdict = "opportunity" if ratio[k] > usual and len(v) < usual_games else "saturated" if ratio[k] < usual and len(v) > usual_games else "neither"
        expected.append((k, len(v), owners[k], ratio[k], slopes.get(k), best, verdict))
    assert bag(market.genre_decision_report(staged, min_games=30).collect()) == bag(expected) and len(expected) > 2


def test_concentration_of_publishers(spark):
    docs = [
        ("1", "a", "500000 - 1000000", ["A", "A", "B"], ["x", "y", "x"]), ("2", "b", "0 - 20000", ["A"], ["x"]), ("3", "c", "0 - 20000", ["A"], ["", None]),
        ("4", "d", "odd", ["Z"], ["q", "p"]), ("5", "e", "0 - 0", ["A"], ["never"]), ("6", "f", "0 - 20000", None, ["x"]), ("7", "g", "0 - 20000", ["S"], ["solo"]),
    ]
    table = spark.createDataFrame([(i, n, o, "1", "1", None, g, p) for i, n, o, g, p in docs], "_id string, name string, estimated_owners string, positive string, negative string, release_date string, genres array<string>, publishers array<string>")
    x, y, total = 760_000, 750_000, 1_510_000
    assert bag(catalogue.genre_concentration(table).collect()) == bag([
        ("A", 2, total, "x", x / total, (x * x + y * y) / total**2), ("B", 2, 1_500_000, "x", 0.5, 0.5), ("Z", 2, 0, None, None, None), ("S", 1, 10_000, "solo", 1.0, 1.0),
    ])


def test_lineage_agrees_with_the_daily_run(spark):
    records = R.records_df(spark, [*R.RECORDS, (R.F3, 7, None, "n1", '{"name":5}'), (R.F3, 8, None, "n2", R.game("x (Removed from steam store)")), (R.F3, 9, None, "n3", R.game("x (REMOVED from steam store)")), (R.F3, 10, None, "n4", R.game("x", estimated_owners="0 - 0"))])
    rows = {r.app_key: tuple(r)[1:] for r in lineage.trace_landed_games(records).collect()}
    assert set(rows) == {r.app_key for r in records.collect()}
    assert rows["1000"] == ("landed", "broken_file", R.BROKEN) and rows["400"] == ("landed", "not_object", R.F2) and rows["100"] == ("staged", None, R.F3)
    assert [rows[f"n{i}"][:2] for i in (1, 2, 3, 4)] == [("raw", "no_name"), ("raw", "removed_marker"), ("flat", "removed_marker"), ("flat", "no_data_range")]
    stages = Counter(r[0] for r in rows.values())
    counts = {r.stage: r.row_count for r in refresh.daily_catalog_refresh(spark, records, new_scratch_dir(spark, "daily"), fail_on_error=False).collect()}
    assert (stages["staged"], stages["flat"] + stages["staged"], len(rows) - stages["landed"]) == (counts["stg_game"], counts["flat"], counts["raw"])
    assert Counter(r[1] for r in rows.values())["not_object"] == counts["rejected"]
    flat = flatten.flatten_documents(ingest.ingest_documents(records))
    assert {k: r[1] for k, r in rows.items() if r[0] == "flat"} == {r.game_id: r.reason for r in staging.staging_rejects(flat).collect()}


def test_audience_is_learnt_from_launch_data_alone(spark):
    """The price band decides the tier here."""
    rng, tier_of = random.Random(3), {0.0: "500000 - 1000000", 4.99: "0 - 20000", 15.0: "20000 - 50000", 25.0: "0 - 20000"}
    rows = []
    for i in range(1200):
        price = rng.choice([0.0, 4.99, 4.99, 15.0, 25.0])
        rows.append((str(i), "n", rng.choice([None, ["A"], ["B", "A"]]), price, i, i, tier_of[price], datetime.date(2018 + i % 8, 1 + i % 12, 3)))
    table = staging.stage_games(spark.createDataFrame(rows, FLAT))
    learnt, later = audience.split_by_release(table, 2024)
    model = audience.train_audience_model(learnt)
    predicted = audience.predict_audience(model, later).join(later.select("game_id", C.owners_tier("estimated_owners").alias("tier_id")), "game_id")
    report = audience.prediction_report(predicted, learnt).first()
    assert report.games == later.count() == 300 and report.share_right >= 0.9 and 0.4 < report.share_of_commonest < 0.8
    folder = new_scratch_dir(spark, "model")
    model.write().save(folder)
    other = later.withColumn("positive", F.lit(0)).withColumn("estimated_owners", F.lit("0 - 20000")).withColumn("name", F.lit("?"))
    before, after = ({r.game_id: r.probabilities for r in audience.predict_audience(m, d).collect()} for m, d in ((model, later), (PipelineModel.load(folder), other)))
    for game, found in before.items():
        assert len(found) == 6 and sum(found) == pytest.approx(1, abs=1e-6) and found == pytest.approx(after[game], abs=1e-6)
