"""Missing values, filled holes, genre changes and tag niches against plain Python. All records are made up."""

from __future__ import annotations

import datetime
import itertools
import json
import random
import statistics

import pytest
from pyspark.sql import functions as F

from ludex.plans import catalogue, changes, flatten, gaps, history, ingest, staging
from ludex.sources.records import RECORD_SCHEMA
from tests.helpers import bag

START = datetime.date(2026, 1, 1)
RANGES = {"0 - 20000": 10_000, "20000 - 50000": 35_000, "0 - 0": 0, None: 0}


def make_records() -> list[tuple]:
    """A dump a day in which fields go missing at random, and on day 30 nearly every price."""
    rng, rows = random.Random(11), []
    for d in range(40):
        day = START + datetime.timedelta(days=d)
        for pos in range(25):
            key = str(rng.randrange(30) if rng.random() < 0.7 else 1)
            body = {
                "name": rng.choice([f"Game {key}"] * 20 + [None, "X (Removed from steam store)", "Y (REMOVED FROM STEAM STORE)"]),
                "price": None if rng.random() < (0.9 if d == 30 else 0.1) else rng.choice([9.99, "4.99", 0, "free"]),
                "positive": rng.choice([10 * d, None]), "negative": rng.choice([d, "3", None]),
                "estimated_owners": rng.choice(list(RANGES)), "release_date": rng.choice(["Jan 20, 2025", "soon", None]),
                "genres": rng.choice([["A"], ["B", "A", "A"], ["C", "", None], [], None]),
            }
            if rng.random() < 0.2:
                del body["genres"], body["positive"]
            rows.append((f"landing/catalog/{day}/shard-{d:03d}.json", pos, None, key, rng.choice([json.dumps(body)] * 20 + ["null", '"gone"'])))
    rows += [(f, p, None, k, b) for f, p, _, k, b in rows[:60]]  # landed twice
    return [*rows, ("landing/catalog/2026-02-20/broken.json", 0, None, "1", "{"), ("landing/catalog/2026-02-20/broken.json", 1, None, "2", '{"name":"never"}')]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(make_records(), RECORD_SCHEMA)


@pytest.fixture(scope="module")
def versions(spark, records):
    """All countable records once with their typed fields, oldest first."""
    typed = flatten.type_json_documents(
        records.where("dump_file not like '%broken%' and body like '{%'").select(F.col("app_key").alias("_id"), F.col("body").alias("doc"), "dump_file", "file_pos"),
        "dump_file", "file_pos",
    )
    return sorted({(r.dump_file, r.file_pos): r for r in typed.collect()}.values(), key=lambda r: (r.dump_file, r.file_pos))


def test_drift_compares_each_day_with_the_days_before(records, versions):
    days: dict[str, list] = {}
    for r in versions:
        days.setdefault(r.dump_file.split("/")[2], []).append(r)
    expected = []
    for field in gaps.FIELDS:
        shares: list[float] = []
        for day, rows in sorted(days.items()):
            share, past = sum(r[field] is None for r in rows) / len(rows), shares[-30:]
            usual = statistics.fmean(past) if len(past) >= 7 else None
            alert = usual is not None and share - usual > 0.01 and share - usual > 3 * statistics.pstdev(past)
            expected.append((datetime.date.fromisoformat(day), field, len(rows), share, usual, None if usual is None else alert))
            shares.append(share)
    assert bag(gaps.dump_drift_report(records).collect()) == bag(expected)
    assert [e[:2] for e in expected if e[5] and e[1] == "price"] == [(START + datetime.timedelta(days=30), "price")]


def test_holes_are_filled_from_the_newest_record_that_has_a_value(records, versions):
    flat = {r.game_id: r for r in flatten.flatten_documents(ingest.ingest_documents(records)).collect()}
    expected = []
    for game, newest in flat.items():
        values, filled = newest.asDict(), []
        for field in gaps.FILLED_FIELDS:
            missing = (None, "0 - 0") if field == "estimated_owners" else (None,)
            given = [r[field] for r in versions if r.game_id == game and r[field] not in missing]
            if newest[field] in missing and given:
                values[field] = given[-1]
                filled.append(field)
        expected.append((*values.values(), filled))
    result = gaps.fill_missing_from_history(records)
    assert result.columns == [*staging.FLAT_COLUMNS, "filled_fields"]
    assert bag(result.collect()) == bag(expected) and any(e[-1] for e in expected)


def test_genre_changes_add_up(records):
    before, after = START + datetime.timedelta(days=9), START + datetime.timedelta(days=33)

    def staged(day: datetime.date) -> dict[tuple, int]:
        games = staging.stage_games(flatten.flatten_documents(history.catalog_as_of(records, day))).collect()
        return {
            (genre, measure, g.game_id): value
            for g in games for genre in set(g.genres or []) - {None, ""}
            for measure, value in (("games", 1), ("owners", RANGES[g.estimated_owners]), ("reviews", 0 if None in (g.positive, g.negative) else g.positive + g.negative))
        }

    old, new = staged(before), staged(after)
    expected = []
    for genre, measure in {k[:2] for k in old | new}:
        games = {k[2] for k in old | new if k[:2] == (genre, measure)}
        pairs = {g: (old.get((genre, measure, g)), new.get((genre, measure, g))) for g in games}
        gain = {g: (b or 0) - (a or 0) for g, (a, b) in pairs.items()}
        part = lambda a_missing, b_missing: sum(gain[g] for g, (a, b) in pairs.items() if (a is None, b is None) == (a_missing, b_missing))
        top = min((-abs(x), g) for g, x in gain.items())
        expected.append((genre, measure, sum(a or 0 for a, _ in pairs.values()), sum(b or 0 for _, b in pairs.values()), part(True, False), part(False, True), part(False, False), top[1] if top[0] else None))
    rows = changes.explain_genre_changes(records, before, after).collect()
    assert bag(rows) == bag(expected)
    assert all(r.value_after - r.value_before == r.from_new + r.from_gone + r.from_changed for r in rows)
    assert changes.explain_genre_changes(records.limit(0), None, None).count() == 0


def test_niches_are_all_frequent_tag_sets(spark):
    rng = random.Random(5)
    games = []
    for i in range(300):
        tags = [{"tag": t, "votes": 1} for t in rng.choices(["Horror", "co-op", "Émigré", "Space", "a", "", None], k=rng.randrange(8))]
        games.append((str(i), f"Game {i}", rng.choice([tags] * 9 + [None]), "1", "1", rng.choice(list(RANGES)), None))
    docs = spark.createDataFrame(games, "_id string, name string, tags array<struct<tag string, votes bigint>>, positive string, negative string, estimated_owners string, release_date string")
    sets: dict[tuple, list[int]] = {}
    for g in games:
        if RANGES[g[5]]:
            tags = sorted({t["tag"] for t in g[2] or []} - {None, ""}, key=str.encode)
            for size in (1, 2, 3):
                for niche in itertools.combinations(tags, size):
                    sets.setdefault(niche, []).append(RANGES[g[5]])
    mean = {niche: sum(owners) / len(owners) for niche, owners in sets.items()}
    expected = []
    for niche, owners in sets.items():
        if len(owners) >= 12:
            parts = [mean[p] for size in range(1, len(niche)) for p in itertools.combinations(niche, size)]
            expected.append((*niche, *[None] * (3 - len(niche)), len(owners), sum(owners), mean[niche], mean[niche] > max(parts) if parts else None))
    assert len(expected) < len(sets) and any(e[2] for e in expected)
    assert bag(catalogue.market_niches(docs, min_games=12).collect()) == bag(expected)
