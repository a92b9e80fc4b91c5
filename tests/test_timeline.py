"""Histories, snapshots and price studies over daily states, against plain Python. All records are made up."""

from __future__ import annotations

import datetime
import json
import random
import statistics

import pytest

from ludex.functions.columns import owners_tier
from ludex.plans import flatten, history, ingest, staging, timeline
from ludex.sources.records import RECORD_SCHEMA
from tests.helpers import bag

START = datetime.date(2026, 1, 5)


def make_records(seed: int = 4, games: int = 25, days: int = 40) -> list[tuple]:
    """Dumps every six days with games that change price, name and reviews, go and come back."""
    rng, rows = random.Random(seed), []
    for d in range(days):
        day = START + datetime.timedelta(days=6 * d)
        file = f"landing/catalog/{day}/shard-000-{d:05d}.json"
        for pos in range(games // 2):
            key = str(rng.randrange(games) if rng.random() < 0.7 else 1)
            body = {
                "name": rng.choice([f"Game {key}"] * 14 + ["Other", None, "X (Removed from steam store)", "Y (REMOVED FROM STEAM STORE)"]),
                "price": rng.choice([9.99, 9.99, 9.99, "4.99", 19.99, 0, None]), "positive": rng.choice([10 * d, 10 * d, 12 * d, None]), "negative": d,
                "estimated_owners": rng.choice(["0 - 20000", "20000 - 50000", "0 - 0"]), "release_date": rng.choice(["Jan 20, 2026"] * 4 + ["soon"]), "genres": ["A"],
            }
            rows.append((file, pos, None, key, rng.choice([json.dumps(body)] * 15 + ["null"])))
    rows += [(f, p, None, k, b) for f, p, _, k, b in rows[: games]]  # landed twice
    return [*rows, ("landing/catalog/2026-03-03/broken.json", 0, None, "1", "{"), ("landing/catalog/2026-03-03/broken.json", 1, None, "2", '{"name":"never"}')]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(make_records(), RECORD_SCHEMA)


@pytest.fixture(scope="module")
def states(spark, records):
    return spark.createDataFrame(timeline.daily_states(records).collect(), timeline.daily_states(records).schema)


def by_game(states) -> dict[str, list]:
    games: dict[str, list] = {}
    for r in sorted(states.collect(), key=lambda r: (r.game_id, r.dump_day)):
        games.setdefault(r.game_id, []).append(r)
    return games


def test_states_are_those_of_the_catalogue_on_each_day(records, states):
    rows = states.collect()
    assert len({(r.game_id, r.dump_day) for r in rows}) == len(rows)
    for day in (START + datetime.timedelta(days=6 * 7), START + datetime.timedelta(days=6 * 30)):
        flat = flatten.flatten_documents(history.catalog_as_of(records, day).select("_id", "doc"))
        last = {g: [r for r in rs if r.dump_day <= day] for g, rs in by_game(states).items()}
        assert bag(flat.collect()) == bag([[r[-1][c] for c in flat.columns] for r in last.values() if r and r[-1].listed])


def test_history_has_one_row_per_run_of_equal_states(records, states):
    expected = []
    for game, rows in by_game(states).items():
        before = None
        for r in rows:
            state = (r.name, r.price, r.release_date and r.release_date.year) if r.listed else None
            if state != before:
                if before:
                    expected[-1][5:] = [r.dump_day, False]
                if state:
                    expected.append([game, *state, r.dump_day, None, True])
            before = state
    found = timeline.game_history(states)
    assert bag(found.collect()) == bag(expected)
    current = found.where("is_current").select("game_id", "name", "price", "release_year")
    flat = flatten.flatten_documents(ingest.ingest_documents(records))
    assert bag(current.collect()) == bag((r.game_id, r.name, r.price, r.release_date and r.release_date.year) for r in flat.collect())


def test_monthly_snapshots_carry_states_forward(spark, records, states, out_dir):
    snapshots = timeline.monthly_snapshots(states, timeline.last_dump_month(records))
    found = {(r.snapshot_month, r.game_id): tuple(r)[2:] for r in snapshots.collect()}
    assert len(found) == snapshots.count()
    expected, before = {}, {}
    for month in range(1, 9):
        first, following = datetime.date(2026, month, 1), datetime.date(2026, month + 1, 1)
        flat = flatten.flatten_documents(history.catalog_as_of(records, following - datetime.timedelta(days=1)).select("_id", "doc"))
        now = {r.game_id: r for r in staging.stage_games(flat).withColumn("tier_id", owners_tier("estimated_owners")).collect()}
        for game, r in now.items():
            counts = [r.positive, r.negative, *((before[game].positive, before[game].negative) if game in before else (None,))]
            gained = None if None in counts else counts[0] + counts[1] - counts[2] - counts[3]
            expected[first, game] = (r.tier_id, r.positive, r.negative, gained)
        before = now
    assert found == expected

    table = timeline.write_monthly_snapshots(snapshots, out_dir)
    assert bag(table.collect()) == bag(snapshots.collect())
    march = datetime.date(2026, 3, 1)
    table = timeline.write_monthly_snapshots(snapshots.where("game_id = '1'"), out_dir, (march, march))
    assert {(r.snapshot_month, r.game_id) for r in table.collect()} == {k for k in found if k[0] != march or k[1] == "1"}


def priced(states) -> dict[str, list]:
    whole = lambda r: r.listed and None not in (r.price, r.positive, r.negative)
    return {g: [r for r in rows if whole(r)] for g, rows in by_game(states).items()}


def test_price_cuts_are_compared_with_the_run_before(states):
    expected = []
    for game, rows in priced(states).items():
        runs = [r for before, r in zip([None, *rows], rows) if before is None or before.price != r.price]
        rate = lambda a, b: (b.positive + b.negative - a.positive - a.negative) / (b.dump_day - a.dump_day).days
        for i, run in enumerate(runs[1:], 1):
            if 0 < run.price < runs[i - 1].price:
                end = runs[i + 1] if i + 1 < len(runs) else None
                expected.append((game, run.dump_day, end and end.dump_day, runs[i - 1].price, run.price, end and rate(run, end), rate(runs[i - 1], run)))
    assert bag(timeline.price_cut_effects(states).collect()) == bag(expected) and len(expected) > 20


def test_launch_outcomes(states):
    bands: dict[float, list] = {}
    for rows in priced(states).values():
        dates = [r.release_date for r in rows if r.release_date]
        launch = next((r for r in rows if dates and r.dump_day >= dates[-1]), None)
        if launch and (launch.dump_day - dates[-1]).days <= 30:
            end = next((r for r in rows if (r.dump_day - launch.dump_day).days >= 90), None)
            if end:
                gain = (end.positive + end.negative - launch.positive - launch.negative) / (end.dump_day - launch.dump_day).days
                bands.setdefault(launch.price, []).append((gain, 100 * end.positive / (end.positive + end.negative)))
    expected = [(len(x), statistics.median(g for g, _ in x), statistics.mean(p for _, p in x)) for x in bands.values()]
    assert bag(r[1:] for r in timeline.launch_price_outcomes(states).collect()) == bag(expected) and expected


def test_no_records(spark, records):
    none = timeline.daily_states(records.limit(0))
    assert timeline.last_dump_month(records.limit(0)) is None
    assert [f(none).count() for f in (timeline.game_history, timeline.price_cut_effects, timeline.launch_price_outcomes)] == [0, 0, 0]
    assert timeline.monthly_snapshots(none, None).count() == 0
