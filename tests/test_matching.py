"""Duplicate listings and similar games against comparing all pairs. All games are made up for the tests."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

from ludex.operators.alike import similar_rows
from ludex.plans.matching import duplicate_listings, similar_games

DOCS = "_id string, name string, tags array<struct<tag:string,votes:bigint>>"


def cosine(a: Counter, b: Counter) -> float:
    return sum(a[t] * b[t] for t in a) / math.hypot(*a.values()) / math.hypot(*b.values())


def test_duplicates_chain_through_developers(spark):
    rng = random.Random(2)
    names = ["Ash", "ASH", " ash ", "Ash  Tree", "ash tree", "Ünder", "ünder", "", "  ", None, "Ash (Removed from steam store)"]
    docs = [(str(i), {"name": rng.choice(names), "developers": rng.choice([[], None, ["", 5]] + [rng.sample("abcdefghij", 2)] * 9)}) for i in range(90)]
    docs += [("0123", {"name": "Zero", "developers": ["z"]}), ("123", {"name": "zero", "developers": ["z", "z"]}), ("x", {"name": "alone"})]
    title = lambda d: " ".join(d["name"].lower().split(" ")).strip() if d["name"] and "Removed" not in d["name"] else ""
    clean = lambda d: " ".join(w for w in title(d).split(" ") if w)
    studios = lambda d: {x for x in d.get("developers") or [] if isinstance(x, str) and x}
    group = {i: i for i, _ in docs}
    changed = True
    while changed:
        changed = False
        for i, a in docs:
            for j, b in docs:
                if clean(a) and clean(a) == clean(b) and studios(a) & studios(b) and group[i] > group[j]:
                    group[i], changed = group[j], True
    sizes = Counter(group.values())
    expected = {(group[i], i, d["name"]) for i, d in docs if sizes[group[i]] > 1}
    raw = spark.createDataFrame([(i, json.dumps(d)) for i, d in docs], "_id string, doc string")
    assert {tuple(r) for r in duplicate_listings(raw).collect()} == expected and ("0123", "123", "zero") in expected


def test_similar_games_are_close_to_the_truly_nearest(spark):
    """Half of the games share a tag; the bounds are 90 % of the best sum for 95 % of the games."""
    rng = random.Random(6)
    tags = [f"tag {i}" for i in range(60)]
    games = {str(i): Counter({"Indie": rng.randint(1, 99)} if i % 2 else {}) + Counter({t: rng.randint(1, 500) for t in rng.sample(tags, rng.randint(1, 9))}) for i in range(3000)}
    rows = [(i, "n", [*votes.items(), ("Indie", 0), ("", 7), (None, 3), ("tag 1", None)]) for i, votes in games.items()]
    rows += [("none", "n", None), ("gone", "n (Removed from steam store)", [("tag 1", 5)]), ("lonely", "n", [("of its own", 2)])]
    found: dict[str, list] = {}
    for r in similar_games(spark.createDataFrame(rows, DOCS), k=10).orderBy("game_id", "rank").collect():
        found.setdefault(r.game_id, []).append(r)
        assert abs(r.similarity - cosine(games[r.game_id], games[r.similar_id])) < 1e-9 and r.game_id != r.similar_id
    good = 0
    sample = rng.sample(sorted(games), 300)
    for game in sample:
        rows = found[game]
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len({r.similar_id for r in rows}) == len(rows) <= 10
        assert [r.similarity for r in rows] == sorted((r.similarity for r in rows), reverse=True)
        best = sorted((cosine(games[game], other) for i, other in games.items() if i != game), reverse=True)[:10]
        good += sum(r.similarity for r in rows) >= 0.9 * sum(best)
    assert good >= 0.95 * len(sample) and set(found) == set(games)


def test_small_tables_are_compared_whole(spark):
    rows = [(i, [(f"f{i % 3}", 1.0), ("all", 0.5 + i)]) for i in range(5)] + [(9, [])]
    found = similar_rows(spark.createDataFrame(rows, "id long, features array<struct<feature:string,weight:double>>"), k=10).collect()
    assert {(r.id, r.similar_id) for r in found} == {(i, j) for i in range(5) for j in range(5) if i != j}
    assert similar_rows(spark.createDataFrame([], "id long, features array<struct<feature:string,weight:double>>")).count() == 0
