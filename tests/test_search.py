"""Search in descriptions against scoring every game in plain Python. All descriptions are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ludex.plans import search
from ludex.plans.search import build_search_index, first_description, search_games
from ludex.sources.tables import read_table

DOCS = "_id string, name string, about_the_game string"


def scores(docs: list[tuple], pitch: str) -> list[tuple]:
    """Every matching game, best first. Python's word characters are letters and numbers here, but for the underscore."""
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    games = {i: (name, Counter(words(about))) for i, name, about in docs if name is not None and "(Removed" not in name and words(about)}
    mean = sum(c.total() for _, c in games.values()) / len(games)
    found = []
    for game, (name, counts) in games.items():
        total = 0.0
        for word in set(words(pitch)) & set(counts):
            n = sum(word in c for _, c in games.values())
            total += math.log(1 + (len(games) - n + 0.5) / (n + 0.5)) * 2.2 * counts[word] / (counts[word] + 0.3 + 0.9 * counts.total() / mean)
        if total:
            found.append((game, name, round(total, 6)))
    return sorted(found, key=lambda x: (-x[2], x[0]))


def test_best_matches_come_first(spark, out_dir):
    rng = random.Random(8)
    words = ["Space", "space", "trader", "ÉPÉE", "épée", "2", "42nd", "the", "The", "the", "dungeon", "农场", "x_y"]
    text = lambda: "".join(w + rng.choice([" ", ", ", "\n", "-", "!"]) for w in rng.choices(words, k=rng.choice([0, 1, 3, 30])))
    docs = [(str(i), rng.choice([f"Game {i % 7}"] * 9 + [None, "G (Removed from steam store)"]), rng.choice([text()] * 9 + [None, "... !"])) for i in range(300)]
    docs.append(("long", "Long", "the deep " * 50_000))
    build_search_index(spark, spark.createDataFrame(docs, DOCS), out_dir)
    for pitch, k in (("A space-trader with an épée", 20), ("the 42nd", 7), ("THE!", 500), ("deep", 5), ("nowhere", 5), ("?", 5), ("", 5), (None, 5)):
        rows = [tuple(r) for r in search_games(spark, out_dir, pitch, k).orderBy("rank").collect()]
        assert rows == [(i, *found) for i, found in enumerate(scores(docs, pitch)[:k], 1)]


def test_punctuation_order_repeats_and_case_do_not_matter(spark, out_dir):
    docs = spark.createDataFrame([("2", "B", "Trade in deep space."), ("10", "A", " "), ("1", None, "space"), ("3", "C", "Farm, trade, farm")], DOCS)
    build_search_index(spark, docs, out_dir)
    assert first_description(docs) == "Trade in deep space."
    assert search_games(spark, out_dir, "farm trade").collect() == search_games(spark, out_dir, "TRADE... trade & Farm").collect() != []


def test_no_descriptions(spark, out_dir):
    docs = spark.createDataFrame([("1", "A", None)], DOCS)
    build_search_index(spark, docs, out_dir)
    assert first_description(docs) is None and search_games(spark, out_dir, "farm").count() == 0


def test_no_task_sorts_more_words_when_there_are_more_games(spark, out_dir, monkeypatch):
    monkeypatch.setattr(search, "TASK_WORDS", 1_000, raising=False)
    docs = [(str(i), f"Game {i}", f"the w{i % 50} w{i % 7}x deep sea") for i in range(8_000)]
    build_search_index(spark, spark.createDataFrame(docs, DOCS), out_dir)
    files = read_table(spark, out_dir, "postings").groupBy("_metadata.file_path").count().collect()
    assert sum(r["count"] for r in files) == 40_000 and max(r["count"] for r in files) < 3_000
