"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import phrases
from ludex.llm.double_array import ROOT, DoubleArray


def expected(rows: list[tuple[str | None, str | None]], min_count: int, top: int) -> set[tuple]:
    counts: defaultdict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 6):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {q[i : i + k] for q, b in kept.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= f[q[i : i + k]]}
        found = []
        for p, a in kept.items():
            if p not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, n, -score))
    return out


def make_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(11)
    words = ["the", "The", "of", "new", "york", "city", "état", "日本", "x<y", "a b", "--"]
    fixed = ["New York City", "state of the art", "x x x x x x", "one two three four five six"]
    one = lambda: rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words)
    rows = [(rng.choice(["en", "en", "fr", None, ""]), "".join(one() + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\r"]) for _ in range(rng.randint(0, 80)))) for _ in range(150)]
    return [*rows, ("en", None), ("de", "too rare to count"), ("en", "new york " * 3000)]


@pytest.mark.parametrize("block", [phrases.BLOCK, 7])
def test_same_as_counting_all_phrases(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    rows = make_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3).withColumn("phrase", F.lit(1))
    found = {tuple(r) for r in phrases.collocations(docs, min_count=12, top=25).collect()}
    assert found == expected(rows, 12, 25)
    assert {r[0] for r in found} == {"en", "fr", "und", ""}


def test_small_limits_change_nothing(spark, monkeypatch):
    for name, value in (("HELD", 50), ("CHUNK", 20), ("MAX_WORDS", 5)):
        monkeypatch.setattr(phrases, name, value)
    rows = make_rows()[:40]
    texts = spark.createDataFrame([("und" if x is None else x, t) for x, t in rows], "lang string, text string").withColumn("text", F.col("text").cast("binary")).coalesce(1)
    words = phrases.count_words(texts)
    assert {r.phrase: r.n for r in words.where("lang = 'fr'").collect()} == Counter(w.decode() for x, t in rows if x == "fr" for w in phrases.tokens(t and t.encode()) if w != b".")
    trie = phrases.PhraseTrie(*zip(*[(r.lang, r.phrase) for r in words.where("n > 3").collect()]), complete=True)
    counts = Counter()
    for batch in trie.count(texts.toArrow().to_batches(max_chunksize=7)):
        counts.update({(r["lang"], r["phrase"]): r["n"] for r in batch.to_pylist()})
    monkeypatch.undo()
    whole = [r for batch in trie.count(texts.toArrow().to_batches()) for r in batch.to_pylist()]
    assert counts == {(r["lang"], r["phrase"]): r["n"] for r in whole} and counts


@pytest.mark.parametrize("block", [phrases.BLOCK, 2])
def test_candidates_are_shuffled_by_number(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    texts = spark.createDataFrame([("en", b"new york city. new york"), ("en", b"york city new york"), ("fr", b"new york"), ("fr", None)], "lang string, text binary")
    words = spark.createDataFrame([("en", w, 3) for w in ("new", "york", "city")], phrases.COUNTS)
    longer = phrases.count_longer(texts, words, min_count=2)
    plan = longer._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("(phrase#" in line and "last#" in line and "lang#" not in line for line in shuffles)
    assert {tuple(r) for r in longer.collect()} == {("en", "new york", 3), ("en", "york city", 2)}


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, total = 3 * 10**12 + 7, 4 * 10**12 + 1, 5 * 10**12 + 3, 9 * 10**14 + 11
    counted = spark.createDataFrame([("en", "a b", a, 2), ("en", "a", left, 1), ("en", "b", right, 1)], "lang string, phrase string, n long, length int")
    found = phrases.with_lowest_cut(counted, spark.createDataFrame([("en", total)], "lang string, total long")).first()
    assert found.score == 1000 * a * total // (left * right)


def test_empty_table(no_docs):
    assert phrases.collocations(no_docs, lang_col="source").count() == 0


def test_double_array_holds_its_phrases_only():
    rng = np.random.default_rng(1)
    rows = np.unique(np.r_[rng.integers(1, 60, (3000, 3)), np.c_[np.full(5000, 7), rng.integers(1, 1 << 22, (5000, 2))]], axis=0)
    trie, others = DoubleArray(rows), rng.integers(1, 60, (5000, 3))
    known = {tuple(r): i for i, r in enumerate(rows.tolist())}
    for batch in (rows, others):
        states = np.full(len(batch), ROOT)
        for words in batch.T:
            states = trie.step(states, words)
        assert np.where(states > 0, trie.phrase_at[states], -1).tolist() == [known.get(tuple(r), -1) for r in batch.tolist()]
