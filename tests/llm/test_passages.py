"""Removal of repeated passages against a plain search over all windows. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ludex.llm.passages import COVERS, drop_repeated_passages, period_for
from ludex.llm.word_hashes import run_hashes, word_hashes


def expected(texts: list[str | None], window: int) -> list[tuple[str, int, int]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return out


def passages(seed: int) -> list[str | None]:
    """Random texts that share runs of many lengths at many places."""
    rng = random.Random(seed)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = [fresh(n) for n in (20, 34, 35, 36, 44, 45, 54, 55, 80, 200)]
    texts = []
    for _ in range(60):
        words = fresh(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            run = rng.choice(shared)
            cut = rng.randrange(len(run) // 2)
            words += run[cut if rng.random() < 0.3 else 0 :] + fresh(rng.choice([0, 0, 1, 7]))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return [*texts, "again " * 500, "a b " * 90, None, "", "  ", texts[0], "Ünï cödé " * 20]


@pytest.mark.parametrize("window", [35, 8, 1])
def test_same_as_comparing_all_windows(spark, window):
    texts = passages(window)
    rows = [(i, t, i * 0.5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words double, doc string").repartition(5)
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(docs, window).collect()}
    assert found == dict(enumerate(expected(texts, window)))
    assert any(r[2] for r in found.values())


def test_odd_rows_and_an_empty_table(docs, odd_rows, no_docs):
    result = drop_repeated_passages(docs)
    assert set(result.columns) == {*docs.columns, "n_words", "n_removed"}
    found = Counter((r.doc_id, r.line, r.text, r.n_words, r.n_removed) for r in result.collect())
    assert found == Counter((r[0], r[3], *e) for r, e in zip(odd_rows, expected([r[1] for r in odd_rows], 35)))
    assert drop_repeated_passages(no_docs).count() == 0


def test_covers_hold_a_common_shift_for_any_two_positions():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert period_for(35) == 21


def test_run_hashes_depend_on_all_words_and_their_order():
    words = word_hashes(b" one two  three\none two three two one ")
    assert len(words) == 8 and len(np.unique(words)) == 3
    for n in range(1, 9):
        runs = {tuple(words[i : i + n]) for i in range(9 - n)}
        assert len(np.unique(run_hashes(words, n))) == len(runs)
    assert len(run_hashes(words, 9)) == 0 and len(word_hashes(b"")) == 0
