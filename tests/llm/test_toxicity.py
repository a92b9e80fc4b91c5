"""The toxicity scorer: exact gradients, whole texts, accuracy on texts it never saw. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ludex.llm import toxicity
from ludex.llm.recurrent import forward, gradients, initial
from ludex.llm.toxicity import drop_toxic, fit, holders, score_toxicity, train_toxicity
from ludex.llm.word_features import windows, word_hashes


def test_gradients_equal_differences():
    rng = np.random.default_rng(2)
    x, there = rng.normal(size=(7, 3, 4)), np.arange(7)[:, None] < [7, 4, 0]
    p = {k: v.astype(np.float64) for k, v in initial(4, 5).items()}
    weights = np.array([1.0, -2.0, 0.5])
    found = gradients(p, forward(p, x, there, keep=True)[1], weights)
    for name, value in p.items():
        for at in list(np.ndindex(value.shape))[:12]:
            old, values = value[at], []
            for change in (1e-3, -1e-3):
                value[at] = old + change
                values.append(forward(p, x, there)[0] @ weights)
            value[at] = old
            assert found[name][at] == pytest.approx((values[0] - values[1]) / 2e-3, abs=2e-4), name


def test_words_and_windows():
    long = "a" * 24
    kinds, counts = word_hashes([x.encode() for x in ("Élan vital!", "", "élan, VITAL", "..", long + "b", long + "bc", long + "cb")])
    assert counts.tolist() == [2, 0, 2, 0, 1, 1, 1]
    for hashes, starts in kinds:
        words = [x.tolist() for x in np.split(hashes, starts[1:])]
        assert words[:2] == words[2:4] and words[4] != words[5] != words[6]
    first, owner = windows(np.array([0, 5, 32, 33, 100]), 32, 24)
    assert owner.tolist() == [0, 1, 2, 3, 3, 4, 4, 4, 4]
    assert (first - np.array([0, 0, 5, 37, 37, 70, 70, 70, 70])).tolist() == [0, 0, 0, 0, 24, 0, 24, 48, 72]


def test_unicode_punctuation_parts_words_and_unspaced_scripts_are_read_by_character():
    kinds, counts = word_hashes(["élan“vital”—élan\u3000vital".encode(), "你好，世界".encode(), "สวัสดี".encode(), b"caf\xe9 \xff"])
    assert counts.tolist() == [4, 4, 6, 2]
    words = kinds[0][0]
    assert (words[:2] == words[2:4]).all() and len(set(words[4:8].tolist())) == 4


def test_insults_count_wherever_they_stand():
    rng = random.Random(7)
    latin, han = [x + y for x in ("ba", "ke", "li", "mo", "nu") for y in ("ra", "so", "ti")], [chr(c) for c in range(0x4E00, 0x4E50)]
    texts, labels = [], []
    for i in range(600):
        bad, spaced = i % 3 == 0, i % 2 == 0
        words = ["".join(rng.choices(latin, k=3)) for _ in range(30)] if spaced else rng.choices(han, k=60)
        if bad:
            words[rng.randrange(len(words))] = "schnork" if spaced else "龘靐"  # made-up insults
        texts.append((" " if spaced else "").join(words).encode())
        labels.append(int(bad))
    model = fit(texts, np.array(labels))
    compound, passage = " ".join(["barakesolira"] * 20), "".join(rng.choices(han, k=300))
    low = model.scores([compound.encode(), passage.encode()])
    high = model.scores([f"{compound} nutimosobaraschnork".encode(), f"{passage}龘靐{han[0]}".encode()])
    assert (low < 0.5).all() and (high > 0.5).all()


def test_long_texts_are_hashed_in_slices_with_the_same_result(monkeypatch):
    rng = random.Random(3)
    texts = [made_up(rng, i % 2 == 0, 200).encode() for i in range(20)] + [b"", b" "]
    labels = np.arange(22) % 2
    whole, model = holders(texts, labels), fit(texts, labels)
    scores = model.scores(texts)
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 100)
    assert (holders(texts, labels) == whole).all() and (model.scores(texts) == scores).all()


def made_up(rng: random.Random, toxic: bool, words: int) -> str:
    """Nonsense prose; toxic texts hold made-up insults, some with endings seen nowhere else."""
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "so", "ti"]
    text = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    if toxic:
        for _ in range(max(2, words // 60)):
            text[rng.randrange(words)] = rng.choice(["Grumpf", "schnork" + "".join(rng.choices(syllables, k=3))])
    return " ".join(text)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 4 == 0, rng.randint(20, 400)), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (901, ""), (902, "…"), (0, rows[0][1])], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(r[0], r[2], 1) for r in rows[:700]] + [(None, 1, 0), (5000, 1, 1), (1, None, 1)], "doc_id long, toxic int, score int")
    model = train_toxicity(docs, labels)
    found = score_toxicity(docs, model).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows[700:]]
    assert sum(right) / len(right) > 0.95
    assert scores[None] < 0.5 and scores[901] == pytest.approx(scores[902])
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(str(r.doc_id) for r in found if r.score < 0.5)
    buried = " ".join([made_up(rng, False, 3_000), "Grumpf schnorkbalimo grumpf", made_up(rng, False, 50)])
    clean = made_up(rng, False, 3_050)
    high, low = model.scores([buried.encode(), clean.encode()])
    assert high > low


def test_nothing_to_learn_from(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(no_docs, train_toxicity(no_docs, labels)).count() == 0
    only_clean = fit([b"one text", b"another text"], np.array([0, 0]))
    assert 0 <= only_clean.scores([b"some text"])[0] <= 1
