"""Spelling variants against a comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from ludex.llm.spelling import spelling_variants, word_counts


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character apart, by trying all edits of the longer word."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, out = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        out[word] = [forms[word], word, n, len(others), counts[best] if forms[word] else None]
    for word, row in out.items():
        while forms[row[1]]:
            row[1] = forms[row[1]]
    return {w: tuple(r) for w, r in out.items()}


def test_same_as_comparing_all_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(500)}
    words |= {"inter" + "".join(rng.choices("xyz", k=rng.randint(3, 5))) for _ in range(100)} | {"aaaaa", "aaaaaa", "日本日本日", "日本日本"}
    words |= {"".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(30)}
    counts = {w: rng.choice([1, 2, 3, 5, 10, 20, 40, 80, 300]) for w in words}
    rows = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long").repartition(4)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(rows).collect()}
    assert found == expected(counts)
    assert any(r[1] not in (w, r[0]) for w, r in found.items())


def test_words_are_counted_in_whole_texts(docs, odd_rows, no_docs):
    counts = Counter()
    for row in odd_rows:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", row[1] or ""))
    found = {r.word: r.n for r in word_counts(docs, min_chars=3, min_count=3).collect()}
    assert found == {w: n for w, n in counts.items() if n >= 3 and len(w) >= 3}
    assert {"naïve", "Élan"} <= set(found)
    assert spelling_variants(word_counts(no_docs)).count() == 0
