"""Spelling variants of a vocabulary: words one edit apart, found through asymmetric chunks.

Of two words, the longer one gives two disjoint chunks (its halves) and the shorter one gives its positional grams
of the same lengths. One edit touches only one of the halves, so the other half is a gram of the shorter word, at
the same position or shifted by one. Only grams at such positions can match, so no others are made.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.sources.tables import checkpoint_root

MAX_COUNTED = 500_000
"""Words that a task counts before it hands them on."""


def letter_table() -> bytes:
    """Maps the bytes of Latin-1 text: A-Z to lower case, what is no letter to a space."""
    kept = [range(ord("a"), ord("z") + 1), range(0xC0, 0x100)]
    table = bytearray(b" " * 256)
    for c in chain(*kept):
        table[c] = c
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return bytes(table)


def word_counts(docs: DataFrame, min_chars: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``min_chars`` letters that occur
    ``min_count`` times or more.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null and empty texts
    have none; repeated rows count each time; other columns are not read.
    """
    letters = letter_table()

    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], "string")
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), "int64")], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # other characters become question marks, which part words as well
                words = (text.as_py() or "").encode("latin-1", "replace").translate(letters).split()
                counts.update([w for w in words if len(w) >= min_chars])
                if len(counts) > MAX_COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def close_words(words: DataFrame) -> DataFrame:
    """Every two words of ``word``, ``n`` that are one inserted, deleted or replaced character apart, once:
    ``a``, ``a_n``, ``b``, ``b_n``.

    A half such as a common ending belongs to very many words. What remains of them besides it differs by one edit
    and so begins or ends alike; words are joined by that letter too, which keeps such groups small.
    """
    size, half = F.char_length("word"), F.floor(F.col("size") / 2).cast("int")
    letter = lambda rest, at: F.when(F.col("size") > 3, F.substring(rest, at, 1)).otherwise("")

    def chunks(split: Column) -> list[Column]:
        """The first ``split`` characters and the others as chunks, each with the first and the last letter besides it."""
        halves = F.substring("word", F.lit(1), split), F.substring("word", split + 1, F.col("size"))
        return [
            F.struct(halves[part].alias("chunk"), F.lit(part).alias("part"), F.lit(at).alias("end"), letter(halves[1 - part], at).alias("letter"), letter(halves[1 - part], 1).alias("first"))
            for part in (0, 1) for at in (1, -1)
        ]

    head = F.substring("word", F.lit(1), half).alias("head")
    longer = words.select("word", "n", size.alias("size")).select(F.col("word").alias("a"), F.col("n").alias("a_n"), "size", head, F.inline(F.array(*chunks(half))))
    longer = longer.withColumnRenamed("first", "a_first")
    # grams of a word as halves of one that is as long or has one character more
    sizes = words.select("word", "n", size.alias("own"), F.explode(F.array(size, size + 1)).alias("size"))
    shifted = half + F.col("own") - F.col("size")
    grams = chunks(half)[:2] + chunks(shifted)[2:]
    shorter = sizes.select(F.col("word").alias("b"), F.col("n").alias("b_n"), "own", "size", F.inline(F.array(*grams)))

    found_once = ((F.col("own") < F.col("size")) | (F.col("a") < F.col("b"))) & ((F.col("part") == 0) | ~F.col("b").startswith(F.col("head"))) & ((F.col("end") == 1) | (F.col("a_first") != F.col("first")))
    joined = longer.join(shorter, ["chunk", "part", "size", "end", "letter"])
    return joined.where(found_once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, for a table of ``word`` and ``form`` without circles.

    Every round doubles the distance that a word looks ahead."""
    checkpoint_root(forms.sparkSession)
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        steps = steps.checkpoint()
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not steps.join(ahead, "root", "left_semi").take(1):
            return steps
        steps = steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """One row per word of ``word``, ``n``: its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are near if one inserted, deleted or replaced character makes them equal; ``n_near`` counts them. A
    word's ``form`` is the near word with the largest ``n`` (of equals the first in code-point order) if that is
    at least ``ratio`` times the word's own, else null. ``root`` follows the forms to the last. Words must be
    distinct and at least two characters long; a null word is left out.
    """
    checkpoint_root(words.sparkSession)
    stored = words.where("word is not null").select("word", "n").checkpoint()
    pairs = close_words(stored)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    both = both.union(pairs.select("b", "a", "a_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = stored.join(both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "word", "left")
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    known = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
