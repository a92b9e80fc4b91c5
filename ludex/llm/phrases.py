"""Phrases whose words occur together far more often than apart, per language.

Phrases are counted length by length. A phrase can only be frequent if the two phrases within it that are one word
shorter are (the Apriori rule), so those are put into a double-array trie and sent to all tasks. Each task advances
the trie's states at all positions of its texts at once; where a position and the next one both end in an accepting
state starts a candidate one word longer. Tasks count their candidates, and Spark adds the counts up.

Candidates are recognised in the texts, not listed beforehand: joining frequent phrases at their common words would
list many times more than occur, and ever more as a corpus grows.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludex.llm.double_array import ROOT, DoubleArray
from ludex.sources.tables import materialize, new_scratch_dir

BREAK = b"."
"""Stands for a character that ends a piece of text; no word holds one."""

BREAKS = b".,;:!?\n\x0b\x0c\r"

PLAIN = bytes.maketrans(BREAKS + string.ascii_uppercase.encode(), b"\n" * len(BREAKS) + string.ascii_lowercase.encode())
"""Lower-cases A-Z and makes all breaks line ends."""

BLOCK = 400_000
"""Phrases in one trie. If there are more, the texts are read once for each block of them."""

MAX_WORDS = 500_000
"""Different words that a task counts before it hands them on."""

CHUNK, HELD = 1 << 19, 1 << 22
"""Positions whose states advance together, and candidates that a task gathers before it hands them on."""

COUNTS = "lang string, phrase string, n long"

NUMBERED = "phrase int, last int, other string, n long"
"""Counts of candidates: a phrase of the trie by its number, and the word after it, by its number or, if the trie lacks
it, as text. There are far more candidates than frequent phrases, so they get their names after the rare ones are gone."""


def tokens(text: bytes | None) -> list[bytes]:
    """Words, with A-Z in lower case, and breaks."""
    return (text or b"").translate(PLAIN).replace(b"\n", b" . ").split()


def count_rows(langs: pa.Array, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, phrases, counts], ["lang", "phrase", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every word (``phrase``) by ``lang``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter[bytes]] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                del found[BREAK]
                words = pa.array([w.decode() for w in found], "string")
                yield count_rows(pa.array([lang] * len(found), "string"), words, pa.array(found.values(), "int64"))
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                counts[lang].update(tokens(text.as_py()))
                if sum(map(len, counts.values())) > MAX_WORDS:
                    yield from rows()
        yield from rows()

    return texts.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


class Numbers(dict):
    """Numbers of words from 1 on. Words not given are 0 or, with ``extend``, get the next number."""

    def __init__(self, words: list[bytes], extend: bool = False) -> None:
        super().__init__(zip(words, count(1)))
        self.extend = extend

    def __missing__(self, word: bytes) -> int:
        if not self.extend or word == BREAK:
            return 0
        self[word] = number = len(self) + 1
        return number


def lang_step(lang: str) -> bytes:
    """A language as the first step of the trie. No word starts with a break."""
    return BREAK + lang.encode() + BREAK


class PhraseTrie:
    """Frequent phrases of one length, or a block of them if they are not ``complete``."""

    def __init__(self, langs: list[str], phrases: list[str], complete: bool) -> None:
        rows = [[lang_step(lang), *phrase.encode().split(b" ")] for lang, phrase in zip(langs, phrases)]
        self.langs, self.phrases, self.complete, self.length = langs, phrases, complete, len(rows[0]) - 1
        self.words = sorted({word for row in rows for word in row})
        numbers = Numbers(self.words)
        self.trie = DoubleArray(np.array([[numbers[word] for word in row] for row in rows]))

    def candidates(self, langs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """For every position at which a phrase one word longer starts that may be frequent, its trie state and last word."""
        known = np.where(words <= len(self.words), words, 0)
        states = self.trie.walk(known, self.length, self.trie.step(np.full(len(langs), ROOT), langs))
        at = np.flatnonzero(states[: -self.length])
        at = at[words[at + self.length] > 0]
        if self.complete:  # else the phrase at the next position may be in another block
            at = at[states[at + 1] > 0]
        return states[at] << 32 | words[at + self.length]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The candidates in a task's texts with their number of occurrences."""
        return self.named(self.count_numbered(batches))

    def named(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbered candidates as phrases of a language."""
        langs, phrases, words = pa.array(self.langs, "string"), pa.array(self.phrases, "string"), pa.array(self.words).cast("string")
        for batch in batches:
            last = pc.coalesce(batch["other"], words.take(pc.subtract(batch["last"], 1)))
            yield count_rows(langs.take(batch["phrase"]), pc.binary_join_element_wise(phrases.take(batch["phrase"]), last, " "), batch["n"])

    def count_numbered(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The candidates in a task's texts by number, with their number of occurrences."""
        numbers, found = Numbers(self.words, extend=not self.complete), []
        chunk: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0

        def advance() -> None:
            if chunk:
                found.append(self.candidates(*map(np.concatenate, zip(*chunk))))
                chunk.clear()

        def rows() -> pa.RecordBatch:
            nonlocal numbers
            keys, counts = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
            last = (keys & 0xFFFFFFFF).astype(np.int32)
            known = last <= len(self.words)
            others = pa.array([word.decode() for word in islice(numbers, len(self.words), None)], "string")
            other = others.take(pa.array(last - len(self.words) - 1, mask=known))
            numbers = Numbers(self.words, extend=not self.complete)
            found.clear()
            columns = [pa.array(self.trie.phrase_at[keys >> 32]), pa.array(last, mask=~known), other, pa.array(counts)]
            return pa.RecordBatch.from_arrays(columns, ["phrase", "last", "other", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = [*tokens(text.as_py()), BREAK]
                of = numbers.get(lang_step(lang), 0)
                chunk.append((np.full(len(words), of), np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))))
                held += len(words)
                if held > CHUNK:
                    advance()
                    held = 0
                    if sum(map(len, found)) > HELD:
                        yield rows()
        advance()
        yield rows()


def count_longer(texts: DataFrame, frequent: DataFrame, min_count: int) -> DataFrame:
    """Occurrences of the phrases one word longer than the ``frequent`` ones that occur ``min_count`` times or more."""
    spark = texts.sparkSession
    blocks = -(-frequent.count() // BLOCK)
    counted = [spark.createDataFrame([], COUNTS)]
    for i in range(blocks):
        block = frequent.where(F.pmod(F.xxhash64("lang", "phrase"), F.lit(blocks)) == i).select("lang", "phrase").toArrow()
        if len(block):
            trie = spark.sparkContext.broadcast(PhraseTrie(*(c.to_pylist() for c in block.columns), complete=blocks == 1))
            numbered = texts.mapInArrow(lambda batches, trie=trie: trie.value.count_numbered(batches), NUMBERED)
            found = numbered.groupBy("phrase", "last", "other").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            counted.append(found.mapInArrow(lambda batches, trie=trie: trie.value.named(batches), COUNTS))
    return reduce(DataFrame.union, counted)


def with_lowest_cut(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two or more words with ``score`` and the counts ``l`` and ``r`` of the parts that give the lowest score."""
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    whole = phrases.where("length > 1").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = whole.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    left, right = (phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    counted = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    # products of counts pass 64 bits
    score = F.expr("(cast(a as decimal(19,0)) * 1000 * cast(total as decimal(15,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = counted.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def always_within_longer(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` for phrases that never occur outside one that is longer by a word.

    A phrase that never occurs outside one longer by several words is among them, as the lengths between are frequent too."""
    words = F.split("phrase", " ")
    parts = F.array(*(F.array_join(F.slice(words, start, F.col("length") - 1), " ") for start in (1, 2)))
    inner = phrases.where("length > 2").select("lang", F.explode(parts).alias("phrase"), "n").distinct()
    return phrases.select("lang", "phrase", "n").join(inner, ["lang", "phrase", "n"], "left_semi").select("lang", "phrase")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words by how much more often they occur than chance has it.

    Texts are lower-cased (A-Z) and end pieces at ``. , ; : ! ?`` and line ends; words are separated by spaces and tabs.
    A phrase needs ``min_count`` occurrences within pieces, overlaps included. With a occurrences of it, l and r of
    the two parts of a cut, and n words in the language, the cut's score is 1000 * a * n / (l * r), rounded down;
    the lowest cut counts, of equal ones the first. Phrases that occur only within a longer one are left out.

    Rows: ``lang``, ``rank`` (from 1; ties go by a, then by the phrase's bytes), ``phrase``, ``a``, ``l``, ``r``,
    ``n``, ``score``. A null language is ``und``; null texts are empty; repeated rows count each time.
    """
    spark = docs.sparkSession
    folder = new_scratch_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    words = materialize(spark, count_words(texts), f"{folder}/words")
    levels = [words.where(F.col("n") >= min_count)]
    for length in range(2, max_words + 1):
        levels.append(materialize(spark, count_longer(texts, levels[-1], min_count), f"{folder}/{length}"))
    phrases = reduce(DataFrame.union, (level.withColumn("length", F.lit(i)) for i, level in enumerate(levels, 1)))

    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    scored = with_lowest_cut(phrases, totals).join(always_within_longer(phrases), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the first of each part first, so that no task sorts a language's phrases alone
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    firsts = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = firsts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
