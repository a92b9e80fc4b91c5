"""Quality rules applied as a cascade that stops at a document's first failure, with DataFrame operations only."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected, over its text and its measures."""

    name: str
    rejects: Column


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, WHITE), lambda word: word != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text."""

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    def places(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(ordered, lambda s: F.array_sort(F.transform(F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))), lambda x: x["i"])))

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(bind(places(windows), covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(bind(windows, count))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of each whole text: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``. Null texts are empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    counts = bind(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    repeats = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    measured = docs.select(F.col(id_col).alias("id"), text.alias("text"), counts.alias("c"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), repeats.cast("long").alias("n_dup_lines"))
    return measured.select("id", "text", "c.*", "n_symbols", "n_dup_lines")


def base_failure() -> Column:
    """Too short to judge, or more than half of it repeats itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def standard_rules() -> list[Rule]:
    """Rules that prose passes. The first three compare measures; the others search the text, each at its own cost."""
    n_lines = F.regexp_count("text", F.lit("\n")) + 1
    found = lambda pattern: F.regexp_count("text", F.lit(pattern))
    most_lines = lambda pattern, tenths: (found(pattern) >= 5) & (10 * found(pattern) > tenths * n_lines)
    letters = F.char_length("text") - F.char_length(F.regexp_replace("text", r"\p{L}+", ""))
    return [
        Rule("many_symbols", 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > n_lines),
        Rule("odd_word_length", ~F.col("word_chars").between(2 * F.col("n_words"), 25 * F.col("n_words"))),
        Rule("few_letters", 2 * letters < F.col("word_chars")),
        Rule("mostly_capitals", 2 * found(r"\p{Lu}") > F.col("word_chars")),
        Rule("mostly_bullets", most_lines(r"(?m)^[ \t]*[-*•‣]", 9)),
        Rule("cut_off_lines", most_lines(r"(?m)(?:\.\.\.|…)[ \t]*$", 3)),
        Rule("mostly_markup", 4 * found(r"</?[a-zA-Z][^<>]{0,200}>") > F.col("n_words")),
    ]


def verdict(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a document, NULL if none does. Later rules are not worked out."""
    rejected = F.when(base_failure(), F.lit("base"))
    for rule in rules:
        rejected = rejected.when(rule.rejects, F.lit(rule.name))
    return rejected


def order_by_benefit(sample: DataFrame, rules: list[Rule], runs: int = 3) -> list[Rule]:
    """The rules by share of the sample rejected per second of work, highest first. The shortest of some runs counts."""

    def seconds(column: Column) -> tuple[float, int]:
        times = []
        for _ in range(runs):
            began = time.perf_counter()
            found = sample.agg(F.count_if(column)).first()[0]
            times.append(time.perf_counter() - began)
        return min(times), found

    idle, _ = seconds(F.lit(True))
    benefit = {}
    for rule in rules:
        cost, found = seconds(rule.rejects)
        benefit[rule.name] = found / max(cost - idle, 1e-3)
    return sorted(rules, key=lambda rule: -benefit[rule.name])


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 1000) -> DataFrame:
    """One row per document: its id, its measures, ``base_failed`` and ``kept``.

    Documents that pass the base check go through the rules, ordered by what each rejects per cost on a sample of
    about ``sample_rows`` documents from all over the table. The order changes the work, never the verdict: a
    document is kept if no rule rejects it. Null and empty texts have no words and fail the base check; repeated
    rows and null ids are judged like any other; other columns of ``docs`` are not read.
    """
    rules = standard_rules() if rules is None else rules
    chosen = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=7)
    sample = measure(chosen, id_col, text_col).where(~base_failure()).collect()
    measured = measure(docs, id_col, text_col)
    if sample:
        rules = order_by_benefit(docs.sparkSession.createDataFrame(sample, measured.schema).coalesce(1), rules)
    return measured.select(F.col("id").alias(id_col), *MEASURES, base_failure().alias("base_failed"), verdict(rules).isNull().alias("kept"))
