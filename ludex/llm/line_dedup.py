"""Removing lines that many documents share, with DataFrame operations only.

Lines are compared by hash. The hashes are range-partitioned together with their document, so that a line
found in a third of all documents is spread over many tasks, and sorted by document and position. A line's
first occurrence in each document is counted; what travels back to the documents is a bitmap of their lines,
not text.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITE = " \t\n\x0b\f\r"
WORD_BITS = 64


def stripped(line: Column) -> Column:
    """A line without white space at its ends. Few lines have any, and trimming is slow, so that is checked first."""
    at_ends = reduce(or_, [line.startswith(c) | line.endswith(c) for c in WHITE])
    return F.when(at_ends, F.btrim(line, F.lit(WHITE))).otherwise(line)


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased; other letters keep their case."""
    bare = stripped(line)
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def text_version(text: Column) -> Column:
    """Tells apart rows that have one id but different texts."""
    return F.hash(text)


def keep_bitmaps(docs: DataFrame, min_docs: int, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bitmaps of the lines to keep, for the documents that lose any.

    A line goes if its key has at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents. Rows: ``id``, ``version`` (of the text), ``kept``: pairs of a word's number and its 64 bits,
    one bit per line, without the words in which every line stays.
    """
    lines = docs.select(F.col(id_col).alias("id"), text_version(F.col(text_col)).alias("version"), F.posexplode(text_lines(F.col(text_col))).alias("position", "line"))
    long_enough = lines.where(F.char_length(stripped(F.col("line"))) >= min_chars)
    by_line = long_enough.select(F.xxhash64(line_key(F.col("line"))).alias("line"), "id", "version", "position").repartitionByRange("line", "id", "version")

    in_document = Window.partitionBy("line", "id", "version").orderBy("position")
    firsts = by_line.withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    common = firsts.groupBy("line").count().where(F.col("count") >= min_docs).select("line")

    # each common line is there once; unlike a semi join, this one reads the partitioned hashes again
    dropped = by_line.join(common, "line")
    word = F.floor(F.col("position") / WORD_BITS).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % WORD_BITS)
    words = dropped.groupBy("id", "version", word.alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("kept"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that at least ``min_docs`` of them share, plus ``n_lines`` (before) and
    ``n_dropped``.

    All copies of such a line go, in every document; the other lines stay in order. A null or empty text is
    one empty line and comes back empty. Equal rows count as one document and each comes back; rows of one id
    with different texts are different documents, also if the id is null. ``n_lines`` and ``n_dropped``
    replace columns of those names; other columns are kept.
    """
    bitmaps = keep_bitmaps(docs, min_docs, min_chars, id_col, text_col)
    by_number = F.map_from_entries("kept")
    unpacked = F.transform(F.sequence(F.lit(0), F.element_at("kept", -1)["word"]), lambda i: F.coalesce(F.element_at(by_number, i), F.lit(-1).cast("long")))
    words = bitmaps.select("id", "version", unpacked.alias("words"))

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), text_version(F.col(text_col)).alias("text_version"))
    joined = rows.join(words, F.col("doc").eqNullSafe(F.col("id")) & (F.col("text_version") == F.col("version")), "left")

    def stays(line: Column, i: Column) -> Column:
        bits = F.coalesce(F.get("words", F.floor(i / WORD_BITS).cast("int")), F.lit(-1).cast("long"))
        return F.call_function("getbit", bits, i % WORD_BITS) == 1

    lines = text_lines(F.col("row")[text_col])
    kept = F.when(F.col("words").isNull(), lines).otherwise(F.filter(lines, stays))
    parts = joined.select("row", F.size(lines).cast("long").alias("before"), kept.alias("lines"))
    results = {text_col: F.array_join("lines", "\n"), "n_lines": F.col("before"), "n_dropped": F.col("before") - F.size("lines")}
    carried = [F.col("row")[c].alias(c) for c in docs.columns if c not in results]
    return parts.select(*carried, *[value.alias(name) for name, value in results.items()])
