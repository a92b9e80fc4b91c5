"""SimHash near-duplicates, found at the anchor points of a covering code.

The anchors are the words of a product of perfect codes: every 61-bit value has exactly one nearest anchor, at
most seven bits away. Two fingerprints that differ in at most two bits have a value between them that is at
most one bit from either. So each fingerprint goes to the anchors of all values within one bit, and any two
that should be linked meet at one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.components import least_members
from ludex.operators.components import connected_components
from ludex.sources.tables import materialize, new_scratch_dir

SEED = 42
SMALL = 64
"""Fingerprints at an anchor that are compared pair by pair; more are compared through their one-bit neighbours."""

CROWDED = 1 << 16
"""Fingerprints at one anchor that a task compares."""


def shingles(text: bytes, n: int) -> Iterator[bytes]:
    """Runs of n lower-cased words joined by spaces; a shorter text is one run."""
    words = text.lower().split()
    return map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) >= n else iter([b" ".join(words)] if words else [])


def fingerprint(text: bytes, n: int) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles(text, n), repeat(SEED)), ">u8")
    if not len(hashes):
        return 0
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of each whole text; null and empty texts have fingerprint 0."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints, "int64")], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


class PerfectCode:
    """A cyclic code in which every word has exactly one codeword within the covering radius."""

    def __init__(self, bits: int, generator: int, radius: int) -> None:
        self.bits, self.checks = bits, generator.bit_length() - 1
        self.remainders = [self.remainder(1 << i, generator) for i in range(bits)]
        self.errors = np.zeros(1 << self.checks, np.uint64)
        for places in chain.from_iterable(combinations(range(bits), k) for k in range(1, radius + 1)):
            at = 0
            for i in places:
                at ^= self.remainders[i]
            self.errors[at] = sum(1 << i for i in places)

    def remainder(self, word: int, generator: int) -> int:
        while word.bit_length() > self.checks:
            word ^= generator << word.bit_length() - generator.bit_length()
        return word

    def nearest(self, words: np.ndarray) -> np.ndarray:
        at = np.zeros(words.shape, np.uint64)
        for i, remainder in enumerate(self.remainders):
            at ^= (words >> np.uint64(i) & np.uint64(1)) * np.uint64(remainder)
        return words ^ self.errors[at]


CODES = (PerfectCode(23, 0b101011100011, 3), PerfectCode(23, 0b101011100011, 3), PerfectCode(15, 0b10011, 1))
"""Two binary Golay codes and a Hamming code, by length, generator polynomial and covering radius."""


def nearest_anchor(values: np.ndarray) -> np.ndarray:
    anchors, at = np.zeros(values.shape, np.uint64), 0
    for code in CODES:
        part = values >> np.uint64(at) & np.uint64((1 << code.bits) - 1)
        anchors |= code.nearest(part) << np.uint64(at)
        at += code.bits
    return anchors


def flips(distance: int) -> np.ndarray:
    """Every way to change at most ``distance`` of the bits that the anchors cover."""
    bits = sum(code.bits for code in CODES)
    return np.array([sum(1 << i for i in places) for k in range(distance + 1) for places in combinations(range(bits), k)], np.uint64)


def close_pairs(anchors: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of links among fingerprints at the same anchor, enough to connect all that are within the distance.

    Rows are sorted by anchor. Large groups link through shared neighbours (values with ``distance // 2`` bits
    changed), which is exact for even distances and takes no pairwise comparison.
    """
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    sizes = np.diff(starts, append=len(anchors))
    ends = np.repeat(starts + sizes, sizes)
    large = np.repeat((sizes > SMALL) & (distance % 2 == 0), sizes)
    left, right = [], []
    rows, step = np.flatnonzero(~large), 1
    while len(rows := rows[rows + step < ends[rows]]):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        left.append(near)
        right.append(near + step)
        step += 1
    changes = np.array([sum(1 << i for i in p) for k in range(distance // 2 + 1) for p in combinations(range(64), k)], np.uint64)
    for start, size in zip(starts[large[starts]], sizes[large[starts]]):
        for at in range(0, 64):  # by leading bits of a hash of the neighbour, so that memory stays small
            values = prints[start : start + size, None] ^ changes
            owner, column = np.nonzero(values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58) == at)
            values = values[owner, column]
            order = np.argsort(values, kind="stable")
            same = np.flatnonzero(values[order][1:] == values[order][:-1])
            left.append(start + owner[order[same]])
            right.append(start + owner[order[same + 1]])
    return np.concatenate([*left, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*right, np.zeros(0, np.int64)]).astype(np.int64)


def near_links(prints: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits of each other.

    Where more than ``crowded`` values meet at one anchor, they are dealt out to many tasks instead."""
    changes = flips(-(-max_distance // 2))

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for part in np.array_split(values, len(values) // 4096 + 1):
                anchors = np.sort(nearest_anchor(part[:, None] ^ changes), axis=1)
                new = np.c_[np.ones(len(part), bool), anchors[:, 1:] != anchors[:, :-1]]
                copies = np.repeat(part, new.sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), pa.array(copies.view(np.int64))], ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, left_out = np.zeros((2, 0), np.int64), []
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = np.c_[rest, np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("anchor", "fingerprint")])]
                whole = int(np.searchsorted(rest[0], rest[0, -1])) if rest.shape[1] else 0  # the last anchor may go on
                if rest.shape[1] - whole > crowded:
                    left_out.append(rest[0, -1])
            else:
                whole = rest.shape[1]
            if left_out:
                here = np.isin(rest[0], left_out)
                yield pa.RecordBatch.from_arrays([pa.array(rest[1, here]), pa.nulls(here.sum(), "int64")], ["a", "b"])
                rest, whole = rest[:, ~here], int((~here[:whole]).sum())
            if whole:
                anchors, values = rest[:, :whole]
                left, right = close_pairs(anchors, values.view(np.uint64), max_distance)
                nodes, at = np.unique(values[np.r_[left, right]], return_inverse=True)
                roots = least_members(len(nodes), at[: len(left)], at[len(left) :])
                linked = roots != np.arange(len(nodes))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[roots[linked]])], ["a", "b"])
                rest = rest[:, whole:]

    copies = prints.mapInArrow(replicate, "anchor long, fingerprint long")
    compared = copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").distinct()
    found = materialize(prints.sparkSession, compared, new_scratch_dir(prints.sparkSession, "fingerprint-links"))
    return found.where("b is not null").union(links_by_neighbours(found.where("b is null").select(F.col("a").alias("fingerprint")), max_distance))


def links_by_neighbours(prints: DataFrame, max_distance: int) -> DataFrame:
    """``near_links`` for fingerprints of crowded anchors, dealt out by the values near them.

    Two fingerprints are within the distance if some value is within half of it (rounded down) from one and half of
    it (rounded up) from the other. Few fingerprints are that near to one value, so no task gets many at once.
    """
    near = max_distance // 2
    changes = [(k <= near, sum(1 << i for i in places)) for k in range(max_distance - near + 1) for places in combinations(range(64), k)]
    inner, flipped = np.array([c[0] for c in changes]), np.array([c[1] for c in changes], np.uint64).view(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for part in np.array_split(values, len(values) * len(changes) // 1_000_000 + 1):
                columns = (part[:, None] ^ flipped).ravel(), np.repeat(part, len(changes)), np.tile(inner, len(part))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["value", "fingerprint", "inner"])

    around = prints.mapInArrow(spread, "value long, fingerprint long, inner boolean").groupBy("value")
    meetings = around.agg(F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("b"), F.collect_list("fingerprint").alias("all"))
    return meetings.where("b is not null and size(all) > 1").select(F.explode("all").alias("a"), "b").where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked; ``component_id`` is the
    smallest id that links reach, the document's own included. Equal fingerprints are compared once, however
    many documents share them. Null and empty texts have fingerprint zero and are linked like others. A null
    id never becomes a component's id unless the component has no other. Other columns are not read.
    """
    stored = fingerprints(docs, shingle_words, id_col, text_col)
    checkpointed = _stored(stored)
    distinct = checkpointed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    components = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(firsts, "root").select("fingerprint", "component_id")
    found = checkpointed.join(by_print, "fingerprint")
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _stored(prints: DataFrame) -> DataFrame:
    """The fingerprints written once, as two later steps read them."""
    spark = prints.sparkSession
    return materialize(spark, prints, new_scratch_dir(spark, "fingerprints"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each component exactly one row stays, whole.

    It is the one with the smallest id, and among equal ids the one whose text has the smallest hash. A row
    without an id stays only if its component has no id at all. Null or repeated ids do not link documents.
    """
    key = F.struct(F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("digest"))
    found = near_duplicates(docs.select(key.alias("key"), F.col(text_col).alias("text")), shingle_words, max_distance, "key", "text")
    first = found.where("key = component_id").select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
