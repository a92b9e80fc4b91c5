"""Packing token sequences of fixed size with the least slack.

Documents are cut where a sequence is full. What remains of them is kept by length, and each window takes the
multiset of remaining lengths whose sum comes closest to its capacity: subset sums are bits of one integer, and
the lengths used are traced back through it. Tasks pack their own rows, so nothing is shuffled.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.token_cache import MAX_WORDS, token_cache

BLOCK = 4096
"""Documents' ends that a task holds before it packs them."""

Piece = tuple[int, int, int]
"""Document's number in the block, start and length of a run of its ids."""


def fill(lengths: list[int], waiting: dict[int, list[Piece]], capacity: int) -> list[int]:
    """The waiting lengths whose sum comes closest to the capacity without passing it.

    The longest length that fits always takes part, which leaves the least to choose. ``lengths`` is sorted.
    """
    at = bisect_right(lengths, capacity)
    if not at:
        return []
    longest = lengths[at - 1]
    chosen, room = [longest], capacity - longest
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    while at and not sums >> room:
        at -= 1
        n = lengths[at]
        for _ in range(min(len(waiting[n]) - (n == longest), room // n)):
            steps.append((n, sums))
            sums |= sums << n & mask
            if sums >> room:
                break
    best = sums.bit_length() - 1
    for n, before in reversed(steps):
        if not before >> best & 1:
            chosen.append(n)
            best -= n
    return chosen


class Packer:
    """Lays pieces of documents into windows of ``size`` ids."""

    def __init__(self, size: int) -> None:
        self.size, self.sequence = size, 0
        self.waiting: dict[int, list[Piece]] = {}
        self.lengths: list[int] = []

    def put(self, piece: Piece) -> None:
        if piece[2] not in self.waiting:
            self.waiting[piece[2]] = []
            insort(self.lengths, piece[2])
        self.waiting[piece[2]].append(piece)

    def take(self, length: int) -> Piece:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
            del self.lengths[bisect_left(self.lengths, length)]
        return piece

    def pack(self, rests: list[Piece]) -> Iterator[tuple[Piece, int, int]]:
        """Each piece with its window's number and its offset there.

        Every window is full: a slack that no choice of lengths closes takes part of a longer piece. The last
        ids go to windows of smaller powers of two, which need no padding.
        """
        for piece in rests:
            self.put(piece)
        left = sum(piece[2] for piece in rests)
        while left:
            capacity = min(self.size, 1 << left.bit_length() - 1)
            pieces = [self.take(n) for n in fill(self.lengths, self.waiting, capacity)]
            if slack := capacity - sum(piece[2] for piece in pieces):
                doc, start, length = self.take(self.lengths[-1])
                pieces.append((doc, start, slack))
                self.put((doc, start + slack, length - slack))
            left -= capacity
            offset = 0
            for piece in pieces:
                yield piece, self.sequence, offset
                offset += piece[2]
            self.sequence += 1


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, size: int = 2048, id_col: str = "doc_id", text_col: str = "text", max_words: int = MAX_WORDS) -> DataFrame:
    """Token sequences of at most ``size`` ids, as one row per piece of a document.

    Each document is its text's ids without added special tokens, then ``end_id``. Rows: the document's id,
    ``start`` (its ids before the piece), ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (all
    its ids), ``sequence_id`` and ``offset`` (place of the piece there). Every id lies in exactly one piece and
    every sequence holds ``size`` ids or a smaller power of two. ``size`` must itself be a power of two.
    A null text is empty and gives its end id alone. Repeated rows and null ids are packed like any other, each
    row as its own document; other columns of ``docs`` are not read. ``max_words`` trades memory for time: each
    Python worker remembers the ids of up to twice as many words.
    """
    if size < 1 or size & size - 1:
        raise ValueError(f"size must be a power of two, not {size}")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, packer = token_cache(tokenizer_json, max_words), Packer(size)
        first, end = TaskContext.get().partitionId() << 40, array("I", [end_id]).tobytes()
        held: list[tuple[object, int, bytes, int]] = []  # id, start of the rest, its ids, all ids of the document
        out: list[tuple] = []

        def packed() -> Iterator[tuple]:
            for (doc, at, length), sequence, offset in packer.pack([(i, 0, len(x[2]) // 4) for i, x in enumerate(held)]):
                key, start, ids, total = held[doc]
                yield key, start + at, ids[4 * at : 4 * (at + length)], total, first + sequence, offset
            held.clear()

        def batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            kinds = [kind, "int64", "binary", "int64", "int64", "int64"]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

        kind = None
        for rows_in in batches:
            kind = rows_in.schema.field("id").type
            for key, text in zip(rows_in["id"], rows_in["text"]):
                ids = cache.encode(text.as_py()) + end
                total, key = len(ids) // 4, key.as_py()
                full = total - total % size
                for start in range(0, full, size):
                    out.append((key, start, ids[4 * start : 4 * (start + size)], total, first + packer.sequence, 0))
                    packer.sequence += 1
                if full < total:
                    held.append((key, full, ids[4 * full :], total))
                if len(held) >= BLOCK:
                    out.extend(packed())
                if len(out) >= BLOCK // 2:
                    yield batch(out, kind)
                    out.clear()
        out.extend(packed())
        if out:
            yield batch(out, kind)

    pieces = rows.mapInArrow(run, f"id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("id", id_col)
