"""Removing passages that occur more than once, found at the positions of a difference cover.

A difference cover modulo a period holds, for any two positions, one shift below the period that takes both into
the cover. So it is enough to hash short windows (anchors) that start at cover positions: two copies of a long
enough passage share an anchor at the same place within them. Around repeated anchors, the text is then extended
to whole windows, and only those are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.word_hashes import run_hashes, word_hashes

COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18), 57: (0, 1, 3, 13, 32, 36, 43, 52)}
"""Difference covers by period."""

PLACES = "hash long, doc long, at long"
HEAD = -1
"""Place of a row that stands for a hash found twice by one task, which has already reported its places."""

def period_for(window: int) -> int:
    """The largest period that leaves anchors two fifths of a window."""
    return max(p for p in COVERS if 5 * (p - 1) <= 3 * window)


def spans(starts: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Marks among n places those from ``before`` ahead of a start to just before ``after`` behind it."""
    change = np.bincount(np.maximum(starts - before, 0), minlength=n + 1)[: n + 1] - np.bincount(np.minimum(starts + after, n), minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def listed(places: pa.Scalar) -> np.ndarray:
    """An array column's value as numbers; null is empty."""
    return np.asarray(places.values, np.int64) if places.is_valid else np.zeros(0, np.int64)


def candidates(anchors: np.ndarray, period: int, n_windows: int) -> np.ndarray:
    """Marks the windows that hold a repeated anchor."""
    return spans(anchors, period - 1, 1, n_windows)


def joined_batch(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)


def hashed_places(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray, report: bool) -> pa.RecordBatch:
    """Rows ``hash``, ``doc``, ``at`` for the places of one batch of documents.

    Copies within the batch are settled at once; a single row tells other tasks of them, so a passage that fills
    a third of the corpus takes one row a batch. With ``report`` their places go along, marked and dealt out evenly.
    """
    order = np.argsort(hashes, kind="stable")
    same = np.r_[False, hashes[order[1:]] == hashes[order[:-1]], False]
    copies = np.zeros(len(hashes), bool)
    copies[order[same[1:] | same[:-1]]] = True
    heads = order[same[1:] & ~same[:-1]]
    parts = [(hashes[~copies], docs[~copies], at[~copies]), (hashes[heads], docs[heads], np.full(len(heads), HEAD))]
    if report:
        parts.append((docs[copies] ^ at[copies] * 0x5851F42D4C957F2D, docs[copies], -2 - at[copies]))
    return joined_batch(parts, ["hash", "doc", "at"])


def window_places(rows: DataFrame, text_col: str, window: int, period: int, anchors: bool) -> DataFrame:
    """Places of the anchors at cover positions or, if those that repeat are known, of the windows around them."""
    length, in_cover = window - period + 1 if anchors else window, np.isin(np.arange(period), COVERS[period])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for i, (doc, text) in enumerate(zip(batch["doc"].to_numpy(), batch["row"].field(text_col))):
                hashes = run_hashes(word_hashes(text.as_py().encode()), length) if text.is_valid else ()
                if len(hashes):
                    chosen = in_cover[np.arange(len(hashes)) % period] if anchors else candidates(listed(batch["anchors"][i]), period, len(hashes))
                    at = np.flatnonzero(chosen)
                    parts.append((hashes[at].view(np.int64), np.full(len(at), doc), at))
            if parts:
                yield hashed_places(*map(np.concatenate, zip(*parts)), report=anchors)

    return rows.mapInArrow(run, PLACES)


def compared(places: DataFrame, name: str, repeated: bool) -> DataFrame:
    """``doc`` and the array ``name`` of its places whose hash occurs more than once or, without ``repeated``, only
    once. Sorted hashes are streamed, so a task holds one batch at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, before = np.zeros((3, 0), np.int64), None
        for batch in chain(batches, [None]):
            parts = []
            if batch is not None:
                rows = np.stack([batch[c].to_numpy() for c in ("hash", "doc", "at")])
                settled = rows[:, rows[2] < HEAD]
                parts.append((settled[1], -2 - settled[2]))
                rest = np.c_[rest, rows[:, rows[2] >= HEAD]]
            hashes, docs, at = rest
            n = len(hashes) - (batch is not None)  # the next batch may go on with the last row's hash
            if n > 0:
                same = np.r_[before is not None and hashes[0] == before, hashes[1:] == hashes[:-1], False]
                hit = (((same[1:] | same[:-1]) == repeated) & (at != HEAD))[:n]
                parts.append((docs[:n][hit], at[:n][hit]))
                before, rest = hashes[n - 1], rest[:, n:]
            if parts:
                yield joined_batch(parts, ["doc", "at"])

    found = places.repartition("hash").sortWithinPartitions("hash").mapInArrow(run, "doc long, at long")
    return found.groupBy("doc").agg(F.collect_list(F.col("at").cast("int")).alias(name))


def drop_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without words that lie in a run of ``window`` words found elsewhere, plus ``n_words`` (before)
    and ``n_removed``.

    Words are separated by ASCII white space and compared as they are. All copies go, the first included, also
    copies within one document; runs are compared on the texts as given. The words that stay are joined by one
    space. Null, empty and blank texts have no words and come back empty. Repeated rows are copies of each other.
    ``n_words`` and ``n_removed`` replace columns of those names; other columns are kept.
    """
    period = period_for(window)
    # every step reads the same rows dealt out by document, so that texts are shuffled once
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("doc"))
    anchors = compared(window_places(rows, text_col, window, period, anchors=True), "anchors", repeated=True)
    near = rows.join(anchors, "doc")
    single = compared(window_places(near, text_col, window, period, anchors=False), "single", repeated=False)
    found = rows.join(anchors, "doc", "left").join(single, "doc", "left")

    carried = [f for f in docs.schema.fields if f.name not in (text_col, "n_words", "n_removed")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in carried), f"`{text_col}` string, n_words long, n_removed long"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, anchors, single in zip(batch["row"].field(text_col), batch["anchors"], batch["single"]):
                kept = words = (text.as_py() or "").encode().split()
                if anchors.is_valid and len(words) >= window:
                    repeated = candidates(listed(anchors), period, len(words) - window + 1)
                    repeated[listed(single)] = False
                    kept = [words[i] for i in np.flatnonzero(~spans(np.flatnonzero(repeated), 0, window, len(words)))]
                out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            results = [pa.array(c, t) for c, t in zip(zip(*out), ("string", "int64", "int64"))]
            yield pa.RecordBatch.from_arrays([*(batch["row"].field(f.name) for f in carried), *results], [*(f.name for f in carried), text_col, "n_words", "n_removed"])

    return found.mapInArrow(cut, schema)
