"""Toxicity of whole texts, scored window by window with a recurrent network trained on labelled documents.

Each word enters the network as evidence numbers: for the word itself and for the runs of characters in it, the
log ratio of how many toxic and how many clean training documents hold them; of the runs of one length the most
toxic counts. The character inputs recognise inflected and compound forms that training never saw. The network reads overlapping windows over the whole
text; a logistic layer turns the windows' scores into the document's.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.recurrent import Parameters, forward, sigmoid, train
from ludex.llm.word_features import BUCKETS, KINDS, windows, word_hashes

WINDOW, STRIDE = 32, 24
HIDDEN = 6
SLICE_BYTES = 1_000_000
"""Text that is hashed at once, and scored at once; a longer text is scored alone and whole."""

SPACE = re.compile(rb"\s")


@dataclass
class Toxicity:
    """A trained scorer: evidence by kind and hash, the network, and the weights of the document's layer."""

    evidence: np.ndarray
    network: Parameters
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; a text without words has the score of one without evidence."""
        x, counts = inputs(self.evidence, texts)
        return sigmoid(summaries(window_scores(self.network, x, counts), counts) @ self.weights)


def slices(texts: Sequence[bytes] | pa.ChunkedArray) -> Iterator[tuple[list[int], list[bytes]]]:
    """All texts in their order, about SLICE_BYTES at once to keep memory small, with their numbers. Longer texts
    are cut at white space, which cuts no word."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        text, start = text.as_py() if isinstance(text, pa.Scalar) else text, 0
        while start < len(text):
            space = SPACE.search(text, start + SLICE_BYTES)
            end = space.end() if space else len(text)
            owners.append(i)
            parts.append(text[start:end])
            start, size = end, size + end - start
            if size >= SLICE_BYTES:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def inputs(evidence: np.ndarray, texts: Sequence[bytes] | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Evidence of each word (words by KINDS) and a last row without any; and the number of words of each text."""
    found, counts = [], np.zeros(len(texts), np.int64)
    for owners, parts in slices(texts):
        kinds, words = word_hashes(parts)
        np.add.at(counts, owners, words)
        if words.any():
            found.append(np.stack([np.maximum.reduceat(evidence[k][hashes], starts) for k, (hashes, starts) in enumerate(kinds)], axis=1))
    return np.concatenate([*found, np.zeros((1, KINDS), np.float32)]), counts


def places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all windows (WINDOW by windows), -1 past the end of the text, and the text of each."""
    first, owner = windows(counts, WINDOW, STRIDE)
    at = (np.arange(WINDOW)[:, None] + first).astype(np.int32)
    at[at >= np.cumsum(counts)[owner]] = -1
    there = at >= 0
    there[0] = True  # a text without words reads like one word without evidence
    return at, there, owner


def window_scores(network: Parameters, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logit and text number of every window."""
    at, there, owner = places(counts)
    parts = [slice(i, i + 4096) for i in range(0, len(owner), 4096)]
    return np.concatenate([forward(network, x[at[:, part]], there[:, part])[0] for part in parts]), owner


def summaries(scored: tuple[np.ndarray, np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Per text: 1, its highest window score, and the log odds of the share of windows that look toxic."""
    logits, owner = scored
    starts = np.searchsorted(owner, np.arange(len(counts)))
    share = np.add.reduceat(sigmoid(logits), starts) / np.bincount(owner)
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.stack([np.ones(len(counts)), np.clip(np.maximum.reduceat(logits, starts), -8, 8), np.log(share / (1 - share))], axis=1)


def holders(texts: Sequence[bytes] | pa.ChunkedArray, labels: np.ndarray) -> np.ndarray:
    """How many clean and how many toxic texts hold each hash (2 by KINDS by BUCKETS)."""
    held, last = np.zeros((2, KINDS, BUCKETS)), np.full((KINDS, BUCKETS), -1)
    for owners, parts in slices(texts):
        kinds, words = word_hashes(parts)
        of_word = np.repeat(owners, words)
        for k, (hashes, starts) in enumerate(kinds):
            owner = np.repeat(of_word, np.diff(starts, append=len(hashes)))
            hashes, owner = np.divmod(np.unique(hashes.astype(np.int64) * len(texts) + owner), len(texts))
            new = last[k][hashes] != owner  # a long text comes in several slices
            last[k][hashes] = owner
            for label in (0, 1):
                held[label, k] += np.bincount(hashes[new & (labels[owner] == label)], minlength=BUCKETS)
    return held


def evidence_of(held: np.ndarray, labels: np.ndarray, smoothing: float = 0.5) -> np.ndarray:
    """Log ratio of the shares of toxic and clean texts that hold each hash, drawn towards 0 where few do."""
    odds = max(labels.sum(), 1) / max((1 - labels).sum(), 1)
    return np.clip(np.log((held[1] + smoothing * odds) / (held[0] * odds + smoothing * odds)), -4, 6).astype(np.float32)


def logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    keep = np.diag([1e-3, *[penalty] * (features.shape[1] - 1)])
    for _ in range(25):
        p = sigmoid(features @ weights)
        slope = features.T @ (labels - p) - keep @ weights
        weights += np.linalg.solve((features * (p * (1 - p) + 1e-6)[:, None]).T @ features + keep, slope)
    return weights


def fit(texts: Sequence[bytes] | pa.ChunkedArray, labels: np.ndarray, steps: int = 250) -> Toxicity:
    """Train on labelled texts in random order. Each half of them is read with evidence from the other half, so
    that the network learns how far evidence holds on texts it was not counted on."""
    labels = np.asarray(labels, np.float64)
    halves = slice(0, len(labels) // 2), slice(len(labels) // 2, len(labels))
    held = [holders(texts[half], labels[half]) for half in halves]
    read = [inputs(evidence_of(other, labels[counted]), texts[half]) for half, other, counted in zip(halves, held[::-1], halves[::-1])]
    x, counts = np.concatenate([read[0][0][:-1], read[1][0]]), np.concatenate([n for _, n in read])
    del read
    at, there, owner = places(counts)
    # a toxic text is toxic somewhere: its window with the strongest evidence is the example
    strength = x.max(axis=1)[at].max(axis=0)
    order = np.lexsort((-strength, owner))
    best = order[np.searchsorted(owner, np.arange(len(counts)))]
    clean = np.flatnonzero(labels[owner] == 0)
    more = np.random.default_rng(0).choice(clean, min(len(clean), 2 * len(counts)), replace=False) if len(clean) else clean
    rows = np.r_[best, more]
    network = train(x[at[:, rows]], there[:, rows], labels[owner[rows]], HIDDEN, steps)
    del at, there, strength, order
    weights = logistic(summaries(window_scores(network, x, counts), counts), labels)
    return Toxicity(evidence_of(held[0] + held[1], labels), network, weights)


def training_rows(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """Up to ``per_class`` documents of each class, drawn by a hash of their id."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    drawn = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.join(F.broadcast(drawn[0].union(drawn[1])), "id")  # at most 2 * per_class ids


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_bytes: int = 40_000_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Toxicity:
    """Train a scorer on a bounded sample: at most ``per_class`` documents with label 1 and as many with label 0,
    and of those as many whole texts as fit ``max_bytes`` (in the order of a hash of the text).

    Rows without a label, id or partner in the other table are left out; without any, every score is 0.5.
    """
    rows = training_rows(docs, labels, per_class, id_col, text_col, label_col)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = F.pmod(F.xxhash64("text", "id"), F.lit(1 << 20)) < int(min(1.0, max_bytes / max(size, 1)) * (1 << 20))
    held = rows.where(share).orderBy(F.xxhash64("id"), F.xxhash64("text")).select("text", "label").toArrow()
    return fit(held["text"], held["label"].to_numpy()) if held.num_rows > 1 else fit([b"", b""], np.array([0, 1]))


def toxicity_of(model: Toxicity) -> Callable[[Column], Column]:
    """The score of a text column, worked out for whole batches of texts."""

    def score(texts: pa.Array) -> pa.Array:
        sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1).tolist(), len(texts)]
        scores = [model.scores(texts[a:b].to_pylist()) for a, b in zip(cuts, cuts[1:]) if b > a]
        return pa.array(np.concatenate([*scores, np.zeros(0)]), "float64")

    scored = F.arrow_udf(score, "double")
    return lambda text: scored(F.coalesce(text, F.lit("")).cast("binary"))


def score_toxicity(docs: DataFrame, model: Toxicity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score`` from 0 to 1, from the whole text and nothing else.

    Null texts are empty; texts without words get the score of no evidence. Repeated rows and null ids are
    scored like any other; other columns are not read.
    """
    return docs.select(id_col, toxicity_of(model)(F.col(text_col)).alias("score"))


def drop_toxic(docs: DataFrame, model: Toxicity, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents whose score is below the threshold, whole and with all their columns."""
    return docs.where(toxicity_of(model)(F.col(text_col)) < threshold)
