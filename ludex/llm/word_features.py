"""Words of texts as numbers: hashes of each word and of the character runs in it, by whole arrays of characters.

In scripts that are written without spaces every character counts as a word, and its runs go on into the
characters after it.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

GRAMS = ((4, 2), (6, 3), (7, 4))
"""Lengths in characters of the runs that are hashed besides the word: within words, and in unspaced scripts."""

UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF))
"""First and last characters of Thai, Lao, Burmese, Khmer, Tai scripts, kana and Chinese characters."""

BUCKETS = 1 << 18
"""Hash values per kind of input."""

KINDS = 1 + len(GRAMS)


@cache
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter, or 0 for what parts words; and whether its script is unspaced.

    Of ASCII only letters belong to words, of the rest all but punctuation, spaces and control characters.
    """
    lower = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x20000):  # no character beyond has a case or parts words
        char = chr(code)
        if unicodedata.category(char)[0] in "PZ" or unicodedata.category(char) == "Cc" or code < 128 and not char.isalpha():
            lower[code] = 0
        elif len(small := char.lower()) == 1:
            lower[code] = ord(small)
    unspaced = np.zeros(0x110000, bool)
    for first, last in UNSPACED:
        unspaced[first : last + 1] = True
    return lower, unspaced & (lower > 0)


def word_hashes(texts: list[bytes]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each kind of input the hashes of all words, one after the other, and where each word's begin; and the
    number of words of each text. Bytes that are no UTF-8 count as letters."""
    lower, unspaced = letter_tables()
    decoded = [t.decode("utf-8", "surrogateescape") for t in texts]
    codes = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters, dense = lower[codes], unspaced[codes]
    inside = letters > 0
    breaks = np.r_[True, (inside[1:] != inside[:-1]) | (dense[1:] != dense[:-1])] if len(codes) else inside
    at = np.flatnonzero(inside)
    text_ends = np.cumsum([len(t) + 1 for t in decoded])
    letters, dense, run_starts = letters[at], dense[at], np.flatnonzero(breaks[at])
    first = breaks[at] | dense
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(at[starts], text_ends), prepend=0)
    runs = np.diff(run_starts, append=len(at))
    left = np.repeat((run_starts + runs).astype(np.int32), runs) - np.arange(len(at), dtype=np.int32)
    lengths = np.diff(starts, append=len(at))
    place = np.arange(len(at), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
    whole = np.add.reduceat(letters * powers[place], starts) if len(starts) else np.zeros(0, np.uint64)
    kinds = [(((whole ^ whole >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)).astype(np.int32), np.arange(len(starts)))]
    mixed, h = np.r_[letters, np.zeros(GRAMS[-1][0], np.uint32)], np.zeros(len(at), np.uint32)
    grams = np.empty((len(GRAMS), len(at)), np.int32)
    for i in range(GRAMS[-1][0]):
        h = (h ^ mixed[i : i + len(at)] * (left > i)) * np.uint32(16777619) + np.uint32(i)
        for k, sizes in enumerate(GRAMS):
            for size, where in zip(sizes, (~dense, dense)):
                if i + 1 == size:
                    np.copyto(grams[k], (h * np.uint32(2654435761) >> np.uint32(14)).astype(np.int32), where=where)
    for k, (size, _) in enumerate(GRAMS):
        held = first | (left >= size)  # a shorter word is one run
        kinds.append((grams[k][held], np.flatnonzero(first[held])))
    return kinds, counts


def windows(counts: np.ndarray, length: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over the words of each text: first word and text number.

    They start every ``stride`` words, so every word lies in one at least; a text without words has one.
    """
    per_text = np.maximum(1, -(-(counts - length) // stride) + 1)
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return np.repeat(np.cumsum(counts) - counts, per_text) + first * stride, owner
