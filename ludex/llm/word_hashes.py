"""64-bit hashes of the words of a text and of runs of its words, worked out with numpy for all words at once."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
IS_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Powers:
    """Powers of an odd number modulo 2**64, kept for the longest text seen."""

    def __init__(self, of: int) -> None:
        self.of, self.values = np.uint64(of), np.ones(1, np.uint64)

    def up_to(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            self.values = np.full(max(n, 1 << 16), self.of)
            self.values[0] = 1
            np.cumprod(self.values, out=self.values)
        return self.values[:n]


POWERS, INVERSES = Powers(MULTIPLIER), Powers(INVERSE)


def mixed(x: np.ndarray) -> np.ndarray:
    """The values with their bits spread, so that sums of them do not cancel out."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word (run without white space) of a text, in order."""
    padded = np.frombuffer(b" " + text + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(IS_WHITE[padded].view(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(padded) + 1, np.uint64)
    np.cumsum((padded + np.uint64(1)) * POWERS.up_to(len(padded)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * INVERSES.up_to(len(padded))[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, by where it starts; runs of two to the n words are joined from halves."""
    if len(words) < length:
        return words[:0]
    joined, n = words, 1
    while n < length:
        step = min(n, length - n)
        joined = mixed(joined[: len(joined) - step] * np.uint64(3) + mixed(joined[step:]))
        n += step
    return joined
