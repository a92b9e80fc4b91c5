"""Tries over numbered words as double arrays, walked for all positions of a text at once."""

from __future__ import annotations

import numpy as np

DIGIT = 11
"""A word's number is two steps of the trie, of eleven bits each."""

ROOT = 1


class DoubleArray:
    """A trie: from ``state``, ``digit`` leads to ``base[state] + digit`` if ``check`` there names the state.

    State 0 is no match. ``phrases`` has one row of word numbers (from 1 to 2**22 - 1) per phrase, all of the same
    length; ``phrase_at`` gives the row of the phrase that a last state stands for, or -1.
    """

    def __init__(self, phrases: np.ndarray, seed: int = 0) -> None:
        self.check, self.base = np.full(2, -1, np.int32), np.zeros(2, np.int32)
        rng, state = np.random.default_rng(seed), np.full(len(phrases), ROOT)
        for word in phrases.T:
            for digit in (word >> DIGIT, word & (1 << DIGIT) - 1):
                edges, which = np.unique(state << DIGIT | digit, return_inverse=True)
                state = self.place(edges >> DIGIT, edges & (1 << DIGIT) - 1, rng)[which]
        self.phrase_at = np.full(len(self.check), -1, np.int32)
        self.phrase_at[state] = np.arange(len(phrases))

    def grow(self, n: int) -> None:
        self.check = np.r_[self.check, np.full(n, -1, np.int32)]
        self.base = np.r_[self.base, np.zeros(n, np.int32)]

    def place(self, parents: np.ndarray, digits: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Give all edges of a level their places. States with many edges come first; bases are tried at random for
        all at once, and those that clash try again with more room."""
        states, owner, sizes = np.unique(parents, return_inverse=True, return_counts=True)
        places, classes = np.zeros(len(parents), np.int64), np.log2(sizes).astype(int)
        for size in sorted(set(classes.tolist()), reverse=True):
            waiting = classes == size
            while waiting.any():
                edges = np.flatnonzero(waiting[owner])
                self.grow(len(edges) + (2 << DIGIT))
                bases = rng.integers(ROOT + 1, len(self.check) - (1 << DIGIT), len(states))
                at = bases[owner[edges]] + digits[edges]
                claims = np.zeros(len(self.check), np.int64)
                claims[at] = owner[edges]
                clash = (self.check[at] >= 0) | (claims[at] != owner[edges])
                placed = waiting & (np.bincount(owner[edges], clash, len(states)) == 0)
                done = placed[owner[edges]]
                self.check[at[done]] = parents[edges[done]]
                places[edges[done]] = at[done]
                self.base[states[placed]] = bases[placed]
                waiting &= ~placed
        return places

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word each; 0 where no phrase goes on that way."""
        for digits in (words >> DIGIT, words & (1 << DIGIT) - 1):
            ahead = self.base[states] + digits
            states = np.where((self.check[ahead] == states) & (states > 0), ahead, 0)
        return states

    def walk(self, words: np.ndarray, length: int, states: np.ndarray) -> np.ndarray:
        """The state of every position after the ``length`` words that start there, from the given states."""
        for i in range(length):
            alive = np.flatnonzero(states)
            alive = alive[alive + i < len(words)]
            next_states = np.zeros(len(states), np.int64)
            next_states[alive] = self.step(states[alive], words[alive + i])
            states = next_states
        return states
