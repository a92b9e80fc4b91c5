"""Byte-level BPE tokenizers compiled to deterministic transducers that count tokens.

Two machines run one after the other over whole batches of text:

* the *splitter* reads character classes and marks where a new piece starts (the tokenizer's split
  pattern). Text is cut into chunks; each chunk yields a map from every possible entry state to its
  exit state, and a parallel prefix scan composes those maps into each chunk's true entry state.
* the *counter* reads the bytes of a piece. A transition is annotated with the number of tokens it
  adds to (or, when a merge swallows earlier tokens, takes from) the encoding of the bytes read so far.

The counter rests on a property of BPE: a token sequence is the encoding of its text exactly when
every two neighbours are the encoding of theirs. The last token of each prefix is therefore decided by
the tokens ending there and the last tokens before them, which is a finite amount of state. States are
compiled when text first reaches them, with the tokenizer itself as judge of neighbouring pairs.
"""

from __future__ import annotations

import json

import numpy as np
import regex
from tokenizers import Tokenizer

CHUNK = 256
"""Characters per chunk of the splitter's prefix scan."""

MAX_STATES = 1 << 18
"""Compiled counter states kept at once; when they run out the counter starts afresh, with the same results."""

# Character classes of the split pattern. The letters after an apostrophe matter for 's 't 'm 'd 're 've 'll.
LETTER, NUMBER, OTHER, SPACE, BLANK, QUOTE, STMD, R, V, L, E = range(11)
PLAIN = {STMD: LETTER, R: LETTER, V: LETTER, L: LETTER, E: LETTER, QUOTE: OTHER}

# Splitter states: what the last character belongs to. FRESH follows a finished contraction; LONE_* follow
# an apostrophe that starts a piece and r, v or l after it.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, AFTER_BLANK, LONE_QUOTE, LONE_R, LONE_V, LONE_L, FRESH = range(11)
N_STATES = 11

# What a transition says about piece starts: none, one at this character, or one at this and one before it.
HERE, BEFORE = 1, 2


def byte_letters() -> list[str]:
    """The printable character that byte-level BPE vocabularies write for each byte value."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def character_classes() -> np.ndarray:
    """Class of every code point."""
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"[\t-\r\x85\p{Z}]+", BLANK)):
        for run in regex.finditer(pattern, everything):
            table[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    for letters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(c) for c in letters]] = kind
    return table


def splitter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Next state and piece starts by (state, class)."""
    after, starts = np.zeros((N_STATES, 11), np.uint8), np.zeros((N_STATES, 11), np.uint8)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: AFTER_SPACE, BLANK: AFTER_BLANK}
    for state in range(N_STATES):
        for kind in range(11):
            plain = PLAIN.get(kind, kind)
            to, mark = runs[plain], HERE
            white = plain in (SPACE, BLANK)
            if state == AFTER_SPACE and not white:
                mark = 0  # the space before a run belongs to it; its start was marked at the space
            elif state in (AFTER_SPACE, AFTER_BLANK) and white:
                mark = 0
            elif to == state and state in (IN_LETTERS, IN_NUMBERS, IN_OTHERS):
                mark = 0
            elif state == LONE_QUOTE:
                to = {STMD: FRESH, R: LONE_R, V: LONE_V, L: LONE_L}.get(kind, to)
                mark = 0 if kind == STMD or to == IN_OTHERS else HERE
            elif state in (LONE_R, LONE_V, LONE_L):
                if kind == (L if state == LONE_L else E):
                    to, mark = FRESH, BEFORE  # the letter before did not start a piece after all
                elif plain == LETTER:
                    mark = 0
            if kind == QUOTE and mark == HERE:
                to = LONE_QUOTE
            after[state, kind], starts[state, kind] = to, mark
    return after, starts


class Splitter:
    """Marks the characters at which the tokenizer's split pattern starts a new piece."""

    def __init__(self) -> None:
        self.classes = character_classes()
        self.after, self.starts = splitter_tables()

    def piece_starts(self, points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Booleans by character, for code points of texts laid end to end."""
        n = len(points)
        kinds = np.full(-(-n // CHUNK) * CHUNK, BLANK, np.uint8)
        kinds[:n] = self.classes[points]
        kinds = np.ascontiguousarray(kinds.reshape(-1, CHUNK).T)
        resets = np.zeros(kinds.size, bool)
        resets[text_starts] = True
        resets = np.ascontiguousarray(resets.reshape(-1, CHUNK).T)
        flat = self.after.ravel()

        maps = np.tile(np.arange(N_STATES, dtype=np.uint8)[:, None], (1, kinds.shape[1]))
        for kind, reset in zip(kinds, resets):
            if reset.any():
                maps[:, reset] = START
            maps = flat[maps * np.uint8(11) + kind]
        state = self.entry_states(maps)

        marks = np.empty(kinds.shape, np.uint8)
        for i, (kind, reset) in enumerate(zip(kinds, resets)):
            state[reset] = START
            at = state * np.uint8(11) + kind
            marks[i], state = self.starts.ravel()[at], flat[at]
        marks = marks.T.ravel()[:n]
        begins = marks == HERE
        begins[np.flatnonzero(marks == BEFORE) - 1] = False
        return self.last_blank_apart(begins, kinds.T.ravel()[:n], text_starts)

    @staticmethod
    def entry_states(maps: np.ndarray) -> np.ndarray:
        """Each chunk's entry state, by a prefix scan that composes the chunks' state maps."""
        step = 1
        while step < maps.shape[1]:
            maps = np.concatenate([maps[:, :step], np.take_along_axis(maps[:, step:], maps[:, :-step], axis=0)], axis=1)
            step *= 2
        return np.concatenate([[START], maps[START, :-1]]).astype(np.uint8)

    @staticmethod
    def last_blank_apart(begins: np.ndarray, kinds: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """White space before a run leaves its last character to a piece of its own, or, if a space, to the run."""
        white = (kinds == SPACE) | (kinds == BLANK)
        same_text = np.ones(len(kinds), bool)
        same_text[text_starts] = False
        run_next = np.flatnonzero(white[:-1] & ~white[1:] & same_text[1:])
        begins[run_next] = True
        begins[run_next + 1] |= kinds[run_next] == BLANK
        return begins


class Counter:
    """Transitions over the bytes of a piece, compiled on demand.

    A state lists every position from which a longer token may still end later: its node in the token
    tree, the last token before it and the token count there, relative to now.
    """

    SHIFT, ZERO = 6, 50
    """A transition packs the next state above SHIFT bits of its count change plus ZERO."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        self.letters = byte_letters()
        value = {c: b for b, c in enumerate(self.letters)}
        self.tree: list[dict[int, int]] = [{}]
        self.token_at: list[str | None] = [None]
        for token in model["vocab"]:
            if all(c in value for c in token) and not token.startswith("<|"):
                self.add(token, [value[c] for c in token])
        self.judge = Tokenizer.from_str(tokenizer_json).model
        self.pairs: dict[tuple[str, str], bool] = {}
        self.restart()

    def add(self, token: str, data: list[int]) -> None:
        node = 0
        for b in data:
            if b not in self.tree[node]:
                self.tree[node][b] = len(self.tree)
                self.tree.append({})
                self.token_at.append(None)
            node = self.tree[node][b]
        self.token_at[node] = token

    def restart(self) -> None:
        self.states: dict[tuple, int] = {}
        self.known: list[tuple] = []
        self.table = np.zeros(256 * MAX_STATES, np.int32)  # by byte, then state: columns of unseen bytes take no memory
        self.state_of(((0, "", 0),))

    def state_of(self, state: tuple) -> int:
        found = self.states.setdefault(state, len(self.known))
        if found == len(self.known):
            self.known.append(state)
        return found

    def neighbours(self, left: str, right: str) -> bool:
        """Whether the two tokens side by side are the encoding of their text."""
        if (left, right) not in self.pairs:
            self.pairs[left, right] = [t.value for t in self.judge.tokenize(left + right)] == [left, right]
        return self.pairs[left, right]

    def compile(self, state: int, byte: int) -> None:
        """Fill in one transition."""
        reached = [(self.tree[node][byte], last, count) for node, last, count in self.known[state] if byte in self.tree[node]]
        token, change = next(
            (token, count + 1) for node, last, count in reached if (token := self.token_at[node]) and (not last or self.neighbours(last, token))
        )
        live = tuple((node, last, count - change) for node, last, count in reached if self.tree[node])
        self.table[byte * MAX_STATES + state] = self.state_of((*live, (0, token, 0))) << self.SHIFT | change + self.ZERO

    def counts(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each piece data[start : start + length]; all pieces advance together, byte by byte."""
        order = np.argsort(-lengths, kind="stable")
        at, ends = starts[order], np.bincount(lengths, minlength=1)
        open_pieces = len(lengths) - np.cumsum(ends)
        state, total = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for i in range(len(ends) - 1):
            n = open_pieces[i]
            key = data[at[:n] + i] * np.int64(MAX_STATES) + state[:n]
            step = self.table[key]
            if len(missing := np.unique(key[step == 0])):
                if len(self.known) + len(missing) > MAX_STATES:
                    return self.counts_by_halves(data, starts, lengths)
                for k in missing.tolist():
                    self.compile(k % MAX_STATES, k // MAX_STATES)
                step = self.table[key]
            state[:n] = step >> self.SHIFT
            total[:n] += (step & (1 << self.SHIFT) - 1) - self.ZERO
        counts = np.empty(len(at), np.int64)
        counts[order] = total
        return counts

    def counts_by_halves(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The same after a fresh start; a single piece that alone needs too many states goes to the tokenizer."""
        self.restart()
        if len(starts) == 1:
            piece = data[starts[0] : starts[0] + lengths[0]]
            return np.array([len(self.judge.tokenize("".join(self.letters[b] for b in piece.tolist())))])
        half = len(starts) // 2
        return np.concatenate([self.counts(data, starts[:half], lengths[:half]), self.counts(data, starts[half:], lengths[half:])])


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizer itself would encode them."""

    def __init__(self, tokenizer_json: str) -> None:
        self.specials = regex.compile("|".join(regex.escape(t["content"]) for t in json.loads(tokenizer_json)["added_tokens"]) or r"(?!)")
        self.splitter, self.counter = Splitter(), Counter(tokenizer_json)

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens by text. A special token's string inside a text counts as that one token."""
        parts, owner, extra = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces = self.specials.split(text) if "<|" in text else [text]
            extra[i] = len(pieces) - 1
            parts += [p for p in pieces if p]
            owner += [i for p in pieces if p]
        if not parts:
            return extra
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_starts = np.cumsum([0, *map(len, parts[:-1])])
        begins = np.flatnonzero(self.splitter.piece_starts(points, text_starts))
        data = np.frombuffer(joined.encode(), np.uint8)
        byte_at = np.flatnonzero((data & 0xC0) != 0x80)[begins] if len(data) > len(points) else begins
        counts = self.counter.counts(data, byte_at, np.diff(byte_at, append=len(data)))
        of_text = np.add.reduceat(counts, np.searchsorted(begins, text_starts))
        return extra + np.bincount(owner, of_text, len(texts)).astype(np.int64)
