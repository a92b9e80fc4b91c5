"""Encoding whole texts with a tokenizer whose work is remembered word by word."""

from __future__ import annotations

import re
import unicodedata
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

from ludex.llm.token_transducer import byte_letters

WHITE = r"\t-\r \x85\xa0  -     　"
WORDS = re.compile(rf" ?'*[^\W_]+(?:'[^\W_]+)*| ?(?:[^\w{WHITE}]|_)+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
"""Runs that the tokenizers' split patterns never join with what follows: letters and digits (with apostrophes,
which may start a contraction), other characters, white space; a space before a run goes with it."""

SPACE_RUN = re.compile(rf" [{WHITE}]")
"""Texts in which no space stands before other white space can be cut at every space."""

LINE_RUN = re.compile(rf"\n(?:[{WHITE}]|\Z)")
"""If every line starts with a character that is not white, the line ends before them stand alone."""

ENDINGS = frozenset(".,;:!?")
"""Characters that often end a word and never join it."""

MAX_WORDS = 300_000
"""Words in each of the two generations that are remembered, about 300 bytes each, unless a caller asks for more.
Results do not depend on it."""


class UnknownCharacter(Exception):
    """A word holds a character that may belong to its neighbours, so its text has to be encoded whole."""


class TokenCache(dict):
    """Maps a word to its ids as unsigned 32-bit integers, filled in as words turn up."""

    def __init__(self, tokenizer_json: str, max_words: int = MAX_WORDS) -> None:
        super().__init__()
        self.max_words = max_words
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.split, self.tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))
        # letters alone need no search for split points; try how this tokenizer writes them
        folds = (str, lambda word: word.strip().lower())
        self.fold = next((f for f in folds if [self.shown(f(" Ab"))] == self.pieces(" Ab")), None)
        self.older: dict[str, bytes] = {}

    def shown(self, text: str) -> str:
        """The text as the vocabulary writes its bytes."""
        return text.encode().decode("latin-1").translate(self.letters)

    def pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self.split(self.normalize(text))]

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.word_ids(word)
        self[word] = ids
        return ids

    def word_ids(self, word: str) -> bytes:
        """The ids of a word that is new, by those of its parts if it has several."""
        if self.fold and word.lstrip(" ").isalpha() and "Σ" not in word:
            word = self.fold(word)
            # in ASCII, a space is the only one of these characters that the vocabulary writes as another
            return self.model_ids(word.replace(" ", self.letters[32]) if word.isascii() else self.shown(word))
        if word[-1:] in ENDINGS and word[:-1].lstrip(" ").isalpha():
            return self[word[:-1]] + self[word[-1]]
        if not word.isascii() and "Cn" in map(unicodedata.category, word):
            # newer Unicode tables than Python's may call unassigned characters letters
            raise UnknownCharacter
        parts = WORDS.findall(word)
        if len(parts) > 1:
            return b"".join(map(self.__getitem__, parts))
        return b"".join(map(self.model_ids, self.pieces(word)))

    def model_ids(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.tokenize(piece)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids without added special tokens; null is empty."""
        if not text:
            return b""
        if "<|" in text or "İ" in text or not unicodedata.is_normalized("NFC", text):
            # special tokens and characters that change their neighbours need the whole text
            return self.encode_whole(text)
        if len(self) > self.max_words:
            self.older = dict(self)
            self.clear()
        uneven = "\0" in text or SPACE_RUN.search(text)
        if not uneven and "\n" in text and not LINE_RUN.search(text):
            words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        else:
            words = WORDS.findall(text) if uneven else text.replace(" ", "\0 ").split("\0")
        try:
            return b"".join(map(self.__getitem__, words))
        except UnknownCharacter:
            return self.encode_whole(text)

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=2)
def token_cache(tokenizer_json: str, max_words: int = MAX_WORDS) -> TokenCache:
    """One memory per Python worker and tokenizer, kept from task to task."""
    return TokenCache(tokenizer_json, max_words)
