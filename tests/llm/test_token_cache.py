"""Remembered words against the tokenizers themselves. All texts are made up for the tests."""

from __future__ import annotations

import random
from array import array

import pytest
from tokenizers import Tokenizer

from ludex.llm.queries import tokenizer_json
from ludex.llm.token_cache import TokenCache


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_white_space_around_line_ends(tokenizer_dir, name):
    content = tokenizer_json(name, tokenizer_dir)
    cache, tokenizer, rng = TokenCache(content), Tokenizer.from_str(content), random.Random(4)
    parts = ["Ash", "élan", "ΟΔΟΣ", "x1", "42", "'", "'s", ".", ",", "...", "#", "\n", "\n", "\n", "\t", "\r", " ", " oak", " Élan.", " ", "日本"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert cache.encode(text) == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)


def test_words_on_both_sides_of_a_line_end_are_remembered_apart(tokenizer_dir):
    cache = TokenCache(tokenizer_json("byte_bpe_50k.json", tokenizer_dir))
    cache.encode("One line.\nAnother one.\nThe last")
    assert [word for word in cache if "\n" in word] == ["\n"]
