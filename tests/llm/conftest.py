"""Documents that the tests of this folder share. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),  # names that operators might use themselves
        T.StructField("id", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ]
)


def make_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["ash", "Birch", "cedar", "élan", "oak", "it's", "x1", "42", "###", "naïve", "日本", "I'll", "fir,", "elm."]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", "\t", " \n"]) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    shared = "  Terms Of Use \n"
    texts += [shared + t for t in texts[:15]] + texts[:8] + [texts[3] + " oak", texts[4].upper()]
    return [*texts, None, "", "\n", " ", "\n\n", "word", "two words", "long " * 30_000, "ash birch cedar " * 40, "a<|endoftext|>b  <|endoftext|> c", "ÉLAN\nélan\nÉlan", "é café"]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", -i, None) for i, t in enumerate(make_texts())]
    return [*rows, rows[2], rows[2], (None, "no id", "s0", None, None, None), (None, "no id either", "s0", None, None, None), (5, "id five again", "s1", None, 1, 1)]


@pytest.fixture(scope="session")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
