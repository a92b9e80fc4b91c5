"""Token counts of whole texts, by a tokenizer compiled to transducers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.token_transducer import TokenCounter

SLICE_CHARS = 1_000_000
"""Characters that the transducers read at once; a longer text is read alone and whole."""


@lru_cache(maxsize=1)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """One compiled counter per Python worker, kept from task to task."""
    return TokenCounter(tokenizer_json)


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about SLICE_CHARS characters."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` of UTF-8 and ``n_tokens``, as the tokenizer encodes the whole
    text without added special tokens.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file. A null text is empty and has no
    tokens; repeated rows and null ids are kept as they are; other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_json)
        for batch in batches:
            counts = [n for texts in slices(batch["text"]) for n in counter.count(texts).tolist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.compute.binary_length(batch["text"]).cast("int64"), pa.array(counts, "int64")], ["id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
