"""Training data from raw documents: toxic documents go, then lines that many documents share, then
near-duplicates; sources are mixed to target weights and the rest is packed into token sequences.

``run`` writes every stage before the next one reads it, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.line_dedup import drop_common_lines
from ludex.llm.mixing import mix_sources
from ludex.llm.packing import pack
from ludex.llm.queries import tokenizer_json, toxicity_model
from ludex.llm.simhash import drop_near_duplicates
from ludex.llm.toxicity import drop_toxic
from ludex.sources.tables import materialize, new_scratch_dir, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a scorer trained on the labels finds toxic."""
    return drop_toxic(docs, toxicity_model(spark, docs, tables))


def without_common_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut lines that ten or more documents share out of every document."""
    cut = drop_common_lines(docs, min_docs=10)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents so that sources weigh the square root of their size, and shuffle them."""
    return mix_sources(docs, alpha=0.5)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Lay the documents' token ids into sequences of 2048."""
    return pack(docs, tokenizer_json("word_bpe_49k.json"), end_id=1, size=2048)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_common_lines),
    ("near_duplicates", without_near_duplicates),
    ("source_mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``tables`` and return the packed sequences."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables), new_scratch_dir(spark, name))
    return docs
