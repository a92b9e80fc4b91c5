"""The operators of this package applied to whole tables, as functions of (spark, folder of input tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.line_dedup import drop_common_lines
from ludex.llm.mixing import mix_sources
from ludex.llm.neighbours import nearest_neighbours
from ludex.llm.packing import pack
from ludex.llm.passages import drop_repeated_passages
from ludex.llm.phrases import collocations
from ludex.llm.quality_rules import apply_rules
from ludex.llm.simhash import near_duplicates
from ludex.llm.token_counts import count_tokens
from ludex.llm.token_files import read_token_files, write_token_files
from ludex.llm.toxicity import Toxicity, score_toxicity, train_toxicity
from ludex.sources.tables import new_scratch_dir, read_table


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of each document, how many go because ten or more documents share them, and a digest of the rest."""
    kept = drop_common_lines(read_table(spark, tables, "documents").select("doc_id", "text"), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 1024 tokens."""
    counted = count_tokens(read_table(spark, tables, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def packing(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = pack(read_table(spark, tables, "documents"), tokenizer_json("word_bpe_49k.json"), end_id=1, size=2048, max_words=700_000)
    length = F.floor(F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(doc_id: Column) -> Column:
    """Marks a fifth of the documents, by their id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables: str) -> Toxicity:
    """A scorer trained on the labels that are not held out."""
    return train_toxicity(docs, read_table(spark, tables, "labels").where(~held_out(F.col("doc_id"))))


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labels; ``held_out`` marks the last fifth."""
    docs = read_table(spark, tables, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, docs, tables))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's token ids lie in the corpus's token files, read back from them."""
    path = new_scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), path, tokenizer_json("byte_bpe_50k.json"), end_id=0)
    n_tokens = F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def simhash(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, max_distance=2)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The documents mixed so that sources weigh the square root of their size."""
    return mix_sources(read_table(spark, tables, "documents"), alpha=0.5)


def quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of each document and whether it passes the rules."""
    return apply_rules(read_table(spark, tables, "documents"))


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document, how many go because they lie in 35 words found elsewhere, and a digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def phrase_mining(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest collocations of each language, of up to five words that occur 100 times or more."""
    return collocations(read_table(spark, tables, "documents"), min_count=100, max_words=5, top=2000)
