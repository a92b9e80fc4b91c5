"""Token ids of a corpus as flat binary files, with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents one after the other. Layout, little-endian:

* header: ``LUDEXIDS``, the writing task's number, the file's number within the task, bytes per id, number of
  documents without an id of their own (they come first), number of token ids
* the token ids, two bytes each if the vocabulary fits, else four
* document boundaries: how many ids end before each document and after the last, Elias-Fano coded
* document ids, Elias-Fano coded

Spark's text writer puts the files in place, so a task that fails or runs twice leaves nothing behind; it ends
each file with one newline, which readers ignore.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ludex.llm.elias_fano import EliasFano
from ludex.llm.token_cache import token_cache

HEADER = "<8sIIIIQ"
HEADER_BYTES = struct.calcsize(HEADER)
MAGIC = b"LUDEXIDS"


class TokenFile:
    """One file's content, read in place."""

    def __init__(self, data: bytes) -> None:
        magic, self.task, self.number, width, self.without_id, self.n_ids = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        end = HEADER_BYTES + self.n_ids * width
        self.ids = np.frombuffer(data, f"<u{width}", self.n_ids, HEADER_BYTES)
        self.boundaries, rest = EliasFano.from_buffer(memoryview(data)[end:])
        self.doc_ids, _ = EliasFano.from_buffer(rest)

    def __len__(self) -> int:
        return self.boundaries.n - 1

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's i-th document."""
        start, end = self.boundaries.select(np.array([i, i + 1]))
        return self.ids[start:end]


def file_content(task: int, number: int, width: int, doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """A file's bytes for documents in ascending order of id, given as unsigned 32-bit ids."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    boundaries = np.cumsum([0, *(len(d) // 4 for d in documents)])
    known = np.array([x for x in doc_ids if x is not None], np.int64)
    header = struct.pack(HEADER, MAGIC, task, number, width, len(doc_ids) - len(known), len(ids))
    return header + ids.astype(f"<u{width}").tobytes() + EliasFano.of(boundaries).to_bytes() + EliasFano.of(known).to_bytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, file_ids: int = 4_000_000, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts without added special tokens, end each with ``end_id`` and write them to a new folder.

    Documents are in ascending order of their integer id over all files; those without an id come first, and
    rows that share an id are ordered by a hash of their text. A file ends with the document that fills
    ``file_ids`` ids. Null and empty texts have their end id alone. An empty table gives no token file.
    """
    width = 2 if max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1) < 1 << 16 else 4
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, task, number = token_cache(tokenizer_json), TaskContext.get().partitionId(), 0
        doc_ids, documents, size = [], [], 0

        def content() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file_content(task, number, width, doc_ids, documents)], "binary")], ["content"])

        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                documents.append(cache.encode(text.as_py()) + end)
                size += len(documents[-1]) // 4
                if size >= file_ids:
                    yield content()
                    doc_ids, documents, size, number = [], [], 0, number + 1
        if documents:
            yield content()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("tie"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    files = ordered.mapInArrow(run, "content binary")
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a folder of token files: their id, ``start`` (token ids of all documents before) and
    ``ids`` (little-endian unsigned 32-bit integers)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 1").select("content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [struct.unpack(HEADER, x.as_py()) for x in batch["head"]]
            yield pa.RecordBatch.from_pylist([{"task": h[1], "number": h[2], "n": h[5]} for h in heads], pa.schema([("task", "int64"), ("number", "int64"), ("n", "int64")]))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["task", "number", id_col, "place", "ids"]
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content.as_py())
                bounds = file.boundaries.select(np.arange(len(file) + 1)).tolist()
                doc_ids = [None] * file.without_id + file.doc_ids.select(np.arange(file.doc_ids.n)).tolist()
                for at in range(0, len(file), 2048):
                    part = range(at, min(at + 2048, len(file)))
                    ids = pa.array([file.ids[bounds[i] : bounds[i + 1]].astype("<u4").tobytes() for i in part], "binary")
                    columns = [pa.array([x] * len(part), "int64") for x in (file.task, file.number)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(doc_ids[at : at + 2048], "int64"), pa.array(bounds[at : at + len(part)], "int64"), ids], names)

    totals = files.select(F.substring("content", 1, HEADER_BYTES).alias("head")).mapInArrow(sizes, "task long, number long, n long")
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("task", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    read = files.mapInArrow(documents, f"task long, number long, {id_col} long, place long, ids binary")
    # one row per file of millions of ids: small enough to send to every task at any size of corpus
    return read.join(F.broadcast(bases), ["task", "number"]).select(id_col, (F.col("base") + F.col("place")).alias("start"), "ids")
