"""The most similar rows by weighted features, without comparing all pairs.

Each row gets several signatures: bits that say on which side of random planes its features lie. Similar rows agree
in most bits, so rows sorted by a signature have many of their nearest ones close by. Rows are compared within
blocks of that order, once per signature, and the best of all rounds are kept. Blocks have a fixed size, so a
feature that half of all rows share costs no more than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 63
PARTITION_ROWS = 50_000
"""Rows of one sorted partition, to be compared block by block."""


@lru_cache(maxsize=100_000)
def sides(feature: str, rounds: int) -> np.ndarray:
    """1 or -1 for each bit of each round, fixed by the feature's text."""
    bits = np.unpackbits(np.frombuffer(hashlib.shake_128(feature.encode()).digest(8 * rounds), np.uint8))
    return bits.reshape(rounds, 64)[:, :BITS].astype(np.float32) * 2 - 1


def signatures(features: list[dict], rounds: int) -> np.ndarray:
    """One number per round from a row's features."""
    total = sum(f["weight"] * sides(f["feature"], rounds) for f in features)
    return (total > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def most_alike(ids: list, features: list[list[dict]], k: int) -> Iterator[tuple]:
    """``(id, similar id, cosine)`` for up to k others of each row that share a feature with it."""
    columns = {name: i for i, name in enumerate({f["feature"] for row in features for f in row})}
    vectors = np.zeros((len(ids), len(columns)))
    for vector, row in zip(vectors, features):
        for f in row:
            vector[columns[f["feature"]]] += f["weight"]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    best = np.argpartition(-cosines, min(k, len(ids) - 1), axis=1)[:, :k]
    for i, others in enumerate(best):
        yield from ((ids[i], ids[j], min(cosines[i, j], 1.0)) for j in others if cosines[i, j] > 0)


def similar_rows(rows: DataFrame, k: int = 10, rounds: int = 8, block: int = 512) -> DataFrame:
    """Up to ``k`` similar rows for each row of ``id``, ``features`` (array of ``feature``, ``weight``).

    Returns ``id``, ``rank`` (from 1), ``similar_id``, ``similarity``: the exact cosine of the two rows' weights, of
    those found. Ids must be distinct and weights above 0; a repeated feature's weights add up. Rows without
    features have no similar ones. More ``rounds`` and larger blocks find more of the truly nearest rows.
    """
    id_type = rows.schema["id"].dataType.simpleString()
    features = "array<struct<feature:string,weight:double>>"
    usable = rows.where(F.size("features") > 0).select("id", F.col("features").cast(features).alias("features"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                keys = np.array([signatures(row, rounds) for row in part["features"].to_pylist()])
                for i in range(rounds):
                    yield pa.RecordBatch.from_arrays([pa.array([i] * len(part), "int32"), pa.array(keys[:, i]), *part.columns], ["round", "signature", "id", "features"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in chain.from_iterable(chain((batch.to_pylist() for batch in batches), [[None]])):
            if held and (row is None or len(held) == block or row["round"] != held[0]["round"]):
                found = list(most_alike([r["id"] for r in held], [r["features"] for r in held], k))
                yield pa.RecordBatch.from_pylist([dict(zip(("id", "similar_id", "similarity"), x)) for x in found], schema)
                held = []
            if row:
                held.append(row)

    arrow_id = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}[id_type]
    schema = pa.schema([("id", arrow_id), ("similar_id", arrow_id), ("similarity", pa.float64())])
    partitions = 1 + usable.count() * rounds // PARTITION_ROWS
    order = ["round", "signature", "id"]
    signed = usable.mapInArrow(sign, f"round int, signature long, id {id_type}, features {features}")
    near = signed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(compare, f"id {id_type}, similar_id {id_type}, similarity double")
    best_first = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    ranked = near.dropDuplicates(["id", "similar_id"]).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select("id", "rank", "similar_id", "similarity")
