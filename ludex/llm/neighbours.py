"""Approximate nearest neighbours by cosine: one navigable small-world graph per shard, results merged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludex.llm.small_world import LINKS, build, search, unit
from ludex.sources.tables import materialize, new_scratch_dir

SHARD_ROWS = 8192
"""Vectors per shard, about. Each is indexed and searched in one task."""

BLOCK_ROWS = 512
"""Queries that search a shard together, about."""

INDEX = "dims int, shard long, ids binary, vectors binary, placing binary, links binary"
INDEX_NAMES = [column.split()[0] for column in INDEX.split(", ")]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: some component is not zero and all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def index_shards(vectors: DataFrame, copies: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard of ``id``, ``vector``, ``dims``: its vectors and their graph as flat arrays.

    Of equal vectors only the ``copies`` smallest ids are indexed: a larger id comes after all of them in every
    answer. Shards hold vectors of one length, drawn by hash.
    """
    equal = Window.partitionBy("vector").orderBy("id")
    distinct = vectors.distinct().withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= copies).drop("nth")
    stored = materialize(vectors.sparkSession, distinct, new_scratch_dir(vectors.sparkSession, "vectors"))
    shards = stored.groupBy("dims").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    placed = stored.join(F.broadcast(shards), "dims").withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.col("shards")))

    def graph(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        points = np.stack(rows["vector"].to_numpy()).astype(np.float32)
        order, links = build(points)
        parts = (rows["id"].to_numpy(), points, order, links)
        return pa.table([pa.array([key[0].as_py()], "int32"), pa.array([key[1].as_py()], "int64"), *(pa.array([np.ascontiguousarray(x).tobytes()], "binary") for x in parts)], INDEX_NAMES)

    return placed.select("dims", "shard", "id", "vector").groupBy("dims", "shard").applyInArrow(graph, INDEX)


def cosines(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosine of the angle to each of the others, in double precision."""
    query, others = query.astype(np.float64), others.astype(np.float64)
    return (others * query).sum(axis=1) / (np.sqrt((others * others).sum(axis=1)) * np.sqrt((query * query).sum()))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds: ``query_id``, ``rank`` from 1, the
    neighbour's id and ``score``, its cosine on the original vectors in double precision.

    Nearest first, ties to the smaller id; all candidates if there are fewer than ``k``. Vectors that are null,
    zero or hold null or non-finite components take no part, nor do rows without an id; vectors of different
    lengths are never compared. Equal rows count once. Rows that share an id but not a vector are candidates of
    their own and share one ranking as queries; none is its own id's neighbour. Other columns are not read.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("dims", F.size("vector"))
    index = materialize(spark, index_shards(rows.select("id", "vector", "dims"), k + 1, shard_rows), new_scratch_dir(spark, "graphs"))

    queries = rows.where("is_query").select("dims", "id", "vector").distinct()
    blocks = queries.groupBy("dims").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    blocked = queries.join(F.broadcast(blocks), "dims").withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.col("blocks")))
    gathered = blocked.groupBy("dims", "block").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    shards = index.groupBy("dims").agg(F.collect_list("shard").alias("shards"))
    visits = gathered.join(F.broadcast(shards), "dims").withColumn("shard", F.explode("shards")).drop("shards")
    # a shard's index comes first and all blocks of queries follow it, so that it is sent and read once
    visited = index.withColumn("block", F.lit(-1).cast("long")).unionByName(visits, allowMissingColumns=True)
    ordered = visited.repartition("dims", "shard").sortWithinPartitions("dims", "shard", "block")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dims = batch["dims"][row].as_py()
                if batch["block"][row].as_py() < 0:
                    read = lambda column, kind: np.frombuffer(batch[column][row].as_buffer(), kind)
                    ids, vectors, order = read("ids", np.int64), read("vectors", np.float32).reshape(-1, dims), read("placing", np.int32)
                    points, links = unit(vectors[order]), read("links", np.int32).reshape(-1, LINKS)
                    continue
                asked = batch["queries"][row].values
                asked_ids = asked.field("id").to_numpy()
                asked_vectors = asked.field("vector").flatten().to_numpy().reshape(-1, dims)
                found = search(points, links, unit(asked_vectors))
                out = []
                for query, vector, near in zip(asked_ids.tolist(), asked_vectors, found):
                    near = order[near[near >= 0]]
                    near = near[ids[near] != query]
                    scores = cosines(vector, vectors[near])
                    best = np.lexsort((ids[near], -scores))[:k]
                    out.append((np.full(len(best), query), ids[near][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "id", "score"])

    found = ordered.mapInArrow(find, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
