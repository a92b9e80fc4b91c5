"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ludex.llm.neighbours import cosines, nearest_neighbours


def exact(ids: np.ndarray, vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = cosines(vectors[ids == query][0], vectors)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def test_recall_over_shards_with_many_equal_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 24)) * 2
    vectors = (centres[rng.integers(0, 40, 6_000)] + rng.normal(size=(6_000, 24))).astype(np.float32)
    vectors[rng.random(6_000) < 0.3] = vectors[0]  # one vector that a third of all rows share
    ids = np.arange(6_000)
    table = spark.createDataFrame([(int(i), v.tolist(), 1) for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>, id int").repartition(5)
    found: dict[int, list[tuple[int, float]]] = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5, shard_rows=1_000).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 6_000, 50))
    hits = [len(set(found[q]) & set(exact(ids, vectors, q, 5))) for q in found]
    assert sum(hits) / (5 * len(found)) > 0.95
    assert all(len(x) == 5 for x in found.values())
    assert found[0] == exact(ids, vectors, 0, 5)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, []), (8, [1.0]), (9, [-1e30, 1e30]), (1, [2.0, 0.0]), (None, [1.0, 1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.lit(True), k=5).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {(0, 1, 1), (0, 2, 9), (1, 1, 0), (1, 2, 9), (9, 1, 0), (9, 2, 1)}
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
