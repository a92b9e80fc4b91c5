"""A hierarchical navigable small-world graph over one shard of vectors, held in flat arrays.

Level 0 holds every vector, each level above a random eighth of the one below. A vector's neighbours on a
level are chosen among its closest ones so that they point in different directions: one is left out if it is
closer to a neighbour already chosen than to the vector itself. Links run both ways. A search starts on the
top level and keeps a list of the closest vectors found while it follows neighbours downwards. All queries of
a block advance together.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16
LINKS = 2 * NEIGHBOURS
"""Neighbours that a vector chooses, and places for links in either direction."""

CANDIDATES = 40
"""Closest vectors among which a vector's neighbours are chosen."""

LEVEL_SHARE = 8
BEAM = 96
"""Length of a search's list of closest vectors."""

STEP = 6
"""Vectors of the list whose neighbours a search looks at in one go."""


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, safely for very large and very small components."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def closest(points: np.ndarray, k: int) -> np.ndarray:
    """Each point's k closest others, closest first, by blocks of points."""
    found = np.empty((len(points), k), np.int32)
    for at in range(0, len(points), 1024):
        near = points[at : at + 1024] @ points.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        top = np.argpartition(-near, k - 1, axis=1)[:, :k] if k < len(points) else np.argsort(-near, axis=1)
        order = np.argsort(-np.take_along_axis(near, top, axis=1), axis=1, kind="stable")
        found[at : at + 1024] = np.take_along_axis(top, order, axis=1)
    return found


def spread(points: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Which of the candidates become neighbours: those closer to the point than to a neighbour already chosen."""
    chosen = np.zeros(near.shape, bool)
    for at in range(0, len(points), 512):
        others = points[near[at : at + 512]]
        to_point = np.einsum("nkd,nd->nk", others, points[at : at + 512])
        among = others @ others.transpose(0, 2, 1)
        part = chosen[at : at + 512]
        for k in range(near.shape[1]):
            covered = (part[:, :k] & (among[:, k, :k] > to_point[:, k, None])).any(axis=1)
            part[:, k] = ~covered & (part[:, :k].sum(axis=1) < NEIGHBOURS)
    return chosen


def links(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point, chosen ones first and then points that chose it, filled up with -1."""
    k = min(CANDIDATES, len(points) - 1)
    table = np.full((len(points), LINKS), -1, np.int32)
    if not k:
        return table
    near = closest(points, k)
    rows, columns = np.nonzero(spread(points, near))
    ends = near[rows, columns]
    a, b = np.r_[rows, ends], np.r_[ends, rows]
    order = np.lexsort((np.repeat([0, 1], len(rows)), a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    table[a[place < table.shape[1]], place[place < table.shape[1]]] = b[place < table.shape[1]]
    return table


def build(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A random order of the vectors, in which each level is a prefix, and all levels' neighbour tables end to end."""
    order = np.random.default_rng(seed).permutation(len(vectors)).astype(np.int32)
    points = unit(vectors[order])
    return order, np.concatenate([links(points[:n]) for n in level_sizes(len(points))])


def level_sizes(n: int) -> list[int]:
    """Vectors on each level, from level 0 up to the first small enough to be searched whole."""
    sizes = [n]
    while sizes[-1] > 2 * BEAM:
        sizes.append(sizes[-1] // LEVEL_SHARE)
    return sizes


def search(points: np.ndarray, table: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """For each query the numbers of up to BEAM close points, closest first, filled up with -1.

    ``points`` are unit vectors in the order of ``build``, ``queries`` unit vectors.
    """
    sizes = level_sizes(len(points))
    top = queries @ points[: sizes[-1]].T
    found = np.argsort(-top, axis=1, kind="stable")[:, :BEAM]
    scores = np.take_along_axis(top, found, axis=1)
    pad = ((0, 0), (0, BEAM - found.shape[1]))
    found, scores = np.pad(found, pad, constant_values=-1), np.pad(scores, pad, constant_values=-np.inf)
    starts = np.cumsum([0, *sizes[:-1]])
    for level in reversed(range(len(sizes))):
        found, scores = walk(points, table[starts[level] : starts[level] + sizes[level]], queries, found, scores)
    return found


def walk(points: np.ndarray, table: np.ndarray, queries: np.ndarray, found: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Follow one level's neighbours until every point in each query's list has been looked at."""
    every = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(table) + 1), bool)  # the last column stands for -1
    seen[every, found] = True
    seen[:, -1] = True
    fresh = found >= 0
    while fresh.any():
        active = np.flatnonzero(fresh.any(axis=1))
        rows = np.arange(len(active))[:, None]
        step = np.argsort(~fresh[active], axis=1, kind="stable")[:, :STEP]
        looked = np.where(fresh[active[:, None], step], found[active[:, None], step], -1)
        fresh[active[:, None], step] = False
        new = np.where(looked[:, :, None] >= 0, table[looked], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        near = np.einsum("nkd,nd->nk", points[new], queries[active])
        near[new < 0] = -np.inf
        all_found, all_scores = np.c_[found[active], new], np.c_[scores[active], near]
        all_fresh = np.c_[fresh[active], new >= 0]
        best = np.argsort(-all_scores, axis=1, kind="stable")[:, :BEAM]
        found[active], scores[active], fresh[active] = all_found[rows, best], all_scores[rows, best], all_fresh[rows, best]
    return found, scores
