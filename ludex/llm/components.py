"""Connected components of a small graph, within one task."""

from __future__ import annotations

import numpy as np


def least_members(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and edges (a, b), the smallest node of each one's component."""
    label = np.arange(n)
    while True:
        at_a, at_b = label[a], label[b]
        open_edges = at_a != at_b
        if not open_edges.any():
            return label
        a, b, at_a, at_b = a[open_edges], b[open_edges], at_a[open_edges], at_b[open_edges]
        np.minimum.at(label, np.maximum(at_a, at_b), np.minimum(at_a, at_b))
        while (up := label[label]).tolist() != label.tolist():
            label = up
