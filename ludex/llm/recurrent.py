"""A bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def initial(inputs: int, hidden: int, seed: int = 0) -> Parameters:
    """Per direction d: Wd and Ud for update, reset and candidate side by side, bd; attention v; output w, c."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    p = {f"{kind}{d}": draw(n, 3 * hidden) for d in "fb" for kind, n in (("W", inputs), ("U", hidden))}
    return p | {f"b{d}": np.zeros(3 * hidden, np.float32) for d in "fb"} | {"v": draw(2 * hidden), "w": draw(2 * hidden), "c": np.zeros(1, np.float32)}


def run_direction(p: Parameters, d: str, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States over time of inputs x (steps, windows, inputs), and what the way back needs."""
    n = p[f"U{d}"].shape[0]
    given = x @ p[f"W{d}"] + p[f"b{d}"]
    h, states, trace = np.zeros((x.shape[1], n), np.float32), np.empty((*x.shape[:2], n), np.float32), []
    u_gates, u_new = np.ascontiguousarray(p[f"U{d}"][:, : 2 * n]), np.ascontiguousarray(p[f"U{d}"][:, 2 * n :])
    for t in range(len(x)) if d == "f" else reversed(range(len(x))):
        gates = sigmoid(given[t, :, : 2 * n] + h @ u_gates)
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(given[t, :, 2 * n :] + (reset * h) @ u_new)
        if keep:
            trace.append((t, h, update, reset, new))
        h = h + update * (new - h)
        states[t] = h
    return states, trace


def forward(p: Parameters, x: np.ndarray, there: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """A logit per window. ``there`` (steps, windows) marks real words; the rest is padding without attention."""
    ahead, trace_f = run_direction(p, "f", x, keep)
    back, trace_b = run_direction(p, "b", x, keep)
    states = np.concatenate([ahead, back], axis=2)
    weight = np.where(there, states @ p["v"], -1e9)
    weight = np.exp(weight - weight.max(axis=0)) * there
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return pooled @ p["w"] + p["c"][0], (x, states, weight, pooled, trace_f, trace_b)


def gradients(p: Parameters, held: tuple, by_logit: np.ndarray) -> Parameters:
    """Gradients of all parameters for the loss's derivative by each logit."""
    x, states, weight, pooled, trace_f, trace_b = held
    n = p["Uf"].shape[0]
    by_pooled = by_logit[:, None] * p["w"]
    by_score = weight * (np.einsum("tbh,bh->tb", states, by_pooled) - (pooled * by_pooled).sum(axis=1))
    by_states = weight[:, :, None] * by_pooled + by_score[:, :, None] * p["v"]
    out = {"w": pooled.T @ by_logit, "c": by_logit.sum(keepdims=True), "v": np.einsum("tb,tbh->h", by_score, states)}
    for d, trace, part in (("f", trace_f, by_states[:, :, :n]), ("b", trace_b, by_states[:, :, n:])):
        u = p[f"U{d}"]
        by_given, by_u, later = np.zeros((*x.shape[:2], 3 * n), np.float32), np.zeros_like(u), 0
        for t, h, update, reset, new in reversed(trace):
            by_h = part[t] + later
            by_new = by_h * update * (1 - new * new)
            by_reset_h = by_new @ u[:, 2 * n :].T
            by_gates = np.concatenate([by_h * (new - h) * update * (1 - update), by_reset_h * h * reset * (1 - reset)], axis=1)
            by_given[t] = np.concatenate([by_gates, by_new], axis=1)
            by_u[:, : 2 * n] += h.T @ by_gates
            by_u[:, 2 * n :] += (reset * h).T @ by_new
            later = by_h * (1 - update) + by_reset_h * reset + by_gates @ u[:, : 2 * n].T
        out |= {f"W{d}": np.einsum("tbi,tbg->ig", x, by_given), f"U{d}": by_u, f"b{d}": by_given.sum(axis=(0, 1))}
    return out


def train(x: np.ndarray, there: np.ndarray, labels: np.ndarray, hidden: int, steps: int, batch: int = 512, rate: float = 0.02, seed: int = 0) -> Parameters:
    """Fit by Adam to windows x (steps, windows, inputs) with labels 0 and 1, each class counting half."""
    p = initial(x.shape[2], hidden, seed)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    rng = np.random.default_rng(seed)
    classes = [np.flatnonzero(labels == k) for k in (0, 1)]
    classes = [c for c in classes if len(c)]
    for i in range(1, steps + 1):
        rows = np.concatenate([rng.choice(c, batch // 2) for c in classes])
        logits, held = forward(p, x[:, rows], there[:, rows], keep=True)
        g = gradients(p, held, ((sigmoid(logits) - labels[rows]) / len(rows)).astype(np.float32))
        for k in p:
            first[k] += 0.1 * (g[k] - first[k])
            second[k] += 0.01 * (g[k] ** 2 - second[k])
            step = first[k] / (1 - 0.9**i) / (np.sqrt(second[k] / (1 - 0.99**i)) + 1e-8)
            p[k] -= (rate * (1 - i / (steps + 1)) * step).astype(np.float32)
    return p
