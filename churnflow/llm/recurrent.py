"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word comes in as the sum of what is learned for the word itself and for
its character pairs. Both are looked up by hash, so unseen words are read by
their characters alone.
"""

from __future__ import annotations

import numpy as np

WIDTH = 16  # most bytes of a word; longer ones come in pieces
WORD_ROWS, PAIR_ROWS = 1 << 14, 1 << 12
INPUT, HIDDEN = 12, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_rows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its row in the word table, its rows in the pair table and which of those count."""
    letters = np.array(words, dtype=f"S{WIDTH}").view(np.uint8).reshape(len(words), WIDTH)
    halves = letters.view("<u8").astype(np.uint64)
    mixed = (halves[:, 0] * np.uint64(0x9E3779B97F4A7C15)) ^ (halves[:, 1] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    pairs = (letters[:, :-1].astype(np.int64) * 263 + letters[:, 1:]) * 40503 % 65521 % PAIR_ROWS
    return (mixed >> np.uint64(50)).astype(np.int64), pairs, letters[:, 1:] > 0


class Network:
    """Scores windows of words. ``weights`` holds all that is learned."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        near = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "word": r.standard_normal((WORD_ROWS, INPUT)).astype(np.float32) * 0.1,
            "pair": r.standard_normal((PAIR_ROWS, INPUT)).astype(np.float32) * 0.1,
            "in": near(INPUT, 6 * HIDDEN),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "ahead": near(HIDDEN, 3 * HIDDEN),
            "back": near(HIDDEN, 3 * HIDDEN),
            "attend": np.zeros(2 * HIDDEN, np.float32),
            "out": near(2 * HIDDEN),
            "base": np.zeros(1, np.float32),
        }

    def embed(self, words: list[bytes]) -> np.ndarray:
        w, (own, pairs, real) = self.weights, word_rows(words)
        return w["word"][own] + (w["pair"][pairs] * real[:, :, None]).sum(axis=1) / np.sqrt(1 + real.sum(axis=1))[:, None]

    def gates(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to the gates of both directions."""
        return (self.embed(words) @ self.weights["in"] + self.weights["bias"]).astype(np.float32)

    def _run(self, gates: np.ndarray, real: np.ndarray, recur: np.ndarray, order: range, keep: list | None) -> np.ndarray:
        n, h = HIDDEN, np.zeros((gates.shape[1], HIDDEN), np.float32)
        states = np.empty((gates.shape[0], gates.shape[1], HIDDEN), np.float32)
        for t in order:
            u, x = h @ recur, gates[t]
            zr = 1 / (1 + np.exp(-(x[:, : 2 * n] + u[:, : 2 * n])))
            z, r = zr[:, :n], zr[:, n:]
            new = np.tanh(x[:, 2 * n :] + r * u[:, 2 * n :])
            step = (1 - z) * real[t][:, None]
            if keep is not None:
                keep.append((t, h, z, r, new, u[:, 2 * n :]))
            h = h + step * (new - h)
            states[t] = h
        return states

    def forward(self, gates: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows. ``gates``: step x window x gate; ``real``: 0 where a window is shorter."""
        w, half, steps = self.weights, 3 * HIDDEN, gates.shape[0]
        first, second = ([], []) if keep is not None else (None, None)
        ahead = self._run(gates[:, :, :half], real, w["ahead"], range(steps), first)
        back = self._run(gates[:, :, half:], real, w["back"], range(steps - 1, -1, -1), second)
        score = ahead @ w["attend"][:HIDDEN] + back @ w["attend"][HIDDEN:] + (real - 1) * 1e4
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.concatenate([np.einsum("tb,tbh->bh", share, ahead), np.einsum("tb,tbh->bh", share, back)], axis=1)
        if keep is not None:
            keep.extend((first, second, ahead, back, share, pooled))
        return pooled @ w["out"] + w["base"][0]

    def _unroll(self, kept: list, real: np.ndarray, recur: np.ndarray, above: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Back through time. ``above``: gradients of the states; fills ``gates`` and returns the recurrent weights' gradient."""
        n, carried, grad = HIDDEN, np.zeros_like(above[0]), np.zeros_like(recur)
        for t, h, z, r, new, u in reversed(kept):
            d = carried + above[t]
            m = real[t][:, None]
            d_new = d * (1 - z) * m * (1 - new * new)
            d_z = -d * m * (new - h) * z * (1 - z)
            d_r = d_new * u * r * (1 - r)
            gates[t] = np.concatenate([d_z, d_r, d_new], axis=1)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=1)
            grad += h.T @ d_u
            carried = d * (1 - (1 - z) * m) + d_u @ recur.T
        return grad

    def gradients(self, own: np.ndarray, pairs: np.ndarray, counted: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean log loss. Rows as from ``word_rows``, with step and window in front."""
        w, half = self.weights, 3 * HIDDEN
        scale = 1 / np.sqrt(1 + counted.sum(axis=2))
        x = (w["word"][own] + (w["pair"][pairs] * counted[..., None]).sum(axis=2) * scale[..., None]).astype(np.float32)
        keep: list = []
        logits = self.forward(x @ w["in"] + w["bias"], real, keep)
        first, second, ahead, back, share, pooled = keep
        d_logit = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_pooled = d_logit[:, None] * w["out"]
        states = np.concatenate([ahead, back], axis=2)
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        d_states = share[..., None] * d_pooled + d_score[..., None] * w["attend"]
        gates = np.zeros((*own.shape, 2 * half), np.float32)
        grads = {
            "ahead": self._unroll(first, real, w["ahead"], d_states[:, :, :HIDDEN], gates[:, :, :half]),
            "back": self._unroll(second, real, w["back"], d_states[:, :, HIDDEN:], gates[:, :, half:]),
            "attend": np.einsum("tb,tbh->h", d_score, states),
            "out": d_logit @ pooled,
            "base": d_logit.sum(keepdims=True),
            "in": np.einsum("tbi,tbg->ig", x, gates, optimize=True),
            "bias": gates.sum(axis=(0, 1)),
        }
        d_x = (gates @ w["in"].T) * real[..., None]
        by_pair = np.broadcast_to((d_x * scale[..., None])[:, :, None, :], (*pairs.shape, INPUT))[counted]
        grads["word"] = _summed(own.ravel(), d_x.reshape(-1, INPUT), WORD_ROWS)
        grads["pair"] = _summed(pairs[counted], by_pair, PAIR_ROWS)
        return grads


def _summed(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(rows, values[:, i], n) for i in range(values.shape[1])], axis=1).astype(np.float32)


class Adam:
    """The usual adaptive steps, for a dictionary of weights changed in place."""

    def __init__(self, weights: dict, rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: dict) -> None:
        self.turn += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.weights[k] -= self.rate * (self.mean[k] / (1 - 0.9**self.turn)) / (np.sqrt(self.square[k] / (1 - 0.99**self.turn)) + 1e-6)
