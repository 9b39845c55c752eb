"""Linear-chain conditional random field over sequences of feature vectors."""

from __future__ import annotations

import numpy as np


class ChainCRF:
    """Scores a sequence of labels by weighted features of each item and by weights of label pairs."""

    def __init__(self, sequences: list[np.ndarray], labels: list[np.ndarray], n_labels: int, steps: int = 300,
                 rate: float = 0.05, ridge: float = 1e-3):
        """Maximise the conditional likelihood of ``labels`` by gradient ascent (Adam)."""
        n, longest, width = len(sequences), max(map(len, sequences)), sequences[0].shape[1]
        x, y = np.zeros((n, longest, width)), np.zeros((n, longest), dtype=int)
        real = np.zeros((n, longest), dtype=bool)
        for i, (s, l) in enumerate(zip(sequences, labels)):
            x[i, : len(s)], y[i, : len(s)], real[i, : len(s)] = s, l, True
        self.items, self.pairs, self.start = np.zeros((width, n_labels)), np.zeros((n_labels, n_labels)), np.zeros(n_labels)
        one, flat = np.eye(n_labels), x.reshape(-1, width)
        seen = one[y] * real[..., None]
        seen_pairs = np.einsum("ntk,ntl->kl", seen[:, :-1], seen[:, 1:])
        first, second = ([np.zeros_like(p) for p in (self.items, self.pairs, self.start)] for _ in range(2))
        for step in range(1, steps + 1):
            own, both = self._marginals(x @ self.items, real)
            grad = [flat.T @ (seen - own).reshape(len(flat), -1), seen_pairs - both, (seen[:, 0] - own[:, 0]).sum(axis=0)]
            for k, (p, g) in enumerate(zip((self.items, self.pairs, self.start), grad)):
                g = g / n - ridge * p
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                p += rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def _marginals(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each item's label, and expected counts of label pairs, by forward and backward sums."""
        scores, real = np.ascontiguousarray(scores.transpose(1, 0, 2)), real.T[..., None]  # place first, so that each step reads one run
        move, k = np.exp(self.pairs), scores.shape[2]
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, back = np.zeros_like(local), np.ones_like(local)
        ahead[0] = local[0] * np.exp(self.start)
        ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
        for t in range(1, len(local)):
            a = (ahead[t - 1] @ move) * local[t]
            ahead[t] = np.where(real[t], a / a.sum(axis=1, keepdims=True), ahead[t - 1])
        both = np.zeros((k, k))
        for t in range(len(local) - 1, 0, -1):
            b = local[t] * back[t]
            on = b @ move.T
            both += move * ((ahead[t - 1] * (real[t] / (ahead[t - 1] * on).sum(axis=1, keepdims=True))).T @ b)
            back[t - 1] = np.where(real[t], on / on.sum(axis=1, keepdims=True), 1.0)
        own = ahead * back
        return (own / own.sum(axis=2, keepdims=True) * real).transpose(1, 0, 2), both

    def doubtful(self, scores: np.ndarray, label: int) -> np.ndarray:
        """Items that may have another label than ``label`` in the most probable labelling, whatever their neighbours have.

        ``scores`` holds the weighted features of each item for each label.
        """
        change = (np.maximum((self.pairs - self.pairs[:, [label]]).max(axis=0), self.start - self.start[label])
                  + np.maximum((self.pairs - self.pairs[label]).max(axis=1), 0))
        gain = scores - scores[:, [label]] + change
        gain[:, label] = -1
        return gain.max(axis=1) >= 0

    def decode(self, sequence: np.ndarray) -> np.ndarray:
        """Most probable labels of one sequence (Viterbi)."""
        return self.best_path(sequence @ self.items)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Most probable labels of items with these scores, for one sequence or for several of equal length."""
        steps = np.moveaxis(scores if scores.ndim == 3 else scores[None], 1, 0)
        best, back = steps[0] + self.start, []
        for row in steps[1:]:
            paths = best[:, :, None] + self.pairs
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + row
        labels, rows = [best.argmax(axis=1)], np.arange(len(best))
        for step in reversed(back):
            labels.append(step[rows, labels[-1]])
        out = np.stack(labels[::-1], axis=1)
        return out if scores.ndim == 3 else out[0]
