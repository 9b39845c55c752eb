"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is encoded by a few measures
of its characters and words. A gated attention layer, learned from the labels of documents, weighs the
passages; the weighted mean of their encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from luxlake.llm.common import ship_package
from luxlake.llm.labelled import bounded_sample

#: Characters in a passage.
PASSAGE = 400
#: Labelled documents of each class that are used at most.
PER_LABEL = 1500
#: Passages of a document that are used for learning at most; scoring uses all.
LEARNED_PASSAGES = 64
#: Score from which a document counts as good.
THRESHOLD = 0.3

_kinds = np.zeros(0, dtype=np.int8)
_UPPER, _LOWER, _DIGIT, _SPACE, _SYMBOL = range(5)


def _kind(char: str) -> int:
    if char.isspace():
        return _SPACE
    if char.isdigit():
        return _DIGIT
    return _SYMBOL if not char.isalpha() else _UPPER if char.isupper() else _LOWER


def encode(text: str | None) -> np.ndarray:
    """One row of measures for each passage of ``text``; one row for an empty text."""
    global _kinds
    if not len(_kinds):
        _kinds = np.fromiter((_kind(chr(c)) for c in range(0x110000)), dtype=np.int8, count=0x110000)
    codes = np.frombuffer((text or " ").encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    kinds = _kinds[codes]
    starts = np.arange(0, len(codes), PASSAGE)
    size = np.diff(np.append(starts, len(codes))).astype(float)
    share = lambda mask: np.add.reduceat(mask.astype(float), starts) / size
    after = lambda mask: np.concatenate([[False], mask[:-1]])
    symbol, space = kinds == _SYMBOL, kinds == _SPACE
    passage = np.arange(len(codes)) // PASSAGE
    grams = (codes[:-2] << 42) ^ (codes[1:-1] << 21) ^ codes[2:]
    where = passage[:-2]
    order = np.lexsort((grams, where))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (grams[order][1:] != grams[order][:-1]) | (where[order][1:] != where[order][:-1])
    distinct = np.bincount(where[order][new], minlength=len(starts)) / size
    return np.column_stack([
        share(kinds == _UPPER), share(kinds == _LOWER), share(kinds == _DIGIT), share(space), share(symbol),
        share(symbol & after(symbol)), share(symbol & after(space)), share(codes == 10), distinct, np.log(size),
        np.full(len(starts), np.log(len(codes)))])


class AttentionModel:
    """Gated attention over passages and a logistic output, learned by gradient descent."""

    def __init__(self, bags: list[np.ndarray], labels: np.ndarray, hidden: int = 12, steps: int = 400, rate: float = 0.02):
        flat = np.concatenate(bags or [encode(None)])
        self.mean, self.spread = flat.mean(axis=0), flat.std(axis=0) + 1e-6
        rng, n = np.random.default_rng(0), flat.shape[1]
        self.p = {"e": rng.normal(0, n ** -0.5, (n + 1, hidden)), "v": rng.normal(0, hidden ** -0.5, (hidden, hidden)),
                  "u": rng.normal(0, hidden ** -0.5, (hidden, hidden)), "w": np.zeros(hidden), "o": np.zeros(hidden + 1)}
        if not bags:
            return
        bag = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        weight = np.where(labels == 1, 0.5 / max((labels == 1).mean(), 1e-9), 0.5 / max((labels != 1).mean(), 1e-9)) / len(bags)
        for step in range(1, steps + 1):
            for k, g in self._gradient(flat, bag, len(bags), labels, weight).items():  # Adam
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.p[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def _forward(self, x: np.ndarray, bag: np.ndarray, n: int) -> tuple:
        x = np.column_stack([np.clip((x - self.mean) / self.spread, -8, 8), np.ones(len(x))])
        h = np.tanh(x @ self.p["e"])
        t, g = np.tanh(h @ self.p["v"]), 1 / (1 + np.exp(-(h @ self.p["u"])))
        a = np.exp(np.clip((t * g) @ self.p["w"], -30, 30))
        a = a / np.bincount(bag, a, n)[bag]
        z = np.column_stack([np.bincount(bag, a * c, n) for c in h.T] + [np.ones(n)])
        return x, h, t, g, a, z, 1 / (1 + np.exp(-np.clip(z @ self.p["o"], -30, 30)))

    def _gradient(self, x: np.ndarray, bag: np.ndarray, n: int, labels: np.ndarray, weight: np.ndarray) -> dict:
        x, h, t, g, a, z, y = self._forward(x, bag, n)
        out = (y - labels) * weight
        dz = np.outer(out, self.p["o"][:-1])[bag]
        da = (dz * h).sum(axis=1)
        ds = a * (da - np.bincount(bag, a * da, n)[bag])
        dt, dg = np.outer(ds, self.p["w"]) * g * (1 - t * t), np.outer(ds, self.p["w"]) * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ self.p["v"].T + dg @ self.p["u"].T) * (1 - h * h)
        grad = {"e": x.T @ dh, "v": h.T @ dt, "u": h.T @ dg, "w": (t * g).T @ ds, "o": z.T @ out}
        return {k: d + 1e-4 * self.p[k] for k, d in grad.items()}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        bag = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        return self._forward(np.concatenate(bags), bag, len(bags))[-1] if bags else np.zeros(0)


def fit(documents: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit on the documents whose ``quality`` is in ``labels``: at most about ``PER_LABEL`` of each class.

    Without any, every document scores one half.
    """
    sample = bounded_sample(documents, labels, "quality", PER_LABEL)
    bags = [encode(t) for t in sample["text"]]
    return AttentionModel([b[:: -(-len(b) // LEARNED_PASSAGES)] for b in bags], sample["label"].to_numpy(dtype=float))


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score, predicted`` for every document, from all passages of its text.

    ``predicted`` is 1 where the score is at least ``THRESHOLD``. Null and empty texts are scored as one
    blank passage. Repeated rows are all returned; other columns are ignored.
    """
    shared = ship_package(documents.sparkSession).sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            score = np.concatenate([shared.value.score([encode(t) for t in texts[k: k + 256]]) for k in range(0, len(texts), 256)] or [np.zeros(0)])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": score, "predicted": (score >= THRESHOLD).astype("int32")})

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInPandas(run, "doc_id bigint, score double, predicted int")
