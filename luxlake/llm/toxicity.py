"""Toxicity by compression distance.

Two zstandard dictionaries are made, one of toxic and one of ordinary text. Every window of a document
is compressed with both; a toxic passage becomes shorter with the toxic dictionary. Most words of toxic
text are ordinary. So both dictionaries hold the common words of ordinary text, and the toxic one also
the word beginnings that toxic text uses far more often, however rare, if that cannot be chance. The differences over a document's windows give
its probability, calibrated so that the threshold separates the training texts best.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from luxlake.llm.common import ship_package
from luxlake.llm.labelled import bounded_sample
from luxlake.llm.logistic import Logistic

#: Words in a window, and the compression level.
WINDOW, LEVEL = 6, 9
#: Common words in both dictionaries.
COMMON_WORDS = 1000
#: Labelled texts of each class that are used at most.
PER_LABEL = 2000
#: How much more often toxic texts use a word beginning than ordinary ones, at least, and the least likelihood
#: ratio statistic of that difference. By chance, one beginning in 100,000 reaches it.
LIFT, EVIDENCE = 4, 19.5
#: Texts that are filtered at a time, to keep few of them in memory.
SLICE = 1024
#: Score from which a text counts as toxic.
THRESHOLD = 0.7

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _words(text: str | None) -> list[str]:
    return _NOT_LETTERS.sub(" ", (text or "").lower()).split()


def _beginnings(texts: list[str]) -> tuple[Counter, int]:
    """Number of texts that use each word beginning of 4 to 11 letters. Copies, told by their longest word, count once."""
    uses, seen = Counter(), set()
    for text in texts:
        words = set(_words(text))
        longest = max(words, key=lambda w: (len(w), w), default="")
        if longest in seen:
            continue
        seen.add(longest)
        uses.update({f" {w} "[:n] for w in words for n in range(5, min(len(w) + 2, 12) + 1)})
    return uses, max(len(seen), 1)


def _evidence(bad: int, n_bad: int, good: int, n_good: int) -> float:
    """Likelihood ratio statistic of the uses in toxic and ordinary texts against the same rate in both."""
    rate = (bad + good) / (n_bad + n_good)
    return 2 * sum(k * math.log(k / (n * rate)) for k, n in ((bad, n_bad), (good, n_good)) if k)


@dataclass
class CompressionModel:
    toxic: bytes
    ordinary: bytes
    curve: Logistic | None = None

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray) -> CompressionModel:
        """Make the dictionaries and the threshold curve from texts labelled 1 (toxic) or 0."""
        (bad, n_bad), (good, n_good) = (_beginnings([t for t, y in zip(texts, labels) if y == c]) for c in (1, 0))
        often = [s for s, n in bad.items() if n / n_bad >= LIFT * (good[s] + 0.5) / n_good and _evidence(n, n_bad, good[s], n_good) >= EVIDENCE]
        marked: list[str] = []
        for s in sorted(often, key=lambda s: (good[s] / n_good - bad[s] / n_bad, -len(s), s)):
            if not any(s.startswith(m) or m.startswith(s) for m in marked):
                marked.append(s)
        words = sorted((s for s in good if s.endswith(" ")), key=lambda s: (-good[s], s))[:COMMON_WORDS]
        base = "".join(s.rstrip() for s in reversed(words)).encode()
        own = "".join(marked).encode()
        filler = (b" " * len(own) + base)[len(base):] if own else b""  # keeps distances equal
        model = cls(base + own + b" " * 8, base + filler + b" " * 8)
        x, y = model.features(texts), np.asarray(labels, dtype=float)
        if len(set(y)) == 2:
            model.curve = Logistic.fit(x, y)
            model.curve.calibrate(x, y, THRESHOLD)
        return model

    def features(self, texts: list[str | None]) -> np.ndarray:
        """What the toxic dictionary saves in the windows of each text: greatest, mean of three, mean, shares."""
        short, long = (zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for d in (self.toxic, self.ordinary))
        out = np.zeros((len(texts), 7))
        for row, text in zip(out, texts):
            words = _words(text)
            saved = np.zeros(max(-(-len(words) // WINDOW), 1))
            for k in range(0, len(words), WINDOW):
                window = f" {' '.join(words[k: k + WINDOW])} ".encode()
                saved[k // WINDOW] = len(long(window)) - len(short(window))
            top = np.sort(saved)[::-1]
            row[:] = top[0], top[:3].mean(), top.mean(), *((top >= n).mean() for n in (2, 3, 4)), np.log(len(top))
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; 0 without words or when one class was never seen."""
        if self.curve is None:
            return np.zeros(len(texts))
        return self.curve.score(self.features(texts)) * np.array([bool(_words(t)) for t in texts])


def fit(documents: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on the documents that ``labels`` marks as ``toxic`` or not: at most about ``PER_LABEL`` texts of each class."""
    sample = bounded_sample(documents, labels, "toxic", PER_LABEL)
    return CompressionModel.fit(list(sample["text"]), sample["label"].to_numpy())


def score_toxicity(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id, score, predicted`` for every document, from its whole text.

    ``predicted`` is 1 where the score is at least ``THRESHOLD``. Null, empty and wordless texts score 0.
    Repeated rows are all returned; other columns are ignored.
    """
    shared = ship_package(documents.sparkSession).sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = shared.value.score(list(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": score, "predicted": (score >= THRESHOLD).astype("int32")})

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInPandas(run, "doc_id bigint, score double, predicted int")


def without_toxic(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """``documents`` without those that score ``THRESHOLD`` or more; needs a column ``text``."""
    shared = ship_package(documents.sparkSession).sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, len(b), SLICE)):
            yield batch.filter(pa.array(shared.value.score(batch.column("text").to_pylist()) < THRESHOLD))

    return documents.mapInArrow(run, documents.schema)
