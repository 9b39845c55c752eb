"""Language identification by rank-order profiles.

The most frequent letter sequences of a language, in order, are its profile. A document's own list is
compared with each profile by the out-of-place distance: how far every sequence is from its place there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from luxlake.llm.common import ship_package
from luxlake.llm.labelled import bounded_sample

#: Letter sequences in a profile.
PROFILE = 400
#: Documents of each language from which its profile is made, at most.
PER_LANGUAGE = 500
#: Language of texts without a letter.
UNKNOWN = "und"

_letters = np.zeros(0, dtype=bool)


def _codes(text: str) -> np.ndarray:
    """Code points of the lower-cased letters of ``text``; 0 for each run of anything else, also at both ends."""
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    codes = np.where(_letters[codes], codes, 0)
    return codes[(codes != 0) | np.concatenate([[True], codes[:-1] != 0])]


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of one to three letters in ``text``, as numbers, and their counts. A word's edge counts as a letter."""
    c = _codes(text or "")
    pairs = c[:-1] + (c[1:] << 21)
    triples = (pairs[:-1] + (c[2:] << 42))[c[1:-1] != 0]
    return np.unique(np.concatenate([c[c != 0], pairs, triples]), return_counts=True)


def ranked(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``PROFILE`` most frequent keys in order; equal counts by key."""
    return keys[np.argsort(-counts, kind="stable")[:PROFILE]]


class Profiles:
    """Profiles of several languages."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.names = sorted(set(languages))
        self.keys, self.places = [], []
        for name in self.names:
            found = [grams(t) for t, l in zip(texts, languages) if l == name]
            keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            profile = ranked(keys, np.bincount(at, weights=np.concatenate([c for _, c in found])))
            order = np.argsort(profile)
            self.keys.append(profile[order])
            self.places.append(order)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, the first by name among equals, and how clearly it wins, from 0 to 1."""
        keys, counts = grams(text)
        if not self.names or not (keys > 0).any():
            return UNKNOWN, 0.0
        own = ranked(keys, counts)
        distance = []
        for known, places in zip(self.keys, self.places):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            distance.append(np.where(known[at] == own, np.abs(places[at] - np.arange(len(own))), PROFILE).mean() / PROFILE)
        d = np.array(distance)
        chance = np.exp((d.min() - d) * 20)
        return self.names[int(d.argmin())], float(chance.max() / chance.sum())


def fit(labelled: DataFrame) -> Profiles:
    """Profiles from ``doc_id, text, lang``; rows with a null language are left out."""
    sample = bounded_sample(labelled, labelled, "lang", PER_LANGUAGE)
    return Profiles(list(sample["text"]), list(sample["label"]))


def identify_language(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text.

    Texts that are null or have no letter are ``und`` with score 0. Repeated rows are all returned; other
    columns are ignored.
    """
    shared = ship_package(documents.sparkSession).sparkContext.broadcast(profiles)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": [l for l, _ in found], "score": [s for _, s in found]})

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInPandas(run, "doc_id bigint, lang_pred string, score double")
