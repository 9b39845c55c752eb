"""Find secrets in texts: by patterns, and by a conditional random field that learns from them.

The patterns find assignments to names such as ``password``, access keys and long hexadecimal strings.
The random field tags tokens as the begin, inside or outside of a secret from their shape, the words
around them and the text they stand in. It is trained on the patterns' own findings, half of the time
without the words around, and so also finds secrets that no pattern describes.

Every token can be part of such a secret. Where the learned weights leave no doubt that a token is outside,
the chain falls apart, and only the tokens between have to be decoded. The result is that of decoding the
whole text.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxlake.llm.common import ship_package
from luxlake.llm.crf import ChainCRF

#: Kinds in the order in which equal starts are listed, their pattern, the group that is the secret, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
#: Any text with a match of the first pattern holds one of these, in lower case.
NAMES = ("passw", "secret", "token", "apikey", "api_key")
#: Kind of the secrets that only the random field finds.
LEARNED = "learned"
#: Texts from which the random field learns, at most.
SAMPLE = 4000
#: Tokens in a training sequence, and sequences with and without secrets of these texts, at most.
LENGTH, PER_KIND = 60, 1000
#: Tokens whose scores are remembered before starting anew.
REMEMBERED = 200_000
#: Texts that are tagged or masked at a time, at most, to keep few of them in memory.
SLICE = 256
#: Characters after which the texts collected so far are tagged, together.
TOGETHER = 100_000
#: What replaces a secret in cleaned texts.
MASK = "[secret]"

_CHARS = "A-Za-z0-9+/_=-"
_TOKEN = re.compile(rf"[{_CHARS}]+|[^\s{_CHARS}]")
_NAME = re.compile(r"pass|pwd|secret|token|key|auth|credential|bearer|login", re.IGNORECASE)
_OUTSIDE, _BEGIN, _INSIDE = range(3)


def pattern_spans(text: str, whole: bool = False) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the secrets in all pattern matches that are long enough, by start, then kind.

    With ``whole`` the spans are those of the matches, so an assignment starts at its name.
    """
    lower = text.lower()
    named = any(name in lower for name in NAMES)
    found = [(m.start(0 if whole else group), order, m.end(group), kind) for order, (kind, pattern, group, least) in enumerate(PATTERNS)
             if order or named for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@lru_cache(maxsize=100_000)
def _shape(t: str) -> tuple[float, ...]:
    """Features of a token by itself, and what it tells about those near it."""
    n = len(t)
    if t.isascii() and t.isalpha() and t.islower():  # most words
        return (1, n >= 8, n >= 16, n >= 28, min(n, 64) / 32, 0, 0, 1, 0, 0, 0, len(set(t)) / n, not t.strip("abcdef"), 0, 0, 0,
                _NAME.search(t) is not None, 0, 0, 0, 0)
    digits, upper, lower = (sum(map(f, t)) / n for f in (str.isdigit, str.isupper, str.islower))
    changes = sum(a.isdigit() != b.isdigit() or a.isupper() != b.isupper() for a, b in zip(t, t[1:])) / n
    return (1, n >= 8, n >= 16, n >= 28, min(n, 64) / 32, digits, upper, lower, 0.1 < digits < 0.9, upper > 0 and lower > 0,
            changes, len(set(t)) / n, not t.strip("0123456789abcdef"), digits == 1, "-" in t, "_" in t,
            bool(_NAME.search(t)), t in "=:\"'", t in "=:", t in "\"',;", n >= 8 and digits > 0 and any(map(str.isalpha, t)))


def _features(text: str, tokens: list[str], near: bool = True) -> np.ndarray:
    """Shape of each token, the tokens around it (unless ``near`` is false) and the text as a whole."""
    place: dict[str, int] = {}
    at = [place.setdefault(t, len(place)) for t in tokens]
    own = np.array([_shape(t) for t in place], dtype=float)[at]
    out = np.zeros((len(tokens), 23))
    out[:, :16] = own[:, :16]
    if near:
        name, opens, assigns, closes, mixed = own[:, 16:].T
        for column, flag, reach in ((16, name, 4), (17, opens, 1), (18, assigns, 3), (20, mixed, 1)):
            for k in range(1, reach + 1):
                out[k:, column] = np.maximum(out[k:, column], flag[:-k])
        out[:-1, 19] = closes[1:]
    out[:, 21:] = text.count("=") * 50 > len(text), len(text) < 300
    return out


def _ordered(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """``spans`` by start, then kind."""
    order = {kind: i for i, (kind, *_) in enumerate(PATTERNS)}
    return sorted(spans, key=lambda s: (s[0], order.get(s[2], len(order)), s[1]))


class _KnownTokens(dict):
    """Places in ``rows`` of the tokens met so far: what each adds to its own label scores, and what it tells about those near it.

    A token's score is a weighted sum of its features, so the part that depends on the token alone is worked out once.
    """

    def __init__(self, weights: np.ndarray):
        self.weights, self.rows, self.fresh = weights[:16], np.zeros((0, weights.shape[1] + 5)), []

    def __missing__(self, token: str) -> int:
        place = self[token] = len(self)
        self.fresh.append(token)
        return place

    def rows_of(self, tokens: list[str]) -> np.ndarray:
        """One row for each of ``tokens``."""
        places = np.fromiter(map(self.__getitem__, tokens), np.intp, len(tokens))
        if self.fresh:
            known, shapes = len(self) - len(self.fresh), np.array(list(map(_shape.__wrapped__, self.fresh)), dtype=float)
            if len(self) > len(self.rows):
                self.rows = np.concatenate([self.rows[:known], np.zeros((len(self), self.rows.shape[1]))])
            self.rows[known: len(self)] = np.hstack([shapes[:, :16] @ self.weights, shapes[:, 16:]])
            self.fresh = []
        return self.rows[places]


class SecretTagger:
    """The random field, trained on what the patterns find in ``texts``."""

    def __init__(self, texts: list[str]):
        parts: dict[bool, list] = {True: [], False: []}
        for i, text in enumerate(texts):
            known, spans = pattern_spans(text), [m.span() for m in _TOKEN.finditer(text)]
            tags = np.full(len(spans), _OUTSIDE)
            ends = np.array([b for _, b in spans])
            for start, end, _ in reversed(known):
                first = int(np.searchsorted(ends, start, side="right"))
                last = first
                while last < len(spans) and spans[last][0] < end:
                    last += 1
                tags[first: last] = _INSIDE
                tags[first] = _BEGIN
            order = zlib.crc32(text.encode("utf-8", "replace"))
            for k in range(0, len(spans), LENGTH):
                cut = tags[k: k + LENGTH]
                parts[bool(cut.any())].append((zlib.crc32(b"%d" % k, order), i, k, cut))
        self.field, self._known = None, None
        if not parts[True]:
            return
        sequences, labels = [], []
        for found in parts.values():
            for _, i, k, cut in sorted(found, key=lambda part: part[:3])[:PER_KIND]:
                tokens = _TOKEN.findall(texts[i])
                for near in (True, False):
                    sequences.append(_features(texts[i], tokens, near)[k: k + LENGTH].copy())  # frees the rest of the text
                    labels.append(cut)
        self.field = ChainCRF(sequences, labels, 3)
        # Secrets are rarer in the texts than in the choice of sequences.
        rarer = np.log([min(PER_KIND / max(len(found), 1), 1) for found in (parts[False], parts[True])]) @ [1, -1]
        self.field.items[0, _BEGIN] += rarer
        self.field.pairs[_OUTSIDE, _INSIDE] += rarer
        self.field.start[_INSIDE] += rarer

    def _scores(self, texts: list[str], tokens: list[str], last: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Weighted features of every token for each tag, as from ``_features``; ``last``: of the text that a token stands in."""
        if self._known is None or len(self._known) > REMEMBERED:
            self._known = _KnownTokens(self.field.items)
        rows = self._known.rows_of(tokens)
        scores, weights = rows[:, :-5], self.field.items
        for flag, column, reach in zip(rows[:, -5:].T, (16, 17, 18, 19, 20), (4, 1, 3, -1, 1)):
            at, near = np.flatnonzero(flag), np.zeros(len(tokens), dtype=bool)
            if reach < 0:
                at = at[at > 0]
                near[at[last[at - 1] == last[at]] - 1] = True
            for k in range(1, reach + 1):
                near[at[at + k <= last[at]] + k] = True
            scores[near] += weights[column]
        whole = np.array([(t.count("=") * 50 > len(t), len(t) < 300) for t in texts], dtype=float) @ weights[21:]
        return scores + np.repeat(whole, sizes, axis=0)

    def _tags(self, text: str) -> np.ndarray:
        """Most probable tag of every token."""
        return self._tags_of([text])[0]

    def _tags_of(self, texts: list[str]) -> list[np.ndarray]:
        """Most probable tag of every token of each text."""
        found = list(map(_TOKEN.findall, texts))
        sizes = np.array([len(tokens) for tokens in found], dtype=np.intp)
        ends = np.cumsum(sizes)
        tags = np.full(sizes.sum(), _OUTSIDE)
        if len(tags):
            first, last = np.repeat(ends - sizes, sizes), np.repeat(ends - 1, sizes)
            scores = self._scores(texts, list(chain.from_iterable(found)), last, sizes)
            doubt, place = self.field.doubtful(scores, _OUTSIDE), np.arange(len(tags))
            opens = np.flatnonzero(doubt & ((place == first) | ~np.roll(doubt, 1)))
            closes = np.flatnonzero(doubt & ((place == last) | ~np.roll(doubt, -1)))
            start, stop = np.maximum(opens - 1, first[opens]), np.minimum(closes + 1, last[closes]) + 1  # with the tokens outside on both sides
            for size in np.unique(stop - start):  # stretches of equal length at once
                places = start[stop - start == size][:, None] + np.arange(size)
                tags[places] = self.field.best_path(scores[places])
        return np.split(tags, ends[:-1])

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """All secrets of ``text``: those of the patterns, and those that only the field finds, by start."""
        return next(self.spans_of([text]))

    def spans_of(self, texts: Iterable[str | None]) -> Iterator[list[tuple[int, int, str]]]:
        """``spans`` of each text, in order. Texts that follow each other are tagged together, which is faster."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= TOGETHER or len(some) == SLICE:
                yield from self._spans(some)
                some, size = [], 0
        if some:
            yield from self._spans(some)

    def _spans(self, texts: list[str]) -> Iterator[list[tuple[int, int, str]]]:
        for text, tags in zip(texts, self._tags_of(texts) if self.field else [np.zeros(0)] * len(texts)):
            found = pattern_spans(text)
            if tags.any():
                taken, start = list(found), None
                for m, tag, after in zip(_TOKEN.finditer(text), tags, [*tags[1:], _OUTSIDE]):
                    if tag == _OUTSIDE:
                        continue
                    start = m.start() if tag == _BEGIN or start is None else start
                    if after != _INSIDE:
                        if not any(start < e and m.end() > s for s, e, _ in taken):
                            found.append((start, m.end(), LEARNED))
                        start = None
            yield _ordered(found)


def fit(documents: DataFrame) -> SecretTagger:
    """Learn from about ``SAMPLE`` texts of at most 50,000 characters with two digits in a row, or all if there are fewer."""
    rows = documents.select("doc_id", "text").where(F.col("text").rlike("[0-9]{2}") & (F.length("text") <= 50_000))
    share = min(1.0, SAMPLE / max(rows.count(), 1))
    picked = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000)
    return SecretTagger(list(picked.toPandas().sort_values(["doc_id", "text"])["text"]))


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(documents: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Secrets of every document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, masked``.

    ``spans`` lists all secrets as ``kind:start:end``, joined by commas, in code points with the end
    exclusive; a pattern's span is its whole match, with the name that a password is assigned to.
    ``base_sha256`` is the SHA-256 of the same list of the patterns' findings alone. ``masked`` is the text
    with every secret itself replaced, or the text as it is where there is none.

    Null and empty texts have no secrets; a null stays null in ``masked``. Repeated rows are all returned;
    other columns are ignored.
    """
    shared = ship_package(documents.sparkSession).sparkContext.broadcast(tagger)
    kinds = [kind for kind, *_ in PATTERNS]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], shared.value.spans_of(batch["text"])):
                learned = [s for s in spans if s[2] == LEARNED]
                base = pattern_spans(text, whole=True) if len(learned) < len(spans) else []
                rows.append((*(sum(s[2] == k for s in base) for k in kinds), hashlib.sha256(_joined(base).encode()).hexdigest(),
                             _joined(_ordered(base + learned)), mask(text, spans)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "masked"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64"))[["doc_id", *out.columns]]

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, masked string")


def mask(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """``text`` with every span, or run of overlapping spans, replaced by ``MASK``."""
    if not spans:
        return text
    parts, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_secrets(documents: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced, and ``n_chars``, if there, counted anew where it was."""
    shared = ship_package(documents.sparkSession).sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, len(b), SLICE)):
            old = batch.column("text").to_pylist()
            new = [mask(t, spans) for t, spans in zip(old, shared.value.spans_of(old))]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(new, batch.schema.field("text").type)
            if "n_chars" in columns:
                counts = [n if a == b else len(b) for n, a, b in zip(columns["n_chars"].to_pylist(), old, new)]
                columns["n_chars"] = pa.array(counts, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return documents.mapInArrow(run, documents.schema)
