"""Pack documents into token sequences of a fixed length.

Documents are tokenised once and stored as pieces of at most ``capacity`` tokens. How pieces combine
is planned on the histogram of their lengths, which has at most ``capacity`` entries whatever the
size of the corpus. A configuration is a set of lengths that fit into one sequence. The linear program
that covers all pieces with the fewest configurations is solved by multiplicative weights: lengths
that are covered too little gain weight, and a knapsack dynamic program finds the configurations of
the greatest weight. The solution is rounded down, and what is left is packed best fit, longest first.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from luxlake.llm.common import ship_package, stored, tasks

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: Distinct words whose ids a Python worker remembers (about 200 bytes each).
REMEMBERED_WORDS = 1_000_000
#: Punctuation that often ends a word, and the characters after which it may be encoded apart.
MARKS, PLAIN = ",.;:!?", frozenset(string.ascii_letters + string.digits)
#: Rounds of multiplicative weights.
ROUNDS = 24


class WordTokenizer:
    """Token ids of texts as bytes, little-endian unsigned 32-bit.

    For vocabularies that never join tokens across white space: every distinct word is encoded once. Where the
    vocabulary always divides a word from the punctuation after it, these are encoded apart, as most such words
    also occur without it.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.ids: dict[str, bytes] = {}
        divide = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.marks = frozenset(m for m in MARKS if divide and all(
            [p for p, _ in divide(c + m)] == [c, m] for c in PLAIN))

    def encode(self, texts: list[str]) -> list[bytes]:
        divided = [t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        if len(self.ids) > REMEMBERED_WORDS:  # keep those met first, as they are the frequent ones
            self.ids = dict(islice(self.ids.items(), REMEMBERED_WORDS // 4))
        new = set(chain.from_iterable(divided)).difference(self.ids)
        marked = {w: w[:-1] for w in new if w[-1:] in self.marks and w[-2:-1] in PLAIN}
        new = list(new.difference(marked).union(set(marked.values()).difference(self.ids), self.marks.difference(self.ids)))
        for w, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.ids[w] = array("I", e.ids).tobytes()
        for w, stem in marked.items():
            self.ids[w] = self.ids[stem] + self.ids[w[-1]]
        return [b"".join(map(self.ids.__getitem__, ws)) for ws in divided]


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each definition and Python worker."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise ``documents``, put ``end_id`` after each and cut longer ones into pieces.

    ``tokenizer_file`` is read on the driver and sent to the executors, so they need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = ship_package(documents.sparkSession).sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at: at + 256]
                rows = []
                for doc_id, ids in zip(part["doc_id"], tokenizer.encode([t or "" for t in part["text"]])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start: start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, PIECES)


def _knapsack(weight: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each capacity, the greatest total weight of lengths that fit and the last length taken (0: none).

    ``weight[l]`` is the weight of length l; lengths without pieces have weight 0.
    """
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for c in range(1, capacity + 1):
        value = weight[1: c + 1] + best[c - 1:: -1][:c]
        l = int(value.argmax())
        best[c], last[c] = (value[l], l + 1) if value[l] > best[c - 1] else (best[c - 1], 0)
    return best, last


def _configurations(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Approximate solution of the configuration linear program: how often to use each configuration."""
    lengths = np.flatnonzero(counts)
    weight = np.where(counts > 0, np.arange(capacity + 1) / capacity, 0.0)
    covered, use = np.zeros(capacity + 1), {}
    for t in range(ROUNDS):
        best, last = _knapsack(weight, capacity)
        value = weight[lengths] + best[capacity - lengths]
        for l in lengths[value >= 0.995 * value.max()][::-1]:
            taken, left = [int(l)], capacity - int(l)
            while left > 0:
                if last[left]:
                    taken.append(int(last[left]))
                    left -= taken[-1]
                else:
                    left -= 1
            config = Counter(taken)
            amount = min((counts[k] * (t + 1) / ROUNDS - covered[k]) / n for k, n in config.items())
            if amount > 0:
                key = tuple(sorted(taken, reverse=True))
                use[key] = use.get(key, 0.0) + amount
                for k, n in config.items():
                    covered[k] += amount * n
        short = 1 - covered[lengths] * ROUNDS / (t + 1) / counts[lengths]
        weight[lengths] *= np.exp(0.05 * short)
    return use


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how many sequences each fills; together they hold every piece once.

    ``counts[l]`` is the number of pieces of length l, for l from 0 to ``capacity``.
    """
    left, plan = counts.astype(np.int64).copy(), []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    if not left.any():
        return plan
    for config, amount in sorted(_configurations(left, capacity).items(), key=lambda x: (-x[1], x[0])):
        need = Counter(config)
        times = min(int(amount + 1e-9), *(int(left[l]) // n for l, n in need.items()))
        if times > 0:
            plan.append((config, times))
            for l, n in need.items():
                left[l] -= times * n
    while left.any():
        config, room = [], capacity
        used: Counter = Counter()
        while room > 0:
            free = np.flatnonzero(left[: room + 1])
            free = next((int(l) for l in free[::-1] if left[l] > used[l]), 0)
            if not free:
                break
            n = min(room // free, int(left[free]) - used[free])
            config += [free] * n
            used[free] += n
            room -= free * n
        times = min(int(left[l]) // n for l, n in used.items())
        plan.append((tuple(config), times))
        for l, n in used.items():
            left[l] -= times * n
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For runs of pieces of one length, by their rank among these: first sequence and offset."""
    taken, rows, sequence = Counter(), [], 0
    for config, times in plan:
        offset = 0
        for l in config:
            rows.append((l, taken[l], sequence, offset))
            taken[l] += times
            offset += l
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces``; a sequence has no gaps and starts at 0.

    Needs integer columns ``length`` (1 to ``capacity``), ``doc_id`` and ``piece``. No pieces give no rows.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    slots = _slots(plan_sequences(counts, capacity))
    shared = spark.sparkContext.broadcast({c: slots[c].to_numpy(dtype=np.int64) for c in slots})

    # The rank among pieces of equal length, counted in buckets, as very many pieces may have one length.
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4 * tasks(spark))))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = (dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
            .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    order = Window.partitionBy("length", "bucket").orderBy(*[c for c in pieces.columns if c != "length"])
    ranked = (dealt.withColumn("rank", F.row_number().over(order) - 1).join(base, ["length", "bucket"])
              .withColumn("rank", F.col("rank") + F.col("base")).select(*pieces.columns, "rank"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = shared.value
        keys = (s["length"] << 44) + s["rank"]
        for batch in batches:
            rank = batch.pop("rank").to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 44) + rank, side="right") - 1
            yield batch.assign(sequence_id=s["sequence"][at] + rank - s["rank"][at], offset=s["offset"][at])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise and pack: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for each piece.

    ``start`` counts the document's tokens before the piece, ``ids_crc32`` is the checksum of its ids
    as little-endian unsigned 32-bit numbers. Null and empty texts are the end token alone. A null
    ``doc_id`` stays null; repeated rows are packed as often as they occur; other columns are ignored.
    """
    return pack(stored(token_pieces(documents, tokenizer_file, capacity, end_id), "pieces"), capacity)
