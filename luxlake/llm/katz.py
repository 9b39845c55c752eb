"""Score texts with a Katz backoff language model learned from the corpus.

The model has the counts of all words, pairs and triples of neighbouring words in the training documents.
Counts of pairs and triples are discounted by Good-Turing. What that frees in a context goes to the words
never seen there, in proportion to their probability after the shorter context, by a backoff weight that
makes every context sum to exactly 1. So a triple backs off to its last pair, and a pair to its last word.

Words and pairs are known by 64-bit hashes, and a triple by those of its two pairs; none is left out or
merged with others. The counts are in tables that grow with the corpus and are looked up by joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxlake.llm.common import ship_package, small, stored, words

#: Added to every word's count, and to a context's total so that some probability is always left to unseen words.
SMOOTH, RESERVE = 0.1, 0.5
#: Counts up to this are discounted.
DISCOUNTED = 5
#: Stands for a word's hash at the end of a text, and twice before its first word.
END = 0
#: Documents whose words are in memory at once.
SLICE = 2048


def _tokens(hashed: DataFrame) -> DataFrame:
    """``doc_id, first, before, word`` for each word of ``doc_id, h`` and each end, with the two words before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, len(b), SLICE)):
            column = batch.column("h")
            sizes = np.diff(column.offsets.to_numpy()) + 1
            starts = np.cumsum(sizes) - sizes
            inner = np.ones(sizes.sum(), dtype=bool)
            inner[starts + sizes - 1] = False
            word = np.full(len(inner), END, dtype=np.int64)
            word[inner] = column.flatten().to_numpy(zero_copy_only=False)
            before = np.concatenate([[END], word[:-1]])  # the end of one text stands before the next
            first = np.concatenate([[END], before[:-1]])
            first[starts] = END
            yield pa.RecordBatch.from_pydict({"doc_id": np.repeat(batch.column("doc_id").to_numpy(), sizes),
                                              "first": first, "before": before, "word": word})

    return hashed.mapInArrow(run, "doc_id bigint, first bigint, before bigint, word bigint")


def discounts(frequencies: np.ndarray) -> np.ndarray:
    """Good-Turing discount factors of the counts 0 to ``DISCOUNTED``; ``frequencies[r]``: n-grams seen r times.

    Where few n-grams make an estimate useless (not between 0 and 1), half a count is taken off instead.
    """
    out = np.ones(DISCOUNTED + 1)
    n = frequencies.astype(float)
    top = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 0.0
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0.0
        out[r] = d if 0 < d < 1 else (r - 0.5) / r
    return out


def _discounted(counts: DataFrame) -> DataFrame:
    """``counts`` with ``kept``, what discounting leaves of the count ``n``."""
    few = {r.n: r["count"] for r in counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}
    factors = discounts(np.array([few.get(r, 0) for r in range(DISCOUNTED + 2)]))
    kept = F.col("n").cast("double")
    for r in range(1, DISCOUNTED + 1):
        kept = F.when(F.col("n") == r, F.lit(float(r * factors[r]))).otherwise(kept)
    return counts.withColumn("kept", kept)


def _contexts(seen: DataFrame, context: str, log_shorter: str) -> DataFrame:
    """``log_total, log_backoff`` of every context; ``log_shorter``: probability of a word after the shorter context."""
    sums = seen.groupBy(context).agg(F.sum("n").alias("total"), F.sum(F.col("n") - F.col("kept")).alias("freed"),
                                     F.sum(F.pow(F.lit(10.0), log_shorter)).alias("covered"))
    total = F.col("total") + RESERVE
    left = (F.col("freed") + RESERVE) / total
    return sums.select(context, F.log10(total).alias("log_total"),
                       F.log10(left / F.greatest(1 - F.col("covered"), F.lit(1e-12))).alias("log_backoff"))


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that are not held out, and score all.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the words of
    the lower-cased text, divided at ASCII white space, and one end. ``n_known`` of them occur in the training
    documents, which have ``train_tokens``. ``score`` is the model's log10 probability of the text,
    ``base_score`` that of its tokens one by one, with 0.1 added to every count.

    ``held_out`` may use ``doc_id`` alone. Null, empty and wordless texts are an end alone. Rows that share a
    ``doc_id`` are one document: their numbers are summed. Rows with a null ``doc_id`` are left out. Other
    columns are ignored.
    """
    ship_package(documents.sparkSession)
    hashed = (documents.where(F.col("doc_id").isNotNull()).select("doc_id", words(F.col("text")).alias("w"))
              .select("doc_id", F.transform("w", lambda x: F.xxhash64(x)).alias("h")))
    training = _tokens(hashed.where(~held_out))
    context, pair = F.xxhash64("first", "before").alias("context"), F.xxhash64("before", "word").alias("pair")

    pairs = stored(training.groupBy("before", "word").agg(F.count("*").alias("n")), "pairs")
    counts = stored(pairs.groupBy("word").agg(F.sum("n").alias("n")), "words")
    size = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
                      F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0)).alias("texts")).first()
    scale = size["tokens"] + SMOOTH * (size["words"] + 1)  # one for all words never seen
    single = small(counts.select("word", F.log10((F.col("n") + SMOOTH) / scale).alias("log_word")))
    pairs = _discounted(pairs).join(single, "word")
    after_word = small(stored(_contexts(pairs, "before", "log_word"), "word-contexts"))
    # What follows the pair is divided by its count. At the end of a text that is its first word, after two ends.
    follows = F.log10(F.when(F.col("word") == END, F.lit(size["texts"])).otherwise(F.col("n")) + RESERVE)
    pairs = stored(pairs.join(after_word, "before").select(
        pair, (F.log10("kept") - F.col("log_total")).alias("log_pair"), "log_word", follows.alias("log_follows")), "pair-scores")

    triples = _discounted(stored(training.select(context, pair).groupBy("context", "pair").agg(F.count("*").alias("n")), "triples"))
    known = triples.join(pairs, "pair")
    after_pair = _contexts(known, "context", "log_pair")

    # All triples of the training documents are known. The total of each context is taken off with the pair before.
    learned = (training.select("doc_id", context, pair)
               .join(known.select("context", "pair", "log_word", (F.log10("kept") - F.col("log_follows")).alias("log_triple")), ["context", "pair"])
               .select("doc_id", F.lit(1).alias("known"), "log_word", "log_triple"))

    word = F.coalesce("log_word", F.lit(float(np.log10(SMOOTH / scale))))
    shorter = F.coalesce("log_pair", F.coalesce("word_backoff", F.lit(0.0)) + word)
    longer = F.coalesce(F.log10("kept") - F.col("log_total"), F.coalesce("log_backoff", F.lit(0.0)) + shorter)
    fresh = (_tokens(hashed.where(held_out)).select("doc_id", "before", "word", context, pair)
             .join(single, "word", "left")
             .join(after_word.select("before", F.col("log_backoff").alias("word_backoff")), "before", "left")
             .join(pairs.select("pair", "log_pair"), "pair", "left")
             .join(triples.select("context", "pair", "kept"), ["context", "pair"], "left")
             .join(after_pair, "context", "left")
             .select("doc_id", F.col("log_word").isNotNull().cast("int").alias("known"), word.alias("log_word"), longer.alias("log_triple")))

    total = learned.union(fresh).groupBy("doc_id").agg(
        F.count("*").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("log_word").alias("base_score"), F.sum("log_triple").alias("score"))
    return total.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                        F.lit(size["tokens"]).cast("bigint").alias("train_tokens"), "base_score", "score")
