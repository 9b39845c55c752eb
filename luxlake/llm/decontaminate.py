"""Find benchmark items that leaked into documents.

A document is cut into windows as long as the benchmark item. Each window and each item has a
64-bit SimHash of its five-word shingles. Fingerprints are divided into one block more than the
allowed number of differing bits, so two fingerprints within that radius agree on a whole block:
joining on (block, value) finds all of them. Every such pair is then verified by the exact weighted
similarity of the shingles, where a shingle weighs as often as it occurs.

Shingles that no item of the window's length holds have weight 0 in the fingerprint. They still
count in the exact similarity. This lets one scan of the documents find the places where windows
can match at all, without moving any text: windows are laid only where enough shingles are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxlake.llm.common import shingles, small, stored


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, so that punctuation and case hide nothing."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def simhash(hashes: Column) -> Column:
    """64-bit SimHash: bit b is set when more than half of ``hashes`` (with repeats) have it set."""
    def bit(b: Column) -> Column:
        balance = F.aggregate(hashes, F.lit(0).cast("bigint"),
                              lambda s, h: s + F.call_function("shiftright", h, b).bitwiseAND(F.lit(1)) * 2 - 1)
        return F.when(balance > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda acc, b: acc.bitwiseOR(bit(b)))


def _block_masks(radius: int) -> list[int]:
    """Bit masks, as signed 64-bit numbers, of ``radius + 1`` blocks that cover a fingerprint."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _blocks(fingerprint: Column, masks: list[int]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("block"), fingerprint.bitwiseAND(F.lit(m)).alias("value"))
                     for i, m in enumerate(masks)])


def _shared(a: Column, b: Column) -> Column:
    """Size of the intersection of two lists of hashes, repeats included."""
    count = lambda xs, h: F.size(F.filter(xs, lambda x: x == h))
    plain = (F.size(F.array_distinct(a)) == F.size(a)) & (F.size(F.array_distinct(b)) == F.size(b))
    return F.when(plain, F.size(F.array_intersect(a, b))).otherwise(
        F.aggregate(F.array_intersect(a, b), F.lit(0), lambda s, h: s + F.least(count(a, h), count(b, h))))


def _stretches(places: DataFrame) -> DataFrame:
    """``places`` with a row for each ``i``, the number in ``at`` of the known shingle that a window holds first.

    ``at`` is cut to the neighbourhood of ``i`` and ``i`` counts from there, so that no row grows with the document.
    """
    size, last = F.col("size"), F.size("at") - F.col("need")

    def stretch(begin: Column) -> Column:
        skipped = F.greatest(begin - 1, F.lit(0))  # the shingle before the first window stays, if there is one
        return F.struct(F.slice("at", skipped + 1, 2 * size + 1).alias("at"),
                        F.sequence(begin - skipped, F.least(begin + size - 1, last) - skipped).alias("numbers"))

    return (places.select("doc_id", "n_doc", "n_words", "size", "need",
                          F.explode_outer(F.transform(F.sequence(F.lit(0), last, size), stretch)).alias("s"))
            .select("doc_id", "n_doc", "n_words", "size", "need", "s.at", F.explode_outer("s.numbers").alias("i")))


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 20,
               width: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a copy or near copy.

    Returns ``doc_id, item_id, similarity, start_word, n_words``: the most similar window, the
    earliest among equals. ``similarity`` is the weighted Jaccard similarity that a pair must reach.
    ``radius`` is the number of fingerprint bits in which a pair may differ; 20 of 64 leaves out
    fewer than 1 in 1,000 of the pairs that are just similar enough, and no exact copies.

    Null or wordless texts and items match nothing. Rows with a null ``doc_id`` or ``item_id`` are
    kept with that null. Repeated rows give one pair. Items shorter than ``width`` words are compared
    as one shingle. A document shorter than an item is one window. Other columns are ignored.
    """
    words_ = _words(F.col("text"))
    items = stored(benchmark.select("item_id", words_.alias("w")).where(F.size("w") > 0).distinct()
                   .select("item_id", F.size("w").alias("n_words"), F.least(F.size("w"), F.lit(width)).alias("width"),
                           shingles(F.col("w"), width).alias("item_hashes"))
                   .withColumn("item_print", simhash(F.col("item_hashes"))), "items")
    known = small(items.select("n_words", F.explode("item_hashes").alias("hash")).distinct())

    found = None
    for w in sorted(r.width for r in items.select("width").distinct().collect()):  # at most ``width`` numbers
        # The outer form keeps Spark from filtering on the size of the list first, which would build it twice.
        hashes = (documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), words_.alias("w"))
                  .select("doc_id", "key", F.greatest(F.size("w") - w + 1, F.lit(1)).alias("n_doc"),
                          shingles(F.col("w"), w).alias("hashes"))
                  .select("doc_id", "key", "n_doc", F.posexplode_outer("hashes").alias("pos", "hash")))
        part = (hashes.join(known.where(F.col("n_words") == w) if w < width else known.where(F.col("n_words") >= w), "hash")
                .withColumn("width", F.lit(w)))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return documents.sparkSession.createDataFrame(
            [], "doc_id bigint, item_id bigint, similarity double, start_word int, n_words int")

    size = F.col("n_words") - F.col("width") + 1  # shingles of the item and of a full window
    least = F.when(F.col("n_doc") < size, similarity * size).otherwise(2 * similarity / (1 + similarity) * size)
    places = (found.groupBy("doc_id", "key", "n_doc", "n_words", "width")
              .agg(F.array_sort(F.collect_set(F.struct("pos", "hash"))).alias("at"))
              .withColumn("size", size).withColumn("need", F.greatest(F.ceil(least - 1e-9).cast("int"), F.lit(1)))
              .where(F.size("at") >= F.col("need")))
    # A window whose first known shingle is at[i] and that holds ``need`` known ones starts between first and last.
    at = lambda i: F.get(F.col("at"), i)["pos"]
    i = F.col("i")
    windows = (_stretches(places)
               .withColumn("first", F.greatest(F.when(i > 0, at(i - 1) + 1).otherwise(0),
                                               at(i + F.col("need") - 1) - F.col("size") + 1, F.lit(0)))
               .withColumn("last", F.greatest(F.least(at(i), F.col("n_doc") - F.col("size")), F.lit(0)))
               .where(F.col("first") <= F.col("last"))
               .select("doc_id", "n_doc", "n_words", "size", "at", F.explode_outer(F.sequence("first", "last")).alias("start")))
    inside = F.filter("at", lambda x: (x["pos"] >= F.col("start")) & (x["pos"] < F.col("start") + F.col("size")))
    windows = stored(windows.withColumn("hashes", F.transform(inside, lambda x: x["hash"]))
                     .withColumn("n_window", F.least(F.col("size"), F.col("n_doc") - F.col("start")))
                     .withColumn("print", simhash(F.col("hashes")))
                     .select("doc_id", "n_words", "start", "n_window", "hashes", "print"), "windows")

    masks = _block_masks(radius)
    differ = F.col("print").bitwiseXOR(F.col("item_print"))
    first_equal = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(k)) for k, m in enumerate(masks)])
    pairs = (windows.select("*", F.explode_outer(_blocks(F.col("print"), masks)).alias("b"))
             .select("*", "b.block", "b.value").drop("b")
             .join(items.select("item_id", "n_words", "item_hashes", "item_print",
                                F.explode_outer(_blocks(F.col("item_print"), masks)).alias("b"))
                   .select("*", "b.block", "b.value").drop("b"), ["n_words", "block", "value"])
             .where((F.bit_count(differ) <= radius) & (F.col("block") == first_equal)))
    shared = F.col("shared")
    return (pairs.withColumn("shared", _shared(F.col("hashes"), F.col("item_hashes")))
            .withColumn("similarity", shared / (F.col("n_window") + F.size("item_hashes") - shared))
            .where(F.col("similarity") >= similarity - 1e-12)
            .groupBy("doc_id", "item_id")
            .agg(F.min(F.struct((-F.col("similarity")).alias("less"), "start", "n_words")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.less")).alias("similarity"),
                    F.col("best.start").alias("start_word"), "best.n_words"))

