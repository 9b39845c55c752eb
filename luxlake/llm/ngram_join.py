"""Group documents whose sets of five-word shingles are similar, by a prefix-tree join.

1. Every document becomes a set of shingle hashes. Documents with equal sets are one class.
2. A class can only have a similar partner if nearly all of its shingles occur elsewhere too. This is
   counted on a fixed share of the hash range for all classes, and rules most of them out.
3. The rest are ordered globally, rare shingles first. Similar sets share a shingle among the first
   few, so classes that share one of these fall into one candidate group.
4. In each group the sets, most common shingles first, form a prefix tree (a trie), kept as a sorted
   list with the length of the path that neighbours share. A set walks down the tree: the overlap of a
   shared path is counted once, and a subtree is left as soon as no set below can be similar enough.
   Sets already known to be connected are not compared again. Large groups are divided into chunks,
   and each pair of chunks is joined by a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxlake.llm.common import shingles, ship_package, small, stored, tasks, words
from luxlake.llm.components import connected_components

#: Share of the hash range on which step 2 counts.
REGION = 0.3
#: Sets in a chunk of a candidate group and shingles in all of them, on average; two chunks are in memory at once.
CHUNK, CHUNK_SHINGLES = 1000, 2_000_000


def linked(sets: list[np.ndarray], chunk: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect ``sets`` as their similar pairs do, without closing circles.

    Two sets are similar when ``100 * intersection >= similarity * union``. If ``chunk`` has two
    values, only pairs of different values count.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    _, inverse, counts = np.unique(flat, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), dtype=np.int32)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts), dtype=np.int32)
    paths = [np.sort(p) for p in np.split(rank[inverse], np.cumsum(sizes)[:-1])]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i4").tobytes())

    depth = [0]  # length of the path shared with the set before
    for i, j in zip(order, order[1:]):
        n = min(len(paths[i]), len(paths[j]))
        differ = np.flatnonzero(paths[i][:n] != paths[j][:n])
        depth.append(int(differ[0]) if len(differ) else n)

    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    cross = len(set(chunk.tolist())) > 1
    member = np.zeros(len(counts), dtype=bool)
    pairs = []
    for at, x in enumerate(order):
        n = len(paths[x])
        member[paths[x]] = True
        own = find(x)
        extra, missing = n * (100 / similarity - 1), n * (1 - similarity / 100)  # most that a similar set can have
        overlap, path, shared, dead = np.zeros(1, dtype=np.int64), None, 0, None
        for k in range(at + 1, len(order)):
            y = order[k]
            shared = min(shared, depth[k])
            if dead is not None and shared >= dead:
                continue  # below a subtree that was left
            if find(y) == own or cross and chunk[x] == chunk[y] or 100 * min(n, sizes[y]) < similarity * max(n, sizes[y]):
                continue
            path = paths[y]
            rest = path[shared:]
            overlap = np.concatenate([overlap[: shared + 1], overlap[shared] + np.cumsum(member[rest])])
            passed = np.searchsorted(paths[x], rest, side="right")
            here = overlap[shared + 1:]
            bad = (np.arange(shared + 1, len(path) + 1) - here > extra + 1e-9) | (passed - here > missing + 1e-9)
            dead = shared + int(np.argmax(bad)) + 1 if bad.any() else None
            shared = len(path)
            if dead is None and 100 * overlap[-1] >= similarity * (n + len(path) - overlap[-1]):
                pairs.append((x, y))
                root[find(y)] = own
                own = find(own)
        member[paths[x]] = False
    return pairs


def _join_group(rows: pd.DataFrame, similarity: int) -> pd.DataFrame:
    ids = rows["id"].to_numpy()
    pairs = linked([np.asarray(s) for s in rows["hashes"]], rows["chunk"].to_numpy(), similarity)
    return pd.DataFrame({"a": [ids[i] for i, _ in pairs], "b": [ids[j] for _, j in pairs]}, dtype="int64")


def _with_sets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``h``, the sorted set of shingle hashes, in place of ``text``.

    Each step is a projection of its own, so that no row is divided into words more than once.
    """
    return (documents.withColumn("w", words(F.col("text"))).drop("text")
            .withColumn("h", shingles(F.col("w"))).drop("w")
            .withColumn("h", F.sort_array(F.array_distinct("h"))))


def similar_groups(documents: DataFrame, similarity: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``n_shingles`` is the size of the document's set. Two documents are linked when
    ``100 * intersection >= similarity * union``; ``component_id`` is the smallest ``doc_id`` that
    links reach, the document's own included.

    Null, empty and wordless texts have an empty set and are linked with nothing. Texts of fewer than
    five words have one shingle, the whole sequence. A null ``doc_id`` stays null and links nothing.
    Repeated rows are all returned. Other columns are ignored.
    """
    spark = ship_package(documents.sparkSession)
    low = -(1 << 63) + int(REGION * (1 << 64))
    sets = (_with_sets(documents.select("doc_id", "text"))
            .select("doc_id", F.size("h").cast("bigint").alias("n_shingles"), F.xxhash64("h").alias("k1"),
                    F.xxhash64(F.lit(1), "h").alias("k2"), F.filter("h", lambda x: x < low).alias("low")))
    every = stored(sets, "sets")
    classes = (every.where("n_shingles > 0 and doc_id is not null").groupBy("k1", "k2")
               .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n")))

    # Shingles of one class only: its number of them bounds how similar another class can be.
    alone = (every.select("k1", F.explode("low").alias("h")).groupBy("h").agg(F.min("k1").alias("k1"), F.max("k1").alias("other"))
             .where("k1 = other").groupBy("k1").agg(F.count("*").alias("alone")))
    rest = stored(classes.join(alone, "k1", "left")
                  .where(100 * F.coalesce("alone", F.lit(0)) <= (100 - similarity) * F.col("n"))
                  .select(F.col("id").alias("doc_id"), "k1"), "candidates")
    # The key is compared too, in case that a doc_id occurs with several texts.
    full = stored(_with_sets(documents.select("doc_id", "text").join(small(rest), "doc_id"))
                  .select(F.col("doc_id").alias("id"), (F.xxhash64("h") == F.col("k1")).alias("own"), F.col("h").alias("hashes")), "full")
    full = full.where("own").drop("own")

    token = full.select("id", F.size("hashes").alias("n"), F.explode("hashes").alias("h"))
    common = token.groupBy("h").agg(F.count("*").alias("df")).where("df > 1")
    n = F.col("n")
    first = F.floor((100 - similarity) * n / 100 + 1e-9).cast("int") + 1 - (n - F.size("common"))  # without those that are alone
    prefix = stored(token.join(common, "h").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "h"))).alias("common"))
                    .withColumn("first", first).where("first > 0")
                    .select("id", "n", F.explode(F.slice("common", F.lit(1), F.col("first"))).alias("c")).select("id", "n", "c.h"), "prefix")
    near = connected_components(prefix.join(prefix.groupBy("h").agg(F.min("id").alias("b")), "h").select(F.col("id").alias("a"), "b"))

    chunks = F.ceil(F.greatest(F.count("*") / CHUNK, F.sum("n") / CHUNK_SHINGLES)).cast("int").alias("chunks")
    sized = near.join(near.join(prefix.select("id", "n").distinct(), "id").groupBy("component").agg(chunks), "component")
    blocks = (sized.join(full, "id").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("component", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"), "chunk", "id", "hashes")
              .repartition(tasks(spark), "component", "i", "j"))
    links = blocks.groupBy("component", "i", "j").applyInPandas(lambda rows: _join_group(rows, similarity), "a bigint, b bigint")
    groups = connected_components(links).select("id", F.col("component").alias("root"))

    named = classes.select("k1", "k2", "id").join(groups, "id", "left").select("k1", "k2", F.coalesce("root", "id").alias("root"))
    return (every.drop("low").join(named, ["k1", "k2"], "left")
            .select("doc_id", "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("root")).otherwise(F.col("doc_id")).alias("component_id")))

