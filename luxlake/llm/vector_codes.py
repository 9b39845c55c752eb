"""Short codes for vectors: product quantisation by k-means over the parts of each vector.

Vectors are cut into equal parts, and the parts at each position get a codebook of their own. Blocks of
vectors are stored once with a metric tree over their parts at every position (see ``ball_tree``). Each
round of k-means hands the codebooks, whose size is fixed, to all blocks and adds up what comes back: the
sums and counts of the parts that each entry owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxlake.llm.ball_tree import BallTree
from luxlake.llm.common import ship_package, stored

#: Vectors that share their trees.
BLOCK = 4096

_TREE = ("order", "below", "first", "last", "radius", "total")
_BLOCKS = ("ids array<string>, labels array<string>, vectors array<bigint>, balls array<bigint>, "
           "order array<bigint>, below array<bigint>, first array<bigint>, last array<bigint>, radius array<double>, total array<bigint>")


def _tree_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows of up to ``BLOCK`` vectors with one tree for each part; ``balls`` counts the balls of each."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.iloc[start: start + BLOCK]
                x = np.stack(rows["v"].to_list())
                trees = [BallTree(part) for part in np.split(x, parts, axis=1)]
                joined = {f: np.concatenate([getattr(t, f).ravel() for t in trees]) for f in _TREE}
                row = {"ids": list(rows["vec_id"]), "labels": list(rows["label"]), "vectors": x.ravel(),
                       "balls": np.array([len(t.first) for t in trees])} | joined
                yield pd.DataFrame({k: [v] for k, v in row.items()})

    return stored(vectors.mapInPandas(build, _BLOCKS), "vector-trees")


def _parts(row, parts: int) -> Iterator[tuple[np.ndarray, BallTree]]:
    """The parts at each position of a stored block, and their tree."""
    x, ball, n = np.asarray(row.vectors).reshape(len(row.ids), -1), 0, len(row.ids)
    for p, part in enumerate(np.split(x, parts, axis=1)):
        run, width = slice(ball, ball + row.balls[p]), part.shape[1]
        yield part, BallTree.of(order=row.order[p * n: (p + 1) * n], total=row.total[run.start * width: run.stop * width].reshape(-1, width),
                                **{f: getattr(row, f)[run] for f in ("below", "first", "last", "radius")})
        ball = run.stop


def _improved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry moves to the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(codebooks.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for batch in batches:
            for row in batch.itertuples():
                for p, (x, tree) in enumerate(_parts(row, parts)):
                    _, s, c = tree.nearest(x, shared.value[p])
                    sums[p] += s
                    counts[p] += c
        where = np.flatnonzero(np.repeat(counts, width))
        yield pd.DataFrame({"place": where, "total": sums.ravel()[where], "n": np.repeat(counts, width)[where]})

    found = (blocks.mapInPandas(add, "place bigint, total bigint, n bigint")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())  # a row for each number of the codebooks
    out = codebooks.copy().ravel()
    out[found["place"].to_numpy(dtype=np.int64)] = found["total"].to_numpy(dtype=np.int64) // found["n"].to_numpy(dtype=np.int64)
    return out.reshape(codebooks.shape)


def encode_vectors(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for every usable vector.

    Every component x becomes ``floor(scale * x)``. A codebook starts as that part of the ``entries`` vectors
    with the smallest ids; each round assigns every part to its nearest entry (squared distance, ties to
    the lower index) and moves the entries to the means of their parts, rounded down. ``code`` holds two hex digits for
    each part, ``error`` the sum of its squared distances, ``label_error`` the sum of the errors of all vectors of that label.

    Vectors that are null, or hold null or non-finite components, are left out. Vectors of another length than the one with the smallest id, or of a
    length that ``parts`` doesn't divide, have null codes and errors and don't count in others. Repeated rows each count; a null ``vec_id`` comes
    last. An empty table gives no rows. Other columns are ignored. Components must stay below a million, or their squares overflow.
    """
    spark = ship_package(embeddings.sparkSession)
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("embedding").isNotNull() & whole).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
        F.col("label").cast("string").alias("label"))
    smallest = lambda rows, n: [r.v for r in rows.orderBy(F.asc_nulls_last("vec_id"), "v").limit(n).collect()]
    width = len((smallest(usable, 1) or [[]])[0])
    fits = F.lit(width > 0 and width % parts == 0) & (F.size("v") == width)
    start = smallest(usable.where(fits), entries)
    codebooks = np.array(start, dtype=np.int64).reshape(len(start), parts, -1 if start else 0).transpose(1, 0, 2)
    blocks = _tree_blocks(usable.where(fits).withColumn("vec_id", F.col("vec_id").cast("string")), parts)
    for _ in range(rounds if start else 0):
        codebooks = _improved(blocks, codebooks)
    shared = spark.sparkContext.broadcast(codebooks)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes, error = np.zeros((len(row.ids), parts), dtype=np.uint8), np.zeros(len(row.ids), dtype=np.int64)
                for p, (x, tree) in enumerate(_parts(row, parts)):
                    codes[:, p], _, _ = tree.nearest(x, shared.value[p])
                    error += ((x - shared.value[p][codes[:, p]]) ** 2).sum(axis=1)
                yield pd.DataFrame({"vec_id": row.ids, "code": [c.tobytes().hex() for c in codes],
                                    "error": error, "label": row.labels})

    coded = stored(blocks.mapInPandas(code, "vec_id string, code string, error bigint, label string"), "vector-codes")
    coded = coded.unionByName(usable.where(~fits).select(F.col("vec_id").cast("string").alias("vec_id"), F.lit(None).cast("string").alias("code"), F.lit(None).cast("bigint").alias("error"), "label"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
