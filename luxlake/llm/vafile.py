"""Exact search for the vectors with the greatest inner product, by vector-approximation files.

Vectors are stored in blocks, each with an approximation: the cell of every component on a coarse
grid. For a query, the cells give an upper bound of every inner product. Exact vectors are then read
in the order of their bounds until no bound is above the k-th best product found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luxlake.llm.common import ship_package, stored, tasks

#: Vectors in a block of candidates and in a block of queries.
BLOCK, QUERY_BLOCK = 8192, 1024
#: Width of a grid cell, in units of the whole-number components.
CELL = 2
#: Exact vectors read at a time.
STEP = 256


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """``(query id, vector id, product)`` of the ``k`` best vectors of a block for each query.

    Whole-number components. Equal products go to the smaller id. A vector with the query's id is left out.
    """
    cells = np.floor_divide(vectors, CELL)
    middle = cells * float(CELL) + (CELL - 1) / 2
    bounds = queries.astype(np.float64) @ middle.T + np.abs(queries).sum(axis=1, dtype=np.float64)[:, None] * ((CELL - 1) / 2)
    out = []
    for q, own, bound in zip(queries, query_ids, bounds):
        bound[ids == own] = -np.inf
        read, product = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        size = STEP
        while True:
            order = np.argpartition(-bound, size)[:size] if size < len(ids) else np.arange(len(ids))
            rest = bound[order].min() if size < len(ids) else -np.inf  # no vector outside has a greater bound
            order = order[bound[order] > -np.inf]
            products = vectors[order] @ q
            best = np.lexsort((ids[order], -products))[:k]
            read, product = order[best], products[best]
            if size >= len(ids) or len(best) == k and product[-1] > rest:
                break
            size *= 4
        out += [(int(own), int(i), int(p)) for i, p in zip(ids[read], product)]
    return out


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack ``vec_id, v`` into blocks of about ``size`` vectors of equal length."""
    sized = vectors.withColumn("d", F.size("v"))
    counts = sized.groupBy("d").agg(F.ceil(F.count("*") / size).alias("blocks"))
    return (sized.join(counts, "d").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
            .groupBy("d", "block").agg(F.collect_list(F.struct("vec_id", "v")).alias("rows"))
            .select("d", "block", F.col("rows.vec_id").alias("ids"), F.flatten("rows.v").alias("v")))


def top_products(embeddings: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query the ``k`` other vectors of the greatest score.

    The score is the inner product of the vectors after each component x has become ``floor(scale * x)``.
    Ranks start at 1; equal scores go to the smaller ``vec_id``; fewer than ``k`` others give fewer rows.
    ``is_query`` says which rows of ``embeddings`` are queries.

    Vectors that are null, empty or hold a null or non-finite component take no part, nor do rows with a
    null ``vec_id``. Repeated rows count once. Only vectors of equal length are compared. Other columns
    are ignored.
    """
    spark = ship_package(embeddings.sparkSession)
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = stored(embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & whole)
                     .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
                             is_query.alias("is_query")).distinct(), "vectors")
    queries = _blocks(vectors.where("is_query").drop("is_query"), QUERY_BLOCK).select("d", F.col("ids").alias("query_ids"), F.col("v").alias("q"))
    pairs = (_blocks(vectors.drop("is_query"), BLOCK).join(queries, "d")
             .repartition(tasks(spark), F.xxhash64("block", "query_ids")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = search_block(np.asarray(row.q).reshape(-1, row.d), np.asarray(row.query_ids),
                                     np.asarray(row.v).reshape(-1, row.d), np.asarray(row.ids), k)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select("d", "ids", "v", "query_ids", "q").mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
