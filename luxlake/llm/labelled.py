"""Samples of labelled documents on which the classifiers are fitted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Number from 0 to ``folds - 1`` that depends only on ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def bounded_sample(documents: DataFrame, labels: DataFrame, label: str, per_label: int, max_chars: int = 100_000) -> pd.DataFrame:
    """``doc_id, text, label`` for about ``per_label`` documents of each value of ``label``, or all where there are fewer.

    The column ``label`` of ``labels`` tells it by ``doc_id``; ``labels`` may be ``documents`` itself. The choice is made on ids
    alone, so only the chosen texts ever move between tasks. It depends on nothing but ``doc_id`` and so does not change with the
    partitioning. Texts over ``max_chars`` characters are left to the others, which bounds what the driver receives.
    """
    texts = documents.where(F.length("text") <= max_chars).select("doc_id", "text")
    rows = labels.select("doc_id", F.col(label).alias("label")).where("label IS NOT NULL")
    if labels is not documents:
        rows = rows.join(texts.select("doc_id"), "doc_id", "left_semi")
    share = F.broadcast(rows.groupBy("label").agg((F.lit(float(per_label)) / F.count("*")).alias("share")))  # a row for each class
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    chosen = F.broadcast(rows.join(share, "label").where(picked).select("doc_id", "label").distinct())  # about per_label ids for each class
    return texts.join(chosen, "doc_id").toPandas().sort_values(["doc_id", "text"], ignore_index=True)
