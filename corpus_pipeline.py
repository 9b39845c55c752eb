"""Prepare a text corpus for training: filter, deduplicate, decontaminate, clean and pack it.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the last return the columns
of ``documents``; the result is stored, and the next stage reads it as ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luxlake.llm import decontaminate, ngram_join, packing, secret_scan, toxicity
from luxlake.llm.common import read, stored, without
from luxlake.llm.jobs import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents, told by a model of the labelled ones."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without(docs, ngram_join.similar_groups(docs).where("doc_id != component_id"), "duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without(docs, decontaminate.find_leaks(docs, read(spark, data_dir, "benchmark")), "leaks")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secret_scan.mask_secrets(docs, secret_scan.fit(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``data_dir`` and return the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
