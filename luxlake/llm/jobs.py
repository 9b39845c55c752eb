"""Corpus jobs over stored tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxlake.llm import (decontaminate, fill_middle, katz, language, ngram_join, packing, page_text, quality, secret_scan, toxicity,
                         vafile, vector_codes)
from luxlake.llm.common import read
from luxlake.llm.labelled import fold


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy or near copy of a benchmark item: one row per document and item."""
    return decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens in sequences of 4096: where each piece of a document lies."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a backoff model learned from nine tenths of them."""
    return katz.score_documents(read(spark, data_dir, "documents"), fold(10) == 0)


def ngram_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates: shingle sets at least 80 % alike, linked in chains."""
    return ngram_join.similar_groups(read(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with their places."""
    documents = read(spark, data_dir, "documents")
    return secret_scan.scan(documents, secret_scan.fit(documents)).drop("masked")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, notices and comments."""
    return page_text.extract_text(read(spark, data_dir, "pages"), page_text.PageModel())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 other vectors of the greatest inner product for every twentieth vector, exactly."""
    return vafile.top_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from learning."""
    documents, held_out = read(spark, data_dir, "documents"), fold(3) == 1
    model = toxicity.fit(documents.where(~held_out), read(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    documents, held_out = read(spark, data_dir, "documents"), fold(3) == 1
    return (language.identify_language(documents, language.fit(documents.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of them is held out from learning."""
    documents, held_out = read(spark, data_dir, "documents"), fold(5) == 0
    model = quality.fit(documents.where(~held_out), read(spark, data_dir, "labels"))
    return quality.score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at two of its lines and rearranged for fill-in-the-middle training, as digests.

    ``restored_sha256`` is that of the text rebuilt from the rearranged one.
    """
    moved = fill_middle.fill_in_middle(read(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def vector_part_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every vector, and what it loses."""
    return vector_codes.encode_vectors(read(spark, data_dir, "embeddings"))
