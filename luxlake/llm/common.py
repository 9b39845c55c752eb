"""Helpers shared by the corpus operators: table access, intermediate tables and words."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxlake.session import shared_root
from luxlake.sources.tables import table_file

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHIPPED = "spark.luxlake.llm.shipped"

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, as stored."""
    return spark.read.parquet(table_file(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: work before this point is not repeated when an executor is lost.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/luxlake/llm/{uuid.uuid4().hex}-{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark the stored table ``df`` for broadcast if it has at most ``rows`` rows; else leave it to a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def without(documents: DataFrame, named: DataFrame, name: str) -> DataFrame:
    """``documents`` without those whose ``doc_id`` is in ``named``; rows with a null ``doc_id`` stay."""
    return documents.join(small(stored(named.select("doc_id").distinct(), name)), "doc_id", "left_anti").select(documents.columns)


def ship_package(spark: SparkSession) -> SparkSession:
    """Send this package to the executors, once per session, for the Python stages."""
    if spark.conf.get(_SHIPPED, None) != "true":
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="luxlake-"), "luxlake_package"), "zip",
                                      root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
        spark.sparkContext.addPyFile(archive)
        spark.conf.set(_SHIPPED, "true")
    return spark


def tasks(spark: SparkSession) -> int:
    """Partitions for a shuffle whose rows are heavy to process in Python."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def words(text: Column) -> Column:
    """Lower-cased words of ``text``, divided at ASCII white space; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WHITE_SPACE), "")


def shingles(words_: Column, width: int = 5) -> Column:
    """64-bit hashes of all runs of ``width`` words, repeats included.

    Fewer words than ``width`` give one hash of the whole sequence; no words give none.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(words_) - width),
                       lambda i: F.xxhash64(*[F.get(words_, i + j) for j in range(width)]))
    return (F.when(F.size(words_) >= width, runs)
            .when(F.size(words_) > 0, F.array(F.xxhash64(words_)))
            .otherwise(F.array().cast("array<bigint>")))
