"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luxlake.sources.schemas import SCHEMAS


def table_file(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_file(data_dir, name))


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Scan a whole document collection stored as Parquet or JSON lines.

    With ``schema=None`` the declared document schema is used; pass
    ``schema="infer"`` to let Spark infer it (slow: an extra pass).
    """
    from luxlake.sources.schemas import DOCUMENTS
    reader = spark.read.format(fmt)
    if schema != "infer":
        reader = reader.schema(schema or DOCUMENTS)
    return reader.load(path)
