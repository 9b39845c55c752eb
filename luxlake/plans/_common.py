"""Shared helpers of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luxlake.session import use_utc
from luxlake.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema in a UTC session."""
    use_utc(spark)
    return read_table(spark, data_dir, name)
