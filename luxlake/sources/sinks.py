"""Table writers.

Tables are Parquet folders.  ``write_table`` replaces a table written
earlier in the same session; ``append_new`` adds only rows whose key is not
yet stored, so a replayed write adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str, schema=None) -> bool:
    """True when a table has been written at ``path``.

    With a ``schema`` nothing is inferred, so the check only lists the folder.
    """
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        reader.parquet(path)
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema, partition_by=()) -> DataFrame:
    """Open the table at ``path``, creating it empty with ``schema`` when absent."""
    if not table_exists(spark, path, schema):
        write_table(spark.createDataFrame([], schema), path, partition_by, mode="overwrite")
    return spark.read.schema(schema).parquet(path)


def _version(spark: SparkSession, path: str) -> int:
    """Number of the newest complete version of a versioned table, -1 before the first."""
    log = f"{path}/complete"
    return spark.read.schema("version bigint").parquet(log).agg(F.max("version")).first()[0] if table_exists(spark, log, "version bigint") else -1


def write_version(df: DataFrame, path: str) -> None:
    """Make ``df`` the newest version of a versioned table; readers see the one before until it is complete.

    ``df`` may read the versions before it.
    """
    spark = df.sparkSession
    number = _version(spark, path) + 1
    df.write.mode("overwrite").parquet(f"{path}/version-{number}")
    spark.range(number, number + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{path}/complete")


def read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest complete version of a versioned table; no rows before the first."""
    number = _version(spark, path)
    return spark.createDataFrame([], schema) if number < 0 else spark.read.schema(schema).parquet(f"{path}/version-{number}")


def append_new(df: DataFrame, path: str, key, partition_by=()) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``."""
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(*keys)
        df = df.join(stored, keys, "left_anti")
    write_table(df, path, partition_by, mode="append")
