"""Streaming sources: tables stream from their files with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luxlake.sources.tables import table_file


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, files_per_batch: int = 64) -> DataFrame:
    """Stream table ``name`` of ``data_dir``, stored as one file or as a folder of part files.

    A folder is read ``files_per_batch`` files at a time, so that a batch and
    the state it adds stay bounded however large the table is.
    """
    path = table_file(data_dir, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return stream_files(spark, data_dir, schema, name=name)
    return stream_files(spark, path, schema, max_files_per_trigger=files_per_batch)


def stream_files(spark: SparkSession, folder: str, schema, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (only ``name``.parquet when given)."""
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
