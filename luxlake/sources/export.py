"""The paged dashboard export: ``{rows: [{id, key, doc: {...}}]}`` per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxlake.functions import integral_number, numeric_text
from luxlake.operators.ordering import with_global_position
from luxlake.sources.schemas import BULK_EXPORT, EXPORT_DOC

DOC_FIELDS = tuple(f.name for f in EXPORT_DOC.fields)


def unnest_export(export: DataFrame) -> DataFrame:
    """One flat row per export entry, deleted entries included.

    Columns: id (entry id), position (page offset plus the entry's index in
    its page) and the nine document fields as text, all NULL for a deleted
    entry.  Exploding is a narrow step: pages never move between tasks.
    """
    entries = export.select("page_offset", F.posexplode("rows").alias("_pos", "_e"))
    return entries.select(
        F.col("_e.id").alias("id"),
        (F.col("page_offset") + F.col("_pos")).alias("position"),
        *[F.col(f"_e.doc.{f}").alias(f) for f in DOC_FIELDS])


def export_documents(export: DataFrame) -> DataFrame:
    """The exported documents (deleted entries dropped), fields as text."""
    entries = export.select(F.explode("rows").alias("_e")).where(F.col("_e.doc").isNotNull())
    return entries.select(*[F.col(f"_e.doc.{f}").alias(f) for f in DOC_FIELDS])


def read_json_export(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Pages of the export stored as JSON: total_rows, page_offset and rows as in the stored table.

    Every document field is read as text, so it doesn't matter which ones are written as numbers. With ``multi_line`` each file
    holds one page, laid out in any way; otherwise each line does. A file that isn't JSON fails the job.
    """
    rows = BULK_EXPORT["rows"].dataType.simpleString()
    if multi_line:
        # A number read as text is looked up in its source again. In a file that is a read for each number, so the page is in memory.
        files = spark.read.text(path, wholetext=True)
        parsed = F.from_json("value", f"array<struct<total_rows: bigint, offset: bigint, rows: {rows}>>", {"mode": "FAILFAST"})
        pages = files.select(F.explode(parsed).alias("_page"), *files.columns[1:]).select("_page.*", *files.columns[1:])
    else:
        pages = spark.read.schema(f"total_rows bigint, offset bigint, rows {rows}").json(path, mode="FAILFAST")
    return pages.withColumnRenamed("offset", "page_offset")


def typed_documents(export: DataFrame) -> DataFrame:
    """The exported documents with lat, lng, xcoor, ycoor and URI as numbers, NULL where they are none."""
    numbers = {c: numeric_text(c) for c in ("lat", "lng", "xcoor", "ycoor")} | {"URI": integral_number("URI")}
    return export_documents(export).select(*[numbers.get(c, F.col(c)).alias(c) for c in DOC_FIELDS])


def paged_entries(docs: DataFrame, page_rows: int = 1000) -> DataFrame:
    """Stored documents as entries of an export in order of _id: _id, position, page_offset, total_rows, entry (JSON)."""
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c))
    kinds = dict(docs.dtypes)
    doc = F.struct(*[(finite(c) if kinds[c] == "double" else F.col(c)).alias(c) for c in DOC_FIELDS])
    placed = with_global_position(docs.select("_id", F.to_json(F.struct(F.col("_id").alias("id"), F.col("_id").alias("key"), doc.alias("doc"))).alias("entry")),
                                  ["_id"], "_place")
    position = F.col("_place") - 1
    total = placed.agg(F.count("*")).scalar()
    return placed.select("_id", position.alias("position"), (position - position % page_rows).alias("page_offset"), total.alias("total_rows"), "entry")


def write_json_export(entries: DataFrame, path: str) -> None:
    """Write ``paged_entries`` as JSON, one page on each line, in place of any export at ``path``."""
    pages = entries.groupBy("page_offset", "total_rows").agg(F.array_sort(F.collect_list(F.struct("position", "entry"))).alias("_rows"))  # a page each
    text = F.concat(F.lit('{"total_rows":'), "total_rows", F.lit(',"offset":'), "page_offset", F.lit(',"rows":['), F.array_join("_rows.entry", ","), F.lit("]}"))
    pages.select(text.alias("value")).write.mode("overwrite").text(path)
