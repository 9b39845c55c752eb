"""Jobs over the stored document table: typing, validation and profiling.

Documents hold a position, the light count as text, the sensor id and the
device wall-clock time as text.  These jobs type them leniently, report
what the cleaning rules reject and why, and profile the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxlake.functions import encode_reading
from luxlake.operators import cleaning, regression, slots
from luxlake.plans._common import load
from luxlake.session import table_path
from luxlake.sources.sinks import write_table

# Reference SQL (DuckDB) for the typed model rows; shared by several checks.
MODEL_INPUTS_SQL = r"""
WITH d AS (
  SELECT _id, lat, lng, URI,
         CASE WHEN regexp_matches(trim(flux, ' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(flux, ' \t\n\r') AS DOUBLE) END AS f,
         CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
  FROM doc_store)
SELECT _id, f AS flux, lat, lng, t AS ts,
       CAST(hour(t) * 3600 + minute(t) * 60 + second(t) AS INTEGER) AS sod
FROM d
WHERE f IS NOT NULL AND isfinite(f) AND t IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
"""

DAILY_FLUX_PROFILE_SQL = f"SELECT _id, sod, flux FROM ({MODEL_INPUTS_SQL})"

TIME_OF_DAY_READINGS_SQL = (
    f"SELECT _id, sod, flux FROM ({MODEL_INPUTS_SQL}) WHERE sod > 21600 AND sod < 64800")

DESCRIBE_FLUX_SQL = f"""
SELECT count(flux) AS count, avg(flux) AS mean, stddev_samp(flux) AS stddev,
       min(flux) AS min, max(flux) AS max
FROM ({MODEL_INPUTS_SQL})
"""

SLOT_FLUX_STATS_SQL = f"""
SELECT CAST(floor(sod / 900) AS INTEGER) AS slot, count(*) AS n, avg(flux) AS mean,
       stddev_samp(flux) AS sd, min(flux) AS min, max(flux) AS max
FROM ({MODEL_INPUTS_SQL}) WHERE sod % 900 <> 0 GROUP BY 1
"""

SENSOR_SLOT_PROFILE_SQL = f"""
SELECT m.URI AS sensor_id, CAST(floor(sod / 900) AS INTEGER) AS slot, count(*) AS n,
       avg(flux) AS mean
FROM ({MODEL_INPUTS_SQL.replace("SELECT _id, f AS flux", "SELECT _id, URI, f AS flux")}) m
WHERE sod % 900 <> 0 AND m.URI IS NOT NULL GROUP BY 1, 2
"""

LAST_DOCUMENTS_BY_ID_SQL = """
SELECT _id, _rev, lat, lng, flux, URI, timestamp, xcoor, ycoor, seq
FROM doc_store ORDER BY _id DESC LIMIT 100
"""

LEGACY_LAYOUT_POSITIONS_SQL = """
SELECT d._id, d.URI AS sensor_id,
       CASE WHEN v.layout = 'legacy' THEN d.ycoor ELSE d.lat END AS lat,
       CASE WHEN v.layout = 'legacy' THEN d.xcoor ELSE d.lng END AS lng
FROM doc_store d LEFT JOIN devices v ON d.URI = v.sensor_id
"""


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "doc_store")


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed model rows: _id, flux, lat, lng, ts (wall clock as UTC), sod."""
    return cleaning.model_inputs(_documents(spark, data_dir))


def parse_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with lenient flux, ts and second of day; none is dropped."""
    return cleaning.parse_document_fields(_documents(spark, data_dir))


def quarantine_invalid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected documents with the first cleaning rule they fail.

    The rows are also written to the ``document_quarantine`` table.
    """
    rejected = cleaning.quarantine_documents(_documents(spark, data_dir))
    path = table_path(spark, "document_quarantine", data_dir)
    write_table(rejected, path)
    return spark.read.parquet(path)


def global_outlier_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole-table outlier bound: n, mean, sd, bound and rows kept."""
    return cleaning.outlier_bound_report(_documents(spark, data_dir))


def legacy_layout_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions read from xcoor/ycoor for documents of legacy-layout devices."""
    return cleaning.legacy_positions(_documents(spark, data_dir), load(spark, data_dir, "devices"))


def time_of_day_readings(spark: SparkSession, data_dir: str, low: int = 21600,
                         high: int = 64800) -> DataFrame:
    """Model rows strictly between two times of day (default 06:00 and 18:00)."""
    rows = cleaning.model_inputs(_documents(spark, data_dir))
    return slots.filter_time_of_day(rows, low, high).select("_id", "sod", "flux")


def describe_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min and max of the light values models train on."""
    return slots.describe_values(cleaning.model_inputs(_documents(spark, data_dir)))


def slot_flux_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter-hour slot: n, mean, sd, min and max of light (edge rows excluded)."""
    rows = slots.assign_slots(cleaning.model_inputs(_documents(spark, data_dir)))
    return slots.flux_stats(rows, ("slot",))


def sensor_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and slot: n and mean light."""
    rows = cleaning.model_inputs(_documents(spark, data_dir), keep=("URI",))
    rows = slots.assign_slots(rows.where(F.col("URI").isNotNull())
                              .withColumnRenamed("URI", "sensor_id"))
    return (rows.groupBy("sensor_id", "slot")
                .agg(F.count("*").alias("n"), F.avg("flux").alias("mean")))


def daily_flux_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All model rows as (second of day, light) points, every date overlaid."""
    return cleaning.model_inputs(_documents(spark, data_dir)).select("_id", "sod", "flux")


def daily_profile_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                         seed: int = 1234) -> DataFrame:
    """A reproducible Bernoulli sample of the daily profile points, small enough to draw."""
    return regression.bernoulli_sample(daily_flux_profile(spark, data_dir), fraction, seed)


def document_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column: position, name, Spark SQL type, non-NULL count, total rows."""
    docs = _documents(spark, data_dir)
    fields = docs.schema.fields
    counts = docs.agg(F.count(F.lit(1)).alias("total_rows"),
                      *[F.count(F.col(f"`{f.name}`")).alias(f"nn{i}") for i, f in enumerate(fields)])
    stack = ", ".join(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', nn{i}"
                      for i, f in enumerate(fields))
    return counts.selectExpr(
        f"stack({len(fields)}, {stack}) AS (position, column_name, data_type, non_null)",
        "total_rows").select(F.col("position").cast("int"), "column_name", "data_type",
                             "non_null", "total_rows")


def last_documents_by_id(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` documents with the largest _id (byte order), not by time."""
    return _documents(spark, data_dir).orderBy(F.col("_id").desc()).limit(n)


def preview_documents(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few whole documents to look at, in no set order."""
    return _documents(spark, data_dir).limit(n)


def encode_readings_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as the five-field JSON reading message devices publish."""
    docs = _documents(spark, data_dir)
    return docs.select("_id", encode_reading("lat", "lng", "URI", "flux", "timestamp").alias("payload"))


# Reference SQL (DuckDB) for the cleaning rules over stored documents.
_CHECKED_SQL = r"""
SELECT _id, lat, lng,
  CASE WHEN _id IS NULL OR _rev IS NULL OR lat IS NULL OR lng IS NULL OR flux IS NULL OR URI IS NULL
            OR timestamp IS NULL THEN 'incomplete'
       WHEN NOT (lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180) THEN 'coordinates'
       WHEN f IS NULL OR NOT isfinite(f) THEN 'flux'
       WHEN t IS NULL THEN 'time' END AS reason, f AS flux
FROM (SELECT *,
        CASE WHEN regexp_matches(trim(flux, ' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trim(flux, ' \t\n\r') AS DOUBLE) END AS f,
        CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
             THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
      FROM doc_store)
"""

GLOBAL_OUTLIER_BOUND_SQL = f"""
WITH p AS (SELECT flux FROM ({_CHECKED_SQL}) WHERE reason IS NULL),
s AS (SELECT count(*) AS n, avg(flux) AS mean, stddev_samp(flux) AS sd,
             avg(flux) + 4 * stddev_samp(flux) AS bound FROM p)
SELECT n, mean, sd, bound, (SELECT count(*) FROM p WHERE s.bound IS NULL OR p.flux < s.bound) AS kept FROM s
"""

QUARANTINE_INVALID_DOCUMENTS_SQL = f"""
WITH c AS ({_CHECKED_SQL}),
b AS (SELECT avg(flux) + 4 * stddev_samp(flux) AS bound FROM c WHERE reason IS NULL)
SELECT _id, coalesce(reason, CASE WHEN (SELECT bound FROM b) IS NOT NULL AND flux >= (SELECT bound FROM b)
                                  THEN 'outlier' END) AS reason
FROM c
WHERE reason IS NOT NULL OR ((SELECT bound FROM b) IS NOT NULL AND flux >= (SELECT bound FROM b))
"""

PARSE_DOCUMENT_FIELDS_SQL = r"""
SELECT _id, CASE WHEN isfinite(f) THEN f END AS flux, t AS ts,
       CAST(hour(t) * 3600 + minute(t) * 60 + second(t) AS INTEGER) AS sod
FROM (SELECT *,
        CASE WHEN regexp_matches(trim(flux, ' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trim(flux, ' \t\n\r') AS DOUBLE) END AS f,
        CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
             THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
      FROM doc_store)
"""


SENSOR_DAILY_SUMMARY_SQL = f"""
SELECT d.URI AS sensor_id, CAST(m.ts AS DATE) AS day, count(*) AS n, avg(m.flux) AS mean,
       min(m.flux) AS min, max(m.flux) AS max
FROM ({MODEL_INPUTS_SQL}) m JOIN doc_store d ON m._id = d._id
WHERE d.URI IS NOT NULL GROUP BY 1, 2
"""


def sensor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: count, mean, min and max light of the typed model rows.

    A fleet health view: a sensor whose daily count drops or whose level
    shifts stands out without reading the raw documents.
    """
    rows = cleaning.model_inputs(_documents(spark, data_dir), keep=("URI",))
    rows = rows.where(F.col("URI").isNotNull()).withColumnRenamed("URI", "sensor_id")
    return (rows.groupBy("sensor_id", F.to_date("ts").alias("day"))
                .agg(F.count("*").alias("n"), F.avg("flux").alias("mean"),
                     F.min("flux").alias("min"), F.max("flux").alias("max")))
