"""Dashboard jobs over the paged export of the dashboard collection.

The export is unnested, cleaned once into a readings table (with the
outlier bound computed once, before any user filter) and then answers the
dashboard's questions: which sensors and places exist, and which readings
each selection shows on a linear or base-2 log scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxlake.functions import date_plus_hours, scale_flux
from luxlake.operators import cleaning
from luxlake.operators.ordering import with_global_position
from luxlake.plans._common import load
from luxlake.plans.mirror import repair_mirror
from luxlake.session import table_path
from luxlake.sources.export import export_documents, paged_entries, read_json_export, typed_documents, unnest_export, write_json_export
from luxlake.sources.sinks import write_table

READINGS_COLUMNS = ("id", "rev", "lat", "lng", "flux", "sensor_id", "ts")

# Reference SQL (DuckDB) for the clean readings table.
CLEAN_DASHBOARD_READINGS_SQL = r"""
WITH docs AS (
  SELECT u.e.doc AS d FROM (SELECT unnest(rows) AS e FROM bulk_export) u WHERE u.e.doc IS NOT NULL),
f AS (
  SELECT d._id AS id, d._rev AS rev, d.flux AS flux_text, d.timestamp AS ts_text,
    CASE WHEN regexp_matches(trim(d.lat, ' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(d.lat, ' \t\n\r') AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(trim(d.lng, ' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(d.lng, ' \t\n\r') AS DOUBLE) END AS lng,
    CASE WHEN regexp_matches(trim(d.URI, ' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
          AND TRY_CAST(trim(d.URI, ' \t\n\r') AS DECIMAL(38,18)) = floor(TRY_CAST(trim(d.URI, ' \t\n\r') AS DECIMAL(38,18)))
         THEN TRY_CAST(TRY_CAST(trim(d.URI, ' \t\n\r') AS DECIMAL(38,18)) AS BIGINT) END AS sensor_id,
    CASE WHEN regexp_matches(trim(d.flux, ' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(d.flux, ' \t\n\r') AS DOUBLE) END AS fx,
    CASE WHEN regexp_matches(d.timestamp, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN try_strptime(d.timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM docs
  WHERE d._id IS NOT NULL AND d._rev IS NOT NULL AND d.lat IS NOT NULL AND d.lng IS NOT NULL
    AND d.flux IS NOT NULL AND d.URI IS NOT NULL AND d.timestamp IS NOT NULL),
ok AS (
  SELECT id, rev, lat, lng, fx AS flux, sensor_id, ts FROM f
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND sensor_id IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
    AND fx IS NOT NULL AND isfinite(fx) AND ts IS NOT NULL)
SELECT * FROM ok
WHERE (SELECT stddev_samp(flux) FROM ok) IS NULL
   OR flux < (SELECT avg(flux) + 4 * stddev_samp(flux) FROM ok)
"""

DASHBOARD_SENSOR_IDS_SQL = f"SELECT DISTINCT sensor_id FROM ({CLEAN_DASHBOARD_READINGS_SQL})"

FLUX_STATS_BY_SENSOR_SQL = f"""
SELECT sensor_id, count(*) AS n, avg(flux) AS mean, stddev_samp(flux) AS sd
FROM ({CLEAN_DASHBOARD_READINGS_SQL}) GROUP BY 1
"""

FLUX_SERIES_LOG2_SQL = f"""
SELECT id, ts, sensor_id, flux, CASE WHEN flux > 0 THEN log2(flux) END AS y
FROM ({CLEAN_DASHBOARD_READINGS_SQL})
"""

SORTED_SENSOR_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY sensor_id, ts, id) AS ord, id, sensor_id, ts, flux
FROM ({CLEAN_DASHBOARD_READINGS_SQL})
"""

DASHBOARD_EXPLORE_REQUESTS_SQL = f"""
SELECT q.request_id, r.id, r.sensor_id, r.ts, r.flux,
       CASE WHEN q.yscale IS NULL OR q.yscale = 'linear' THEN r.flux
            WHEN q.yscale = 'log2' AND r.flux > 0 THEN log2(r.flux) END AS y
FROM view_requests q JOIN ({CLEAN_DASHBOARD_READINGS_SQL}) r
  ON (q.sensor_ids IS NULL OR list_contains(q.sensor_ids, r.sensor_id))
 AND r.ts > CAST(q.date_from AS TIMESTAMP) + to_hours(q.hour_from)
 AND r.ts < CAST(q.date_to AS TIMESTAMP) + to_hours(q.hour_to)
"""


def _export_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_documents(load(spark, data_dir, "bulk_export"))


def unnest_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per entry of every export page, deleted entries included."""
    return unnest_export(load(spark, data_dir, "bulk_export"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_readings(_export_docs(spark, data_dir))


def clean_dashboard_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest and clean the export into the stored ``readings`` table and return it."""
    path = table_path(spark, "readings", data_dir)
    write_table(_clean(spark, data_dir), path)
    return spark.read.parquet(path)


def dashboard_sensor_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (lat, lng) positions taken after the coordinate check, for the map."""
    located = cleaning.located_documents(_export_docs(spark, data_dir))
    return located.select(F.col("_lat").alias("lat"), F.col("_lng").alias("lng")).distinct()


def dashboard_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sensor ids among the clean readings, offered as dashboard choices."""
    return _clean(spark, data_dir).select("sensor_id").distinct()


def flux_series_log2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points on a base-2 log light scale; NULL y for non-positive light."""
    r = _clean(spark, data_dir)
    return r.select("id", "ts", "sensor_id", "flux", scale_flux("flux", F.lit("log2")).alias("y"))


def flux_stats_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: n, mean and sample sd of clean light readings."""
    return (_clean(spark, data_dir).groupBy("sensor_id")
            .agg(F.count("*").alias("n"), F.avg("flux").alias("mean"),
                 F.stddev_samp("flux").alias("sd")))


def sensor_outlier_trim(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Readings kept by a per-sensor bound (mean + 3 sd) instead of the whole-table one."""
    rows = cleaning.readings_before_outliers(_export_docs(spark, data_dir))
    return cleaning.trim_sensor_outliers(rows, "flux", "sensor_id", k).select(*READINGS_COLUMNS)


def sorted_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings ordered by sensor, time and id, with their 1-based position."""
    r = _clean(spark, data_dir).select("id", "sensor_id", "ts", "flux")
    return with_global_position(r, ("sensor_id", "ts", "id")).select(
        "ord", "id", "sensor_id", "ts", "flux")


def partition_readings_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean readings partitioned by sensor; return rows stored per sensor.

    A reader filtering on one sensor_id touches only that sensor's folder.
    A busy sensor's rows are split over several tasks.
    """
    path = table_path(spark, "readings_by_sensor", data_dir)
    write_table(_clean(spark, data_dir).hint("rebalance", "sensor_id"), path, partition_by=("sensor_id",))
    return spark.read.parquet(path).groupBy("sensor_id").agg(F.count("*").alias("rows"))


def filter_sensors(df: DataFrame, ids) -> DataFrame:
    """Readings of the chosen sensors: ``None`` keeps all, an empty choice keeps none."""
    if ids is None:
        return df
    if not ids:
        return df.limit(0)
    return df.where(F.col("sensor_id").isin(list(ids)))


def filter_time_range(df: DataFrame, start, end, ts: str = "ts") -> DataFrame:
    """Rows strictly between ``start`` and ``end`` (Columns or timestamp literals)."""
    lo = start if isinstance(start, F.Column) else F.lit(start)
    hi = end if isinstance(end, F.Column) else F.lit(end)
    return df.where((F.col(ts) > lo) & (F.col(ts) < hi))


def explore_selection(readings: DataFrame, sensors, date_from, date_to, hour_from: int, hour_to: int,
                      yscale: str | None = None) -> DataFrame:
    """One dashboard selection: chosen sensors, one continuous span, chart y value.

    The span runs from ``date_from + hour_from`` to ``date_to + hour_to``
    hours, both excluded; it is not a daily hour filter.
    """
    lo = date_plus_hours(F.lit(date_from).cast("date"), F.lit(hour_from))
    hi = date_plus_hours(F.lit(date_to).cast("date"), F.lit(hour_to))
    chosen = filter_time_range(filter_sensors(readings, sensors), lo, hi)
    return chosen.select("id", "sensor_id", "ts", "flux", scale_flux("flux", F.lit(yscale)).alias("y"))


def explore(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer dashboard selections: one row per (request, reading) shown.

    A request selects the readings of its sensors (NULL: all; empty: none)
    strictly inside one continuous span from ``date_from + hour_from`` to
    ``date_to + hour_to``.  Requests are expanded to the calendar days their
    span touches and joined to readings on the day (and sensor, when listed),
    an equi-join whose output is exactly the rows shown.
    """
    q = (requests
         .withColumn("_lo", date_plus_hours("date_from", "hour_from"))
         .withColumn("_hi", date_plus_hours("date_to", "hour_to"))
         .where(F.col("_lo") < F.col("_hi"))
         .withColumn("day", F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi")))))
    r = readings.withColumn("day", F.to_date("ts"))
    listed = (q.where(F.col("sensor_ids").isNotNull())
               .withColumn("sensor_id", F.explode(F.array_distinct("sensor_ids")))
               .join(r, ["day", "sensor_id"]))
    everyone = q.where(F.col("sensor_ids").isNull()).join(r, ["day"])
    cols = [F.col("request_id"), F.col("id"), F.col("sensor_id"), F.col("ts"), F.col("flux"),
            scale_flux("flux", "yscale").alias("y")]
    both = listed.select(*cols, "_lo", "_hi").unionByName(everyone.select(*cols, "_lo", "_hi"))
    return both.where((F.col("ts") > F.col("_lo")) & (F.col("ts") < F.col("_hi"))).drop("_lo", "_hi")


def dashboard_explore_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard selection answered from the stored clean readings table.

    The export is cleaned once (outlier bound over all readings, before any
    selection) and stored; both join branches of :func:`explore` then read
    the stored table instead of cleaning again.
    """
    readings = clean_dashboard_readings(spark, data_dir)
    return explore(readings, load(spark, data_dir, "view_requests"))


UNNEST_BULK_EXPORT_SQL = """
SELECT e.id AS id, page_offset + i - 1 AS position, e.doc._id AS _id, e.doc._rev AS _rev, e.doc.lat AS lat,
       e.doc.lng AS lng, e.doc.flux AS flux, e.doc.URI AS URI, e.doc.timestamp AS timestamp,
       e.doc.xcoor AS xcoor, e.doc.ycoor AS ycoor
FROM (SELECT page_offset, unnest(rows) AS e, unnest(range(1, len(rows) + 1)) AS i FROM bulk_export)
"""

_STAGES = CLEAN_DASHBOARD_READINGS_SQL[:CLEAN_DASHBOARD_READINGS_SQL.index("SELECT * FROM ok")]

DASHBOARD_SENSOR_LOCATIONS_SQL = _STAGES + """
SELECT DISTINCT lat, lng FROM f
WHERE lat IS NOT NULL AND lng IS NOT NULL AND sensor_id IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
"""

SENSOR_OUTLIER_TRIM_SQL = _STAGES + """
SELECT ok.* FROM ok JOIN (SELECT sensor_id, avg(flux) AS m, stddev_samp(flux) AS s FROM ok GROUP BY 1) st
  ON ok.sensor_id = st.sensor_id
WHERE st.s IS NULL OR ok.flux <= st.m + 3 * st.s
"""

PARTITION_READINGS_BY_SENSOR_SQL = f"""
SELECT sensor_id, count(*) AS rows FROM ({CLEAN_DASHBOARD_READINGS_SQL}) GROUP BY 1
"""


def import_json_export(spark: SparkSession, pages: str) -> DataFrame:
    """Load an export in the JSON form that the dashboard downloads, in the folder ``pages``, into the ``imported_documents`` table."""
    path = table_path(spark, "imported_documents", pages)
    write_table(typed_documents(read_json_export(spark, pages)), path)
    return spark.read.parquet(path)


def export_document_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored documents as the paged JSON export that the dashboard downloads; returns every entry and its page."""
    path = table_path(spark, "export_entries", data_dir)
    write_table(paged_entries(load(spark, data_dir, "doc_store")), path)
    entries = spark.read.parquet(path)
    write_json_export(entries, table_path(spark, "export_pages", data_dir))
    return entries


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published reading once, merged from the repaired document store and the export, with its number of copies in each.

    Copies agree in sensor, time, light and position, however these are spelled. Legacy documents take their position from
    ycoor and xcoor. Extreme readings stay. The ``reading_history`` table is replaced on every run.
    """
    def usable(docs: DataFrame, store: int, export: int) -> DataFrame:
        text = docs.select("_id", "_rev", "flux", "timestamp", F.col("URI").cast("string").alias("URI"),
                           F.coalesce("lat", "ycoor").cast("string").alias("lat"), F.coalesce("lng", "xcoor").cast("string").alias("lng"))
        return cleaning.readings_before_outliers(text).select("sensor_id", "ts", "flux", "lat", "lng", F.lit(store).alias("store"), F.lit(export).alias("export"))

    both = usable(repair_mirror(spark, data_dir), 1, 0).unionByName(usable(_export_docs(spark, data_dir), 0, 1))
    path = table_path(spark, "reading_history", data_dir)
    write_table(both.groupBy("sensor_id", "ts", "flux", "lat", "lng").agg(F.sum("store").alias("store_copies"), F.sum("export").alias("export_copies")), path)
    return spark.read.parquet(path)
