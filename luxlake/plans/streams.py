"""Streaming jobs run over a replay of the stored tables.

Each job streams a table from its files, runs until everything available
is processed (``availableNow``), and returns what its sink holds.  Jobs
with windows then give those that only the end of the data has closed.  Checkpoints live beside the output
tables, so running a job again in the same session resumes from them and
adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luxlake.operators import cleaning, regression, slots
from luxlake.plans._common import load
from luxlake.plans.documents import GLOBAL_OUTLIER_BOUND_SQL
from luxlake.plans.messages import READING_DOCUMENTS_SQL
from luxlake.plans.samples import DEDUPE_SAMPLES_SQL, published_readings
from luxlake.session import table_path, use_utc
from luxlake.sources.schemas import LIGHT_SAMPLES, MESSAGES
from luxlake.sources.sinks import read_version, table_exists, write_table
from luxlake.streaming import jobs, settled
from luxlake.streaming.sources import stream_table

READING_COLUMNS = ("message_id", "_id", "lat", "lng", "xcoor", "ycoor", "URI", "flux", "timestamp", "raw")


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, data_dir, name, schema)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def subscribe_topic(spark: SparkSession, data_dir: str, topic: str = "fleet/light") -> DataFrame:
    """Every delivery on one topic, consumed as a stream into the ``subscribed`` table."""
    out, chk = table_path(spark, "subscribed", data_dir), table_path(spark, "checkpoints/subscribed", data_dir)
    _run(jobs.subscribe_query(_stream(spark, data_dir, "messages", MESSAGES), out, chk, topic))
    return spark.read.parquet(out).select("message_id", "value", "published_at")


def ingest_messages_mirrored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each reading message once as a document in the primary and backup tables."""
    primary, backup = table_path(spark, "doc_primary", data_dir), table_path(spark, "doc_backup_copy", data_dir)
    quarantine = table_path(spark, "ingest_quarantine", data_dir)
    chk = table_path(spark, "checkpoints/ingest", data_dir)
    _run(jobs.ingest_mirrored_query(_stream(spark, data_dir, "messages", MESSAGES), primary, backup,
                                    quarantine, chk))
    return spark.read.schema(jobs.DOCUMENT_SCHEMA).parquet(primary).select(*READING_COLUMNS)


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reading messages into the ``stream_readings`` table as they arrive."""
    out, q = table_path(spark, "stream_readings", data_dir), table_path(spark, "stream_rejects", data_dir)
    chk = table_path(spark, "checkpoints/stream_readings", data_dir)
    _run(jobs.clean_readings_query(_stream(spark, data_dir, "messages", MESSAGES), out, q, chk))
    return spark.read.parquet(out).select("message_id", "lat", "lng", "flux", "sensor_id", "ts")


def stream_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter reading messages against the stored documents' outlier bound, computed first."""
    bound = cleaning.outlier_bound_report(load(spark, data_dir, "doc_store")).select("bound").first()[0]
    out, chk = table_path(spark, "stream_in_bound", data_dir), table_path(spark, "checkpoints/stream_in_bound", data_dir)
    _run(jobs.outlier_filter_query(_stream(spark, data_dir, "messages", MESSAGES), bound, out, chk))
    return spark.read.parquet(out).select("message_id", "sensor_id", "flux")


def stream_sensor_flux_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor reading statistics kept up to date as samples land."""
    out, chk = table_path(spark, "stream_sensor_stats", data_dir), table_path(spark, "checkpoints/stream_sensor_stats", data_dir)
    _run(jobs.sensor_stats_query(_stream(spark, data_dir, "light_samples", LIGHT_SAMPLES), out, chk))
    return jobs.read_sensor_stats(spark, out)


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's latest valid reading and position, kept current as messages arrive."""
    out, chk = table_path(spark, "latest_readings", data_dir), table_path(spark, "checkpoints/latest_readings", data_dir)
    _run(jobs.latest_readings_query(_stream(spark, data_dir, "messages", MESSAGES), out, chk))
    return read_version(spark, out, jobs.LATEST_SCHEMA)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each sensor's readings are from the slot models as they arrive, to spot failing, moved or shaded sensors.

    The models and the bound of extreme readings come from the stored documents that pass all cleaning rules. They are stored
    before the stream first starts, and a restarted stream goes on with them.
    """
    bound_path, models_path, out, chk = (table_path(spark, t, data_dir) for t in
                                         ("forecast_bound", "forecast_models", "forecast_errors", "checkpoints/forecast_errors"))
    if not table_exists(spark, models_path):
        docs = load(spark, data_dir, "doc_store")
        write_table(cleaning.outlier_bound_report(docs).select("bound"), bound_path)
        write_table(regression.fit_ols(slots.assign_slots(cleaning.accepted_inputs(docs))), models_path)
    bound = spark.read.parquet(bound_path).first()[0]
    _run(jobs.forecast_errors_query(_stream(spark, data_dir, "messages", MESSAGES), spark.read.parquet(models_path), bound, out, chk))
    return jobs.read_forecast_errors(spark, out)


def _settled(spark: SparkSession, data_dir: str, name: str, reduction: settled.Reduction) -> DataFrame:
    """Stream the samples to their end through ``reduction`` into the table ``name`` and return the table."""
    job = settled.SettledStream(spark, reduction, table_path(spark, name, data_dir), table_path(spark, f"checkpoints/{name}", data_dir))
    _run(job.start(_stream(spark, data_dir, "light_samples", LIGHT_SAMPLES), load(spark, data_dir, "light_samples")))
    return job.finish()


def stream_tumbling_downsample(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Clock-aligned 30-second floored means per sensor over on-time landed samples."""
    rows = _settled(spark, data_dir, "stream_tumbling", settled.tumbling(period_s, "mean"))
    return rows.select("sensor_id", "window_start", "value", "n")


def stream_tumbling_last(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Latest reading per sensor and clock-aligned 30-second window over on-time landed samples."""
    rows = _settled(spark, data_dir, "stream_tumbling_last", settled.tumbling(period_s, "last"))
    return rows.select("sensor_id", "window_start", "value", "n")


def stream_interval_mean(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """The device's data-driven interval mean over on-time landed samples, as a stream."""
    rows = _settled(spark, data_dir, "stream_intervals", settled.intervals(period_s, "mean"))
    return rows.select("sensor_id", "sample_id", "opened_at", "ts", "value", "n")


def stream_interval_sample(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """The closing reading of each data-driven interval over on-time landed samples, as a stream."""
    rows = _settled(spark, data_dir, "stream_interval_samples", settled.intervals(period_s, "last"))
    return rows.select("sensor_id", "sample_id", "opened_at", "ts", "value", "n")


def stream_publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading messages of every registered device, published as its raw samples land.

    The ``stream_published`` table receives each message once; late samples are left out.
    """
    devices = load(spark, data_dir, "devices").select("sensor_id", "lat", "lng", "layout", "publish_mode", "period_s")
    rows = _settled(spark, data_dir, "stream_published", published_readings(devices))
    return rows.select("sensor_id", "sample_id", "topic", "value", "URI", "flux", "timestamp", "lat", "lng", "xcoor", "ycoor")


# Reference SQL (DuckDB) for the final results of the streaming jobs.

SUBSCRIBE_TOPIC_SQL = "SELECT message_id, value, published_at FROM messages WHERE topic = 'fleet/light'"

INGEST_MESSAGES_MIRRORED_SQL = READING_DOCUMENTS_SQL

STREAM_CLEAN_READINGS_SQL = rf"""
SELECT message_id, lat, lng, f AS flux, URI AS sensor_id, t AS ts
FROM (SELECT *,
        CASE WHEN regexp_matches(trim(flux, ' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trim(flux, ' \t\n\r') AS DOUBLE) END AS f,
        CASE WHEN regexp_matches(timestamp, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$')
             THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
      FROM ({READING_DOCUMENTS_SQL}))
WHERE lat IS NOT NULL AND lng IS NOT NULL AND URI IS NOT NULL AND flux IS NOT NULL AND timestamp IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND f IS NOT NULL AND isfinite(f) AND t IS NOT NULL
"""

STREAM_OUTLIER_FILTER_SQL = rf"""
SELECT message_id, URI AS sensor_id, f AS flux
FROM (SELECT *, CASE WHEN regexp_matches(trim(flux, ' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(trim(flux, ' \t\n\r') AS DOUBLE) END AS f
      FROM ({READING_DOCUMENTS_SQL}))
WHERE f IS NOT NULL AND isfinite(f)
  AND ((SELECT bound FROM ({GLOBAL_OUTLIER_BOUND_SQL})) IS NULL OR f < (SELECT bound FROM ({GLOBAL_OUTLIER_BOUND_SQL})))
"""

STREAM_SENSOR_FLUX_STATS_SQL = f"""
SELECT sensor_id, count(*) AS n, avg(reading) AS mean, stddev_samp(reading) AS sd, min(reading) AS min,
       max(reading) AS max
FROM ({DEDUPE_SAMPLES_SQL}) WHERE reading IS NOT NULL GROUP BY 1
"""

STREAM_TUMBLING_DOWNSAMPLE_SQL = f"""
SELECT sensor_id, to_timestamp(floor(epoch_us(ts) / 30000000) * 30) AS window_start,
       CAST(floor(sum(reading) / count(*)) AS BIGINT) AS value, count(*) AS n
FROM ({DEDUPE_SAMPLES_SQL})
WHERE reading IS NOT NULL AND epoch_us(arrived_at) - epoch_us(ts) <= 600000000
GROUP BY 1, 2
"""
