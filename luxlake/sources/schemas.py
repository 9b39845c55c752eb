"""Declared schemas of the stored tables.

Reading with a declared schema avoids a sampling pass over the files and
keeps types stable when a new file carries an odd value.
"""

from pyspark.sql import types as T

DEVICES = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("site", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("publish_mode", T.StringType()),
    T.StructField("period_s", T.IntegerType()),
    T.StructField("installed_at", T.TimestampType()),
])

LIGHT_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("reading", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

# A stored document: position, count text, sensor id and device time text.
DOCUMENTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_rev", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("flux", T.StringType()),
    T.StructField("URI", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("xcoor", T.DoubleType()),
    T.StructField("ycoor", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

# Document fields of the dashboard export; every value is text.
EXPORT_DOC = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("_id", "_rev", "lat", "lng", "flux", "URI", "timestamp", "xcoor", "ycoor")
])

BULK_EXPORT = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("doc", EXPORT_DOC),
    ]))),
])

VIEW_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("sensor_ids", T.ArrayType(T.LongType())),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("hour_from", T.IntegerType()),
    T.StructField("hour_to", T.IntegerType()),
    T.StructField("yscale", T.StringType()),
])

PUBLISH_LOG = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "devices": DEVICES,
    "light_samples": LIGHT_SAMPLES,
    "messages": MESSAGES,
    "doc_store": DOCUMENTS,
    "doc_backup": DOCUMENTS,
    "bulk_export": BULK_EXPORT,
    "view_requests": VIEW_REQUESTS,
    "publish_log": PUBLISH_LOG,
    "events": EVENTS,
}
