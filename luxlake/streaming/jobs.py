"""Streaming jobs.

Each ``*_query`` function takes a streaming DataFrame and output locations,
starts the query and returns the ``StreamingQuery``.  Sinks are either the
file sink (exactly-once through the checkpoint) or ``foreachBatch`` writers
that overwrite one ``batch_id=N`` partition per batch, so a replayed batch
repairs its own output instead of duplicating it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from luxlake.functions import parse_flux, parse_wallclock, second_of_day
from luxlake.operators import cleaning
from luxlake.operators import messages as msg
from luxlake.operators.regression import predict
from luxlake.operators.slots import slot_of
from luxlake.sources.sinks import ensure_table, read_version, write_version


def _start(stream_writer, checkpoint: str, available_now: bool = True):
    w = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


# ---------------------------------------------------------------- messages

def subscribe(messages: DataFrame, topic: str = msg.READING_TOPIC) -> DataFrame:
    """The stream of one topic: message_id, value, published_at, every delivery kept."""
    return msg.on_topic(messages, topic).select("message_id", "value", "published_at")


def subscribe_query(messages: DataFrame, out: str, checkpoint: str, topic: str = msg.READING_TOPIC,
                    available_now: bool = True):
    """Append the topic's messages to a Parquet table (exactly once via the checkpoint)."""
    return _start(subscribe(messages, topic).writeStream.format("parquet").option("path", out),
                  checkpoint, available_now)


DOCUMENT_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("_id", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType()),
    T.StructField("xcoor", T.DoubleType()), T.StructField("ycoor", T.DoubleType()),
    T.StructField("URI", T.LongType()), T.StructField("flux", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("raw", T.StringType()),
    T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType()),
])


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Overwrite this batch's partition, so a replay rewrites instead of duplicating."""
    df.drop("batch_id").write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


class _SharedTable:
    """A table to which streams and plain batches add the rows whose key it lacks.

    A stream writes each batch to a folder of its own, so a replay overwrites it. Its state has already left out what it
    stored before, so rows are compared only with those that others had stored when it started: listed once, and not at
    all if there are none. The cost of a batch doesn't grow with what the stream has stored.
    """

    def __init__(self, path: str, schema: T.StructType, key: tuple[str, ...], stream: str | None = None):
        self.path, self.schema, self.key, self.stream = path, schema, list(key), stream
        self.listed, self.others = False, None

    def _stored_by_others(self, spark) -> DataFrame | None:
        if self.stream is None:
            return spark.read.schema(self.schema).parquet(self.path).select(*self.key)
        if not self.listed:
            others = spark.read.schema(self.schema).parquet(self.path).where(F.col("stream") != self.stream).select(*self.key)
            self.listed, self.others = True, None if others.isEmpty() else others
        return self.others

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of this batch whose key nobody else has stored."""
        others = self._stored_by_others(rows.sparkSession)
        fresh = rows if others is None else rows.join(others, self.key, "left_anti")
        if self.stream is None:
            fresh.withColumns({"stream": F.lit("batches"), "batch_id": F.lit(batch_id)}).write.mode("append").partitionBy("stream", "batch_id").parquet(self.path)
        else:
            fresh.write.mode("overwrite").parquet(self._folder(batch_id))

    def keys(self, spark, batch_id: int) -> DataFrame:
        """Keys among which every row of this batch must now be."""
        others = self._stored_by_others(spark)
        if self.stream is None:
            return others
        own = spark.read.schema(self.schema).parquet(self._folder(batch_id)).select(*self.key)
        return own if others is None else own.unionByName(others)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/stream={self.stream}/batch_id={batch_id}"


def ensure_mirror_tables(spark, primary: str, backup: str, quarantine: str) -> None:
    """Create the primary, backup and quarantine tables when absent."""
    for table, schema in ((primary, DOCUMENT_SCHEMA), (backup, DOCUMENT_SCHEMA),
                          (quarantine, QUARANTINE_SCHEMA)):
        ensure_table(spark, table, schema, partition_by=("stream", "batch_id"))


def _store_mirrored(decoded: DataFrame, batch_id: int, mirrors: list[_SharedTable], quarantine: _SharedTable) -> None:
    """Store a batch of decoded messages and confirm, in one job, that every document is in each mirror."""
    dec = decoded.persist()
    try:
        quarantine.add(dec.where(F.col("problem").isNotNull()).select("message_id", "value", F.col("problem").alias("reason"))
                          .dropDuplicates(["message_id", "value"]), batch_id)
        docs = msg.documents_from_decoded(dec.where(F.col("is_object"))).dropDuplicates(["message_id"])
        check, found = docs.select("message_id"), []
        for i, table in enumerate(mirrors):
            table.add(docs, batch_id)
            found.append(f"in_{i}")
            check = check.join(table.keys(docs.sparkSession, batch_id).withColumn(found[-1], F.lit(True)), "message_id", "left")
        missing = check.where(" or ".join(f"{c} is null" for c in found) + " and message_id is not null").count()
        if missing:
            raise RuntimeError(f"{missing} documents of batch {batch_id} are missing from a mirror")
    finally:
        dec.unpersist()


def _mirror_tables(primary: str, backup: str, quarantine: str, stream: str | None = None) -> tuple[list[_SharedTable], _SharedTable]:
    return ([_SharedTable(path, DOCUMENT_SCHEMA, ("message_id",), stream) for path in (primary, backup)],
            _SharedTable(quarantine, QUARANTINE_SCHEMA, ("message_id", "value"), stream))


def mirrored_ingest_batch(primary: str, backup: str, quarantine: str):
    """A writer of whole batches of reading-topic messages, outside a stream.

    Payloads that are not JSON objects are quarantined; each message_id becomes one document in the primary and the
    backup. Each table receives only the rows that it lacks itself, so a batch that failed half-way, a replay and
    batches that are cut and numbered anew neither lose nor duplicate documents.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ensure_mirror_tables(batch.sparkSession, primary, backup, quarantine)
        _store_mirrored(msg.decoded(batch, with_problem=True), batch_id, *_mirror_tables(primary, backup, quarantine))
    return write


def ingest_mirrored_query(messages: DataFrame, primary: str, backup: str, quarantine: str,
                          checkpoint: str, available_now: bool = True):
    """Consume the reading topic and store each message once in both document tables.

    Redeliveries are told by the stream's state (use the RocksDB state store provider for large streams), not by reading the
    tables. Documents that another stream, or this one under another checkpoint, has stored are not stored again;
    two streams must not fill the same tables at the same time.
    """
    ensure_mirror_tables(messages.sparkSession, primary, backup, quarantine)
    decoded = msg.decoded(msg.on_topic(messages).select("message_id", "topic", "value", "published_at"), with_problem=True)
    # A message counts once as a document, and once for each payload that cannot be one.
    once = (decoded.withColumn("bad_value", F.when(F.col("problem").isNotNull(), F.sha2(F.coalesce("value", F.lit("")), 256)))
                   .dropDuplicates(["message_id", "bad_value"]))
    tables = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not tables:  # the id stays the same as long as the checkpoint is kept
            tables.extend(_mirror_tables(primary, backup, quarantine, batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")))
        _store_mirrored(batch, batch_id, *tables)

    return _start(once.writeStream.foreachBatch(write), checkpoint, available_now)


def _reject_reason() -> F.Column:
    """Why a decoded message gives no reading; NULL when it does."""
    return (F.when(F.col("problem").isNotNull(), F.col("problem"))
             .when(~cleaning.complete(("lat", "lng", "URI", "flux", "timestamp")), "incomplete")
             .when(~cleaning.valid_coordinates("lat", "lng"), "bad_position")
             .when(F.col("_flux").isNull(), "bad_flux")
             .when(F.col("_ts").isNull(), "bad_timestamp"))


READING = ("message_id", "lat", "lng", "flux", "sensor_id", "ts")


def with_reason(decoded: DataFrame) -> DataFrame:
    """Decoded messages as readings (``READING``), with ``value`` and the ``reason`` why one is none."""
    typed = decoded.withColumn("_flux", parse_flux("flux")).withColumn("_ts", parse_wallclock("timestamp"))
    return typed.select("message_id", "lat", "lng", F.col("_flux").alias("flux"), F.col("URI").alias("sensor_id"),
                        F.col("_ts").alias("ts"), "value", _reject_reason().alias("reason"))


def clean_batch(readings: str, quarantine: str):
    """The ``foreachBatch`` writer of streaming cleaning: kept rows, and rejects with their reason, per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        typed = with_reason(batch).persist()
        try:
            _write_batch(typed.where("reason IS NULL").select(*READING), readings, batch_id)
            _write_batch(typed.where("reason IS NOT NULL").select("message_id", "value", "reason"), quarantine, batch_id)
        finally:
            typed.unpersist()
    return write


def clean_readings_query(messages: DataFrame, readings: str, quarantine: str, checkpoint: str,
                         available_now: bool = True):
    """Clean reading messages row by row into a typed readings table as they arrive.

    Messages are decoded and deduplicated on message_id (streaming state), objects
    apart from payloads that cannot be documents, so that a bad delivery never
    hides a good one.  No outlier rule applies, since a stream has no whole-table bound.
    """
    decoded = (msg.decoded(msg.on_topic(messages), with_problem=True)
                  .dropDuplicates(["message_id", "is_object"]))
    return _start(decoded.writeStream.foreachBatch(clean_batch(readings, quarantine)), checkpoint,
                  available_now)


def outlier_filter(messages: DataFrame, bound) -> DataFrame:
    """Reading documents whose flux is usable and below ``bound`` (all usable when None)."""
    docs = msg.to_documents(msg.on_topic(messages)).dropDuplicates(["message_id"])
    typed = docs.select("message_id", F.col("URI").alias("sensor_id"), parse_flux("flux").alias("flux"))
    cond = F.col("flux").isNotNull()
    if bound is not None:
        cond = cond & (F.col("flux") < F.lit(bound))
    return typed.where(cond)


def outlier_filter_query(messages: DataFrame, bound, out: str, checkpoint: str,
                         available_now: bool = True):
    """Append messages passing a precomputed outlier bound to a Parquet table."""
    return _start(outlier_filter(messages, bound).writeStream.format("parquet").option("path", out),
                  checkpoint, available_now)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per sensor, the reading with the greatest (ts, message_id)."""
    best = F.max(F.struct("ts", "message_id", "flux", "lat", "lng")).alias("_r")
    return readings.groupBy("sensor_id").agg(best).select("sensor_id", "_r.message_id", "_r.ts", "_r.flux", "_r.lat", "_r.lng")


LATEST_SCHEMA = "sensor_id bigint, message_id string, ts timestamp, flux double, lat double, lng double"


def latest_readings_query(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep the versioned table ``out`` at each sensor's latest valid reading.

    Every micro-batch compares its own readings with the table. The greatest of all is the same however often
    and in whatever order messages come, so the stream keeps no state and a replayed batch changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = with_reason(msg.decoded(batch, with_problem=True)).where("reason IS NULL").select(*READING)
        held = read_version(batch.sparkSession, out, LATEST_SCHEMA).select(*READING)
        write_version(latest_readings(held.unionByName(fresh)), out)

    return _start(msg.on_topic(messages).writeStream.foreachBatch(write), checkpoint, available_now)


FORECAST_SCHEMA = "sensor_id bigint, n bigint, extreme bigint, scored bigint, error double, squares double"


def forecast_errors(messages: DataFrame, models: DataFrame, bound: float | None) -> DataFrame:
    """Sums per sensor, over its valid readings, of the differences between light and its slot's model.

    Readings of ``bound`` or more are only counted as extreme. Redeliveries count once.
    """
    # Payloads are decoded below the deduplication, so that the filter on their fields doesn't decode them once more.
    decoded = msg.decoded(msg.on_topic(messages), with_problem=True).dropDuplicates(["message_id", "is_object"])
    rows = with_reason(decoded).where("reason IS NULL").select(*READING).withColumn("sod", second_of_day("ts")).withColumn("slot", slot_of("sod"))
    extreme = F.lit(False) if bound is None else F.col("flux") >= F.lit(bound)
    error = F.when(~extreme, F.col("flux") - F.col("prediction"))
    return (predict(rows, models).select("sensor_id", extreme.alias("extreme"), error.alias("error")).groupBy("sensor_id")
            .agg(F.count("*").alias("n"), F.count_if("extreme").alias("extreme"), F.count("error").alias("scored"),
                 F.sum("error").alias("error"), F.sum(F.col("error") * F.col("error")).alias("squares")))


def forecast_errors_query(messages: DataFrame, models: DataFrame, bound: float | None, out: str, checkpoint: str, available_now: bool = True):
    """Keep the versioned table ``out`` at each sensor's forecast errors. The sums are in the stream's state, so a replay repeats them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out)

    stream = forecast_errors(messages, models, bound).writeStream.outputMode("complete").foreachBatch(write)
    return _start(stream, checkpoint, available_now)


def read_forecast_errors(spark, out: str) -> DataFrame:
    """``sensor_id, n, extreme, scored, bias, rmse`` as ``forecast_errors_query`` keeps them."""
    return read_version(spark, out, FORECAST_SCHEMA).select(
        "sensor_id", "n", "extreme", "scored", (F.col("error") / F.col("scored")).alias("bias"), F.sqrt(F.col("squares") / F.col("scored")).alias("rmse"))


# ---------------------------------------------------------------- samples

_KNOWN = "samples binary"

_SAMPLES = pa.schema([(name, pa.int64()) for name in ("sample_id", "sensor_id", "reading", "arrived")])

_PART = "day date, bucket bigint, sensor_id bigint, n bigint, mean double, m2 double, min bigint, max bigint"


def _packed(samples: pa.Table) -> bytes:
    """``samples`` as compressed Arrow columns, which the state keeps as one value."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, _SAMPLES, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(samples)
    return out.getvalue().to_pybytes()


def _group_stats(key, batches, state):
    """Statistics per sensor of one (day, id bucket) group, with every sample's earliest landing so far."""
    known = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
    known += [pa.Table.from_pandas(b, _SAMPLES, preserve_index=False) for b in batches]
    known = pa.concat_tables(known).combine_chunks().sort_by("arrived")
    place = known.append_column("place", pa.array(np.arange(len(known))))
    known = known.take(place.group_by("sample_id", use_threads=False).aggregate([("place", "min")])["place_min"])
    state.update((_packed(known),))
    out = known.filter(known["sensor_id"].is_valid()).group_by("sensor_id", use_threads=False).aggregate(
        [("reading", how) for how in ("count", "mean", "variance", "min", "max")])
    out = out.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    yield pd.DataFrame({"day": key[0], "bucket": key[1], "sensor_id": out["sensor_id"], "n": out["reading_count"], "mean": out["reading_mean"],
                        "m2": (out["reading_variance"] * out["reading_count"].astype("float64")).fillna(0.0), "min": out["reading_min"],
                        "max": out["reading_max"]})


def sensor_stats_parts(samples: DataFrame, buckets: int = 16) -> DataFrame:
    """Statistics of each changed (day, id bucket) group and sensor, from every sample's earliest landing so far.

    All landings of a sample carry the same id and ts, so they meet in one group, and an earlier one that is read
    later replaces the other. Each state update is vectorised over many samples, and a busy sensor's ids spread over all buckets.
    """
    keyed = samples.select(F.to_date("ts").alias("day"), F.pmod(F.xxhash64("sample_id"), F.lit(buckets)).alias("bucket"),
                           "sample_id", "sensor_id", "reading", F.unix_micros("arrived_at").alias("arrived"))
    return keyed.groupBy("day", "bucket").applyInPandasWithState(_group_stats, _PART, _KNOWN, "update", GroupStateTimeout.NoTimeout)


def merged_stats(parts: DataFrame) -> DataFrame:
    """Statistics per sensor from those of disjoint groups of its samples."""
    total = (parts.where("n > 0").groupBy("sensor_id")
             .agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
                  F.min("min").alias("min"), F.max("max").alias("max")))
    away = F.col("p.mean") - F.col("t.mean")
    squares = (parts.where("n > 0").alias("p").join(total.alias("t"), "sensor_id")
               .groupBy("sensor_id").agg(F.sum(F.col("p.m2") + F.col("p.n") * away * away).alias("_m2")))
    sd = F.when(F.col("n") > 1, F.sqrt(F.col("_m2") / (F.col("n") - 1)))
    return total.join(squares, "sensor_id").select("sensor_id", "n", "mean", sd.alias("sd"), "min", "max")


def sensor_stats_query(samples: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep the versioned table ``out`` at the statistics of each group of samples; ``merged_stats`` sums them up.

    A sample counts once, by its earliest landing, and not at all if that has no reading. No landing is too late, so the samples
    stay in state (use the RocksDB state store provider for large fleets).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("day", "bucket").distinct()
        kept = read_version(batch.sparkSession, out, _PART).join(changed, ["day", "bucket"], "left_anti")
        write_version(kept.unionByName(batch), out)

    return _start(sensor_stats_parts(samples).writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_sensor_stats(spark, out: str) -> DataFrame:
    """The statistics per sensor that ``sensor_stats_query`` keeps."""
    return merged_stats(read_version(spark, out, _PART))
