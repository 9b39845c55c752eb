import datetime
import json
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from luxlake.sources.schemas import LIGHT_SAMPLES, MESSAGES
from luxlake.sources.sinks import read_version
from luxlake.streaming import jobs, settled
from luxlake.streaming.sources import stream_files


def _chunk_files(src: str, folder: str, parts: int, order_by: str | None = None, first: int = 0,
                 last: int | None = None):
    """Copy chunks ``first`` to ``last`` of a table into files with increasing file times.

    The odd table isn't in landing order; ``order_by`` sorts it first.
    """
    table = pq.read_table(src)
    if order_by:
        table = table.sort_by([(order_by, "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(first, parts if last is None else last):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))


CASES = {"mean": settled.tumbling(), "last": settled.tumbling(how="last"), "interval mean": settled.intervals(),
         "interval last": settled.intervals(how="last")}


def _settle(spark, work, files_per_batch=None):
    """Reduce the samples in ``work``/data with a stream; returns the result rows."""
    job = settled.SettledStream(spark, CASES["interval mean"], f"{work}/out", f"{work}/state")
    query = job.start(stream_files(spark, f"{work}/data", LIGHT_SAMPLES, max_files_per_trigger=files_per_batch),
                      spark.read.schema(LIGHT_SAMPLES).parquet(f"{work}/data"))
    query.awaitTermination()
    assert query.exception() is None
    return sorted(map(tuple, job.finish().collect()))


def test_a_batch_notes_the_last_times_of_each_file_it_read(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _chunk_files(f"{odd_dir}/light_samples.parquet", f"{work}/data", 3)
    _settle(spark, work, files_per_batch=2)
    want = spark.read.schema(LIGHT_SAMPLES).parquet(f"{work}/data").groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.unix_micros(F.max("ts")).alias("ts"), F.unix_micros(F.max("arrived_at")).alias("arrived"))
    noted = spark.read.parquet(f"{work}/state/files")
    assert {r.batch for r in noted.collect()} == {0, 1}
    assert sorted(map(tuple, noted.select("file", "ts", "arrived").collect())) == sorted(map(tuple, want.collect()))


def test_landing_times_are_looked_up_only_for_a_batch_that_leaves_files(spark, odd_dir):
    found = {}
    for files_per_batch in (None, 2):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/a b%20c"
        _chunk_files(f"{odd_dir}/light_samples.parquet", f"{work}/data", 3, order_by="arrived_at")
        found[files_per_batch] = _settle(spark, work, files_per_batch)
        assert os.path.exists(f"{work}/state/first_landings") == (files_per_batch is not None)
    assert found[None] == found[2] != []


def test_sensor_stats_state_is_one_compact_value():
    """The state of a group is read and written with every batch, so it must stay small."""
    class State:
        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    state, n = State(), 20_000
    rows = pd.DataFrame({"sample_id": range(n), "sensor_id": [i % 7 for i in range(n)], "reading": [i % 500 for i in range(n)], "arrived": range(n, 2 * n)})
    again = rows.assign(arrived=range(n), reading=[None] + [1] * (n - 1))  # the same samples, landed earlier
    for batch, low, high in ((rows, 0, 499), (again, 1, 1), (rows, 1, 1)):
        stats = next(jobs._group_stats((datetime.date(2025, 3, 1), 0), iter([batch]), state))
        assert (stats["min"].min(), stats["max"].max()) == (low, high)
        assert [type(v) for v in state.get] == [bytes] and len(state.get[0]) < 32 * n
    assert stats["n"].sum() == n - 1


def test_latest_readings_ignore_late_and_repeated_messages(spark):
    # Messages below are made up for the test.
    def row(i, sensor, ts, flux):
        return (i, "fleet/light", json.dumps({"lat": 1.0, "lng": 2.0, "URI": sensor, "flux": flux, "timestamp": ts}), None)

    batches = [[row("m2", 7, "2025-03-02 00:00:00", 2), row("m1", 7, "2025-03-01 00:00:00", 1), row("m9", 8, "2025-03-01 00:00:00", "dark")],
               [row("m1", 7, "2025-03-01 00:00:00", 1), row("m3", 7, "2025-03-02 00:00:00", 3), row("m4", 9, "2020-01-01 00:00:00", 4)],
               [row("m2", 7, "2025-03-02 00:00:00", 2), row("m0", 7, "2025-02-01 00:00:00", 9)]]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in batches:
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(f"{work}/data")
        jobs.latest_readings_query(stream_files(spark, f"{work}/data", MESSAGES), f"{work}/out", f"{work}/chk").awaitTermination()
    found = read_version(spark, f"{work}/out", jobs.LATEST_SCHEMA).collect()
    assert {(r.sensor_id, r.message_id, r.flux) for r in found} == {(7, "m3", 3.0), (9, "m4", 4.0)}


def test_mirrored_ingest_replay_adds_nothing(spark):
    # Messages below are made up for the test.
    rows = [("m1", "fleet/light", '{"lat": 1.0, "lng": 2.0, "URI": 7, "flux": 5, "timestamp": "2025-03-01 00:00:00"}'),
            ("m2", "fleet/light", '{"lat": 1.0, "lng": 2.0, "URI": 7, "flux": 5, "timestamp": "2025-03-01 00:00:00"}'),
            ("m3", "fleet/light", '{"lat": 1.0, "URI": 8, "flux": "7", "fw": "2.1"}'),
            ("m4", "fleet/light", "{oops"),
            ("m5", "fleet/light", "null")]
    batch0 = spark.createDataFrame([r + (None,) for r in rows], MESSAGES)
    batch1 = spark.createDataFrame([rows[0] + (None,), ("m6", "fleet/light", "{}", None)], MESSAGES)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = jobs.mirrored_ingest_batch(f"{work}/p", f"{work}/b", f"{work}/q")
    write(batch0, 0)
    write(batch0, 0)
    write(batch1, 1)
    write(batch1, 1)
    p = spark.read.parquet(f"{work}/p")
    b = spark.read.parquet(f"{work}/b")
    assert sorted(r.message_id for r in p.collect()) == ["m1", "m2", "m3", "m6"]
    assert sorted((r.message_id, r._id) for r in p.collect()) == sorted((r.message_id, r._id) for r in b.collect())
    q = sorted((r.message_id, r.reason) for r in spark.read.parquet(f"{work}/q").collect())
    assert q == [("m4", "not_json"), ("m5", "not_object")]
    m3 = p.where("message_id = 'm3'").first()
    assert (m3.lat, m3.lng, m3.URI, m3.flux, m3.timestamp) == (1.0, None, 8, "7", None)
    assert "fw" in m3.raw


def _document_ids(spark, table):
    return sorted(r.message_id for r in spark.read.parquet(table).collect())


def test_mirrored_ingest_with_a_new_checkpoint_adds_nothing(spark):
    # Messages below are made up for the test.
    m1, m2, m3, bad = [(f"m{i}", "fleet/light", v, None) for i, v in enumerate(['{"URI": 1}', '{"URI": 2}', '{"URI": 3}', "[1]"], 1)]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    p, b, q = f"{work}/p", f"{work}/b", f"{work}/q"
    write = jobs.mirrored_ingest_batch(p, b, q)
    write(spark.createDataFrame([m1, m2, bad], MESSAGES), 0)
    write(spark.createDataFrame([m3], MESSAGES), 1)
    write(spark.createDataFrame([m3], MESSAGES), 0)  # the batches are cut and numbered anew
    write(spark.createDataFrame([m1, m2, bad], MESSAGES), 1)
    for table in (p, b):
        assert _document_ids(spark, table) == ["m1", "m2", "m3"]
    assert _document_ids(spark, q) == ["m4"]


def test_mirrored_ingest_completes_a_half_written_batch(spark):
    # Messages below are made up for the test.
    batch = spark.createDataFrame([("m1", "fleet/light", '{"URI": 1}', None), ("m2", "fleet/light", "{}", None)], MESSAGES)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.mirrored_ingest_batch(f"{work}/p", f"{work}/unused", f"{work}/q")(batch, 0)
    jobs.mirrored_ingest_batch(f"{work}/p", f"{work}/b", f"{work}/q")(batch, 0)
    assert _document_ids(spark, f"{work}/p") == _document_ids(spark, f"{work}/b") == ["m1", "m2"]


def test_mirrored_stream_stores_each_message_once_over_restarts_and_checkpoints(spark):
    # Messages below are made up for the test.
    m1, m2, m3, bad, late = [(i, "fleet/light", v, None) for i, v in
                             [("m1", '{"URI": 1}'), ("m2", '{"URI": 2}'), ("m3", '{"URI": 3}'), ("m4", "[1]"), ("m4", '{"URI": 4}')]]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    p, b, q = (f"{work}/{t}" for t in "pbq")

    def run(checkpoint):
        stream = stream_files(spark, f"{work}/data", MESSAGES, max_files_per_trigger=1)
        jobs.ingest_mirrored_query(stream, p, b, q, f"{work}/{checkpoint}").awaitTermination()
        for table in (p, b):
            rows = spark.read.parquet(table).select("message_id", "stream").collect()
            assert len({r.message_id for r in rows}) == len(rows) and not {r.stream for r in rows} & {None, "batches"}
        return _document_ids(spark, p), _document_ids(spark, b), _document_ids(spark, q)

    for rows, ids in (([m1, bad], ["m1"]), ([m1, m2, bad, m2], ["m1", "m2"])):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(f"{work}/data")
        assert run("chk") == (ids, ids, ["m4"])
    spark.createDataFrame([m3, late, m1], MESSAGES).coalesce(1).write.mode("append").parquet(f"{work}/data")
    every = ["m1", "m2", "m3", "m4"]
    for checkpoint in ("new", "chk", "new"):
        assert run(checkpoint) == (every, every, ["m4"])


def test_clean_stream_quarantines_every_reject_with_its_reason(spark):
    # Payloads below are made up for the test, some of them broken on purpose.
    def payload(**changed):
        return json.dumps({"lat": 1.0, "lng": 2.0, "URI": 7, "flux": 5, "timestamp": "2025-03-01 00:00:00"} | changed)

    values = {"good": payload(), "torn": "{oops", "list": "[1]", "null": "null", "no_lat": payload(lat=None),
              "far": payload(lat=91), "dark": payload(flux="dark"), "when": payload(timestamp="bad")}
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(k, "fleet/light", v, None) for k, v in values.items()]
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{work}/data")
    jobs.clean_readings_query(stream_files(spark, f"{work}/data", MESSAGES), f"{work}/out", f"{work}/q", f"{work}/chk").awaitTermination()
    assert _document_ids(spark, f"{work}/out") == ["good"]
    rejects = {r.message_id: (r.value, r.reason) for r in spark.read.parquet(f"{work}/q").collect()}
    reasons = {"torn": "not_json", "list": "not_object", "null": "not_object", "no_lat": "incomplete",
               "far": "bad_position", "dark": "bad_flux", "when": "bad_timestamp"}
    assert rejects == {k: (values[k], reason) for k, reason in reasons.items()}
