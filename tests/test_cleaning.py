import json

import pytest
from pyspark.sql import functions as F

from luxlake.operators import cleaning
from luxlake.plans.dashboard import explore
from luxlake.sources.schemas import DOCUMENTS, EXPORT_DOC

# Dirty documents made up for the test.
DIRTY = [
    {"_id": "d1", "_rev": "1-a", "lat": 34.5, "lng": -82.5, "flux": 120, "URI": 2, "timestamp": "2016-04-20 10:00:30"},
    {"_id": "d2", "_rev": "1-a", "lat": 34.5, "lng": -82.5, "flux": "340", "URI": 3, "timestamp": "2016-4-20 10:1:0"},
    {"_id": "d3", "_rev": "1-a", "lat": 10, "lng": 20, "flux": "dark", "URI": 5, "timestamp": "2016-04-20 10:01:30"},
    {"_id": "d4", "_rev": "1-a", "xcoor": -82.5, "ycoor": 34.5, "flux": 90, "URI": 1, "timestamp": "2016-04-20 10:02:00"},
    {"_id": "d5", "_rev": "1-a", "lat": 91, "lng": 0, "flux": 100, "URI": 2, "timestamp": "2016-04-20 10:02:30"},
    {"_id": "d6", "_rev": "1-a", "lat": 90, "lng": -180, "flux": 0, "URI": 4, "timestamp": "2016-04-20 10:03:00"},
    {"_id": "d7", "_rev": "1-a", "lat": 30, "lng": 40, "flux": 100, "URI": 6, "timestamp": "2016-02-30 00:00:00"},
    {"_id": "d8", "_rev": "1-a", "lat": 1, "lng": 2, "flux": 100, "timestamp": "2016-04-20 10:04:00"},
    {"_id": "d9", "_rev": "1-a", "lat": 0, "lng": 180.5, "flux": 100, "URI": 2, "timestamp": "2016-04-20 10:04:30"},
]


def _export_docs(spark):
    rows = [tuple(None if d.get(f) is None else str(d[f]) for f in EXPORT_DOC.fieldNames()) for d in DIRTY]
    return spark.createDataFrame(rows, EXPORT_DOC)


def _stored_docs(spark):
    rows = []
    for i, d in enumerate(DIRTY):
        rows.append((d["_id"], d["_rev"], None if d.get("lat") is None else float(d["lat"]),
                     None if d.get("lng") is None else float(d["lng"]),
                     None if d.get("flux") is None else str(d["flux"]), d.get("URI"), d.get("timestamp"),
                     None if d.get("xcoor") is None else float(d["xcoor"]),
                     None if d.get("ycoor") is None else float(d["ycoor"]), i))
    return spark.createDataFrame(rows, DOCUMENTS)


def test_clean_readings_example_samples(spark):
    clean = cleaning.clean_readings(_export_docs(spark))
    assert sorted(r.id for r in clean.collect()) == ["d1", "d2", "d6"]
    assert sorted(r.sensor_id for r in clean.collect()) == [2, 3, 4]
    located = cleaning.located_documents(_export_docs(spark))
    assert located.select("_lat", "_lng").distinct().count() == 4


def test_quarantine_reasons(spark):
    q = dict((r._id, r.reason) for r in cleaning.quarantine_documents(_stored_docs(spark)).collect())
    assert q == {"d3": "flux", "d4": "incomplete", "d5": "coordinates", "d7": "time",
                 "d8": "incomplete", "d9": "coordinates"}


@pytest.mark.parametrize("count,rule,kept", [(17, "global", 17), (16, "global", 17), (10, "sensor", 10),
                                             (9, "sensor", 10)])
def test_outlier_rules(spark, count, rule, kept):
    values = [10.0] * count + [1000.0]
    df = spark.createDataFrame([(1, v) for v in values], "sensor_id long, flux double")
    if rule == "global":
        out = cleaning.trim_outliers(df, "flux", 4.0)
    else:
        out = cleaning.trim_sensor_outliers(df, "flux", "sensor_id", 3.0)
    assert out.count() == kept


def test_outlier_constant_and_single(spark):
    five = spark.createDataFrame([(1, 10.0)] * 5, "sensor_id long, flux double")
    assert cleaning.trim_outliers(five).count() == 0
    assert cleaning.trim_sensor_outliers(five).count() == 5
    one = spark.createDataFrame([(1, 10.0)], "sensor_id long, flux double")
    assert cleaning.trim_outliers(one).count() == 1
    assert cleaning.trim_sensor_outliers(one).count() == 1


def test_explore_continuous_range(spark):
    readings = spark.createDataFrame(
        [("a", 1, "2016-04-20 06:00:00"), ("b", 1, "2016-04-20 06:00:01"), ("c", 1, "2016-04-20 23:00:00"),
         ("d", 1, "2016-04-21 18:00:00"), ("e", 2, "2016-04-20 12:00:00"), ("f", 1, "2016-04-21 17:59:59")],
        "id string, sensor_id long, ts string").withColumn("ts", F.to_timestamp("ts")).withColumn("flux", F.lit(4.0))
    requests = spark.createDataFrame(
        [(1, [1], "2016-04-20", "2016-04-21", 6, 18, "log2"), (2, None, "2016-04-20", "2016-04-21", 6, 18, None),
         (3, [], "2016-04-20", "2016-04-21", 6, 18, None), (4, [1, 99], "2016-04-21", "2016-04-20", 0, 0, None)],
        "request_id long, sensor_ids array<long>, date_from string, date_to string, hour_from int, hour_to int, yscale string"
    ).withColumn("date_from", F.to_date("date_from")).withColumn("date_to", F.to_date("date_to"))
    got = sorted((r.request_id, r.id, r.y) for r in explore(readings, requests).collect())
    assert got == [(1, "b", 2.0), (1, "c", 2.0), (1, "f", 2.0),
                   (2, "b", 4.0), (2, "c", 4.0), (2, "e", 4.0), (2, "f", 4.0)]


def test_explore_selection_and_filters(spark):
    from luxlake.plans.dashboard import explore_selection, filter_sensors
    readings = spark.createDataFrame(
        [("a", 1, "2016-04-20 06:00:00", 4.0), ("b", 1, "2016-04-20 06:00:01", 4.0),
         ("c", 1, "2016-04-20 23:00:00", 0.0), ("d", 1, "2016-04-21 18:00:00", 4.0), ("e", 2, "2016-04-20 12:00:00", 8.0)],
        "id string, sensor_id long, ts string, flux double").withColumn("ts", F.to_timestamp("ts"))
    got = sorted((r.id, r.y) for r in explore_selection(readings, [1], "2016-04-20", "2016-04-21", 6, 18, "log2").collect())
    assert got == [("b", 2.0), ("c", None)]
    assert filter_sensors(readings, []).count() == 0
    assert filter_sensors(readings, None).count() == 5
    assert sorted(r.id for r in explore_selection(readings, None, "2016-04-20", "2016-04-21", 6, 18).collect()) == ["b", "c", "e"]


def test_strict_model_inputs_raises_on_bad_text(spark):
    ok = _stored_docs(spark).where("_id in ('d1', 'd6')")
    assert cleaning.model_inputs(ok, strict=True).count() == 2
    with pytest.raises(Exception):
        cleaning.model_inputs(_stored_docs(spark).where("_id = 'd3'"), strict=True).collect()
