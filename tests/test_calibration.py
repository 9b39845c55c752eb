"""Calibration, weather and forecast errors against plain computations. Rows written out here are made up for the tests."""

import bisect
import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from luxlake.operators.asof import with_latest
from luxlake.operators.calibration import sensor_factors
from luxlake.plans import models, streams
from luxlake.plans.documents import global_outlier_bound, quarantine_invalid_documents


def test_latest_observation_equals_a_search_in_the_sorted_list(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 3, 1)
    # Observations leave long gaps; some share a time with each other or with a row.
    times = [start + dt.timedelta(minutes=rng.choice([rng.randint(600, 900), rng.randint(5000, 5060)])) for _ in range(60)]
    seen = [(t, float(rng.randint(0, 9))) for t in times + times[:20]]
    rows = [(i, start + dt.timedelta(minutes=rng.randint(0, 9000)), "x") for i in range(300)] + [(300 + i, t, None) for i, t in enumerate(times)]
    best = {}
    for t, v in seen:
        best[t] = max(v, best.get(t, v))
    order = sorted(best)
    want = {i: best[order[k - 1]] if (k := bisect.bisect_right(order, t)) else None for i, t, _ in rows}
    table = spark.createDataFrame(rows + [(999, None, "x")], "id int, ts timestamp, seen string")
    observations = spark.createDataFrame(seen + [(None, 5.0), (start, None)], "ts timestamp, cover double")
    found = with_latest(table, observations, "cover")
    assert found.columns == ["id", "ts", "seen", "cover"]
    assert {r.id: r.cover for r in found.collect()} == want | {999: None}
    assert with_latest(table, observations.where("false"), "cover").where("cover IS NOT NULL").count() == 0


def _least_squares(rows):
    """Levels of sensors and slots by a dense least-squares fit, centred within each group."""
    sensors, slots = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), len(sensors) + len(slots)))
    for line, (s, t, _) in zip(x, rows):
        line[sensors.index(s)] = line[len(sensors) + slots.index(t)] = 1
    level = np.linalg.lstsq(x, np.log2([r[2] for r in rows]), rcond=None)[0]
    group = {s: s for s in sensors}
    for _ in sensors:
        for t in slots:
            here = {s for s, u, _ in rows if u == t}
            low = min(group[s] for s in here)
            group.update({s: low for s in here})
    own = dict(zip(sensors, level))
    middle = {g: np.mean([own[s] for s in sensors if group[s] == g]) for g in set(group.values())}
    return {s: (2 ** (own[s] - middle[group[s]]), group[s]) for s in sensors}


def test_sensor_factors_equal_a_dense_fit(spark):
    rng = random.Random(2)
    rows = [(s, t, rng.uniform(1, 2000)) for s, slots in {1: (3, 4), 2: (4, 5, 6), 9: (6,), 5: (40, 41), 7: (41,), 8: (90,)}.items()
            for t in slots for _ in range(rng.randint(1, 6))]
    want = _least_squares(rows)
    table = spark.createDataFrame(rows, "sensor_id bigint, slot int, flux double").repartition(5)
    for scale in (1.0, 7.5):  # a common unit changes nothing
        found = {r.sensor_id: r for r in sensor_factors(table.withColumn("flux", F.col("flux") * scale)).collect()}
        assert {s: r.group_id for s, r in found.items()} == {s: g for s, (_, g) in want.items()}
        assert [found[s].factor for s in sorted(want)] == pytest.approx([want[s][0] for s in sorted(want)], rel=1e-9)
    assert found[8].factor == 1 and found[1].n == sum(r[0] == 1 for r in rows)
    assert sensor_factors(table.where("false")).count() == 0


def test_calibration_of_stored_documents(spark, odd_dir):
    found = models.sensor_calibration(spark, odd_dir).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.group_id, []).append(r)
    assert found and all(min(r.sensor_id for r in g) == k and abs(sum(math.log2(r.factor) for r in g)) < 1e-6 for k, g in groups.items())


def test_weather_models(spark, odd_dir):
    found = {r.slot: r for r in models.weather_slot_models(spark, odd_dir).collect()}
    assert found and all(r.weather_rmse <= r.rmse * (1 + 1e-9) for r in found.values())
    weather = models.weather_observations(models.load(spark, odd_dir, "events"))
    rows = with_latest(models._slot_rows(spark, odd_dir), weather, "cover").where("cover IS NOT NULL").toPandas()
    assert {s: r.n for s, r in found.items()} == rows.groupby("slot").size().to_dict()
    for slot in sorted(found)[::12]:
        own = rows[rows["slot"] == slot]
        x = own[["lat", "lng", "sod", "cover"]].to_numpy()
        x = np.c_[np.ones(len(x)), (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)]
        y = own["flux"].to_numpy()
        rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        assert found[slot].weather_rmse == pytest.approx(math.sqrt((rest ** 2).mean()), rel=1e-6, abs=1e-6)


def test_forecast_errors_equal_the_batch_result(spark, odd_dir):
    found = {r.sensor_id: r for r in streams.stream_forecast_errors(spark, odd_dir).collect()}
    again = {r.sensor_id: r for r in streams.stream_forecast_errors(spark, odd_dir).collect()}
    assert found == again  # a restart counts nothing twice

    bound = global_outlier_bound(spark, odd_dir).first().bound
    bad = quarantine_invalid_documents(spark, odd_dir).select("_id")
    fitted = models.regression.fit_ols(models._slot_rows(spark, odd_dir).join(bad, "_id", "left_anti")).toPandas().set_index("slot")
    rows = streams.stream_clean_readings(spark, odd_dir).toPandas()
    rows["sod"] = rows["ts"].dt.hour * 3600 + rows["ts"].dt.minute * 60 + rows["ts"].dt.second
    m = fitted.reindex(rows["sod"] // 900).reset_index(drop=True)
    rows["error"] = rows["flux"] - (m["intercept"] + sum(m[f"slope_{f}"] * rows[f] for f in ("lat", "lng", "sod")))
    rows.loc[rows["flux"] >= bound, "error"] = np.nan
    assert set(found) == set(rows["sensor_id"])
    for sensor, own in rows.groupby("sensor_id"):
        r, error = found[sensor], own["error"].dropna()
        assert (r.n, r.extreme, r.scored) == (len(own), (own["flux"] >= bound).sum(), len(error))
        if len(error):
            assert (r.bias, r.rmse) == pytest.approx((error.mean(), math.sqrt((error ** 2).mean())), rel=1e-6, abs=1e-6)
        else:
            assert r.bias is None and r.rmse is None
