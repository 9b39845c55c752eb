"""Jobs without a SQL statement, checked by laws, brute force and NumPy recomputation."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from luxlake.operators import regression as R
from luxlake.plans import dashboard, documents, mirror, models
from luxlake.session import table_path
from luxlake.sources.tables import read_table


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return models._slot_rows(spark, sf001).toPandas()


def _lstsq_rank_rule(g: pd.DataFrame):
    """Least squares over raw rows with features taken in the order sod, lat, lng.

    A feature is dropped when its centred column keeps (almost) no variance
    after projecting out the centred columns already kept.
    """
    y = g["flux"].to_numpy()
    cols = {f: g[f].to_numpy(float) - g[f].to_numpy(float).mean() for f in ("sod", "lat", "lng")}
    kept = []
    for f in ("sod", "lat", "lng"):
        c = cols[f]
        if not (c ** 2).sum() > 0:
            continue
        if kept:
            K = np.column_stack([cols[k] for k in kept])
            resid = c - K @ np.linalg.lstsq(K, c, rcond=None)[0]
        else:
            resid = c
        if (resid ** 2).sum() > 1e-10 * (c ** 2).sum():
            kept.append(f)
    X = np.column_stack([np.ones(len(g))] + [g[k].to_numpy(float) for k in kept])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    slopes = {f: 0.0 for f in ("sod", "lat", "lng")}
    slopes.update(dict(zip(kept, beta[1:])))
    return slopes, beta[0], X @ beta


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slot_regression_matches_numpy(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    rows = models._slot_rows(spark, sf001).toPandas()
    got = {r.slot: r for r in models.slot_regression_job(spark, sf001).collect()}
    assert set(got) == set(rows["slot"].unique())
    for slot, g in rows.groupby("slot"):
        slopes, intercept, pred = _lstsq_rank_rule(g)
        m = got[slot]
        y = g["flux"].to_numpy()
        fit = m.intercept + m.slope_lat * g["lat"] + m.slope_lng * g["lng"] + m.slope_sod * g["sod"]
        # The fitted values are unique even when coefficients are not.
        assert np.allclose(fit, pred, rtol=1e-6, atol=1e-6 * max(1.0, np.abs(y).max()))
        sse = ((y - pred) ** 2).sum()
        sst = ((y - y.mean()) ** 2).sum()
        assert m.n == len(g)
        assert m.rmse == pytest.approx(math.sqrt(sse / len(g)), rel=1e-6, abs=1e-6)
        if sst > 0:
            assert m.r2 == pytest.approx(1 - sse / sst, rel=1e-6, abs=1e-9)
        else:
            assert m.r2 is None


def test_prediction_jobs(spark, sf001):
    stored = {r.slot: r for r in models.load_models(spark, models.store_slot_models(spark, sf001)).collect()}
    pred = models.predict_slot_flux(spark, sf001).toPandas()
    inputs = models._model_rows(spark, sf001).toPandas().set_index("_id")
    assert len(pred) == len(inputs)
    for r in pred.itertuples():
        row = inputs.loc[r._1]
        assert r.slot == row.sod // 900
        m = stored.get(r.slot)
        if m is None:
            assert pd.isna(r.prediction)
        else:
            want = m.intercept + m.slope_lat * row.lat + m.slope_lng * row.lng + m.slope_sod * row.sod
            assert r.prediction == pytest.approx(want, rel=1e-9)
    mse = models.overall_prediction_mse(spark, sf001).first()
    scored = pred.dropna(subset=["prediction"])
    assert mse.n == len(scored)
    assert mse.mse == pytest.approx(((scored.flux - scored.prediction) ** 2).mean(), rel=1e-9)
    grid = models.predict_time_grid(spark, sf001)
    devices = read_table(spark, sf001, "devices").where("lat is not null and lng is not null").count()
    assert grid.count() == devices * 1440
    assert grid.where("slot != floor(sod / 900)").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_laws(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    split = models.train_test_split(spark, sf001)
    n = split.count()
    assert split.select("_id").distinct().count() == n
    n_test = split.where("split = 'test'").count()
    assert abs(n_test - 0.2 * n) <= 5 * math.sqrt(0.16 * n) + 1
    hold = models.holdout_slot_regression(spark, sf001).toPandas()
    per_slot = models._slot_rows(spark, sf001).groupBy("slot").count().toPandas().set_index("slot")["count"]
    for r in hold.itertuples():
        assert r.n_train + r.n_test == per_slot[r.slot]
        if not pd.isna(r.r2_train):
            assert r.r2_train >= -1e-9
    glob = {r.split: r for r in models.global_flux_model(spark, sf001).collect()}
    assert glob["all"].n == glob["train"].n + glob["test"].n
    weighted = (glob["train"].mse * glob["train"].n + glob["test"].mse * glob["test"].n) / glob["all"].n
    assert glob["all"].mse == pytest.approx(weighted, rel=1e-9)
    assert glob["train"].r2 >= -1e-9
    sample = documents.daily_profile_sample(spark, sf001)
    n_rows = documents.daily_flux_profile(spark, sf001).count()
    k = sample.count()
    assert abs(k - 0.01 * n_rows) <= 5 * math.sqrt(0.0099 * n_rows) + 1
    again = {r._id for r in documents.daily_profile_sample(spark, sf001).collect()}
    assert again == {r._id for r in sample.collect()}


def test_gradient_descent_matches_direct_loop(spark, rows):
    g = rows[rows["slot"] == 40]
    y = g["flux"].to_numpy()
    Z = []
    for f in ("lat", "lng", "sod"):
        x = g[f].to_numpy(float)
        sd = x.std(ddof=1) if len(x) > 1 and x.min() != x.max() else 0.0
        Z.append(x / sd if sd > 0 else np.zeros_like(x))
    A = np.column_stack(Z + [np.ones(len(g))])
    for update, step in (("plain", 1e-7), ("ridge", 1e-8), ("lasso", 1e-8)):
        v = np.array([0.0, 0.0, 0.0, 1.0])
        steps = 0
        for i in range(1, 1001):
            e = step / math.sqrt(i)
            grad = A.T @ (A @ v - y) / len(y)
            if update == "plain":
                new = v - e * grad
            elif update == "ridge":
                new = v * (1 - 0.01 * e) - e * grad
            else:
                u = v - e * grad
                new = np.sign(u) * np.maximum(0, np.abs(u) - 0.01 * e)
            done = i >= 2 and np.linalg.norm(new - v) < 0.001 * max(np.linalg.norm(new), 1)
            v, steps = new, i
            if done:
                break
        got = R.fit_gradient_descent(spark.createDataFrame(g), update=update, with_fit=False).first()
        assert got.steps == steps
        assert [got.weight_lat, got.weight_lng, got.weight_sod, got.intercept] == pytest.approx(v.tolist(), rel=1e-7)


def test_partitioned_readings_prune(spark, sf001, capsys):
    counts = {r.sensor_id: r.rows for r in dashboard.partition_readings_by_sensor(spark, sf001).collect()}
    assert sum(counts.values()) == dashboard.clean_dashboard_readings(spark, sf001).count()
    path = table_path(spark, "readings_by_sensor", sf001)
    one = next(iter(counts))
    single = spark.read.parquet(path).where(F.col("sensor_id") == one)
    assert single.count() == counts[one]
    capsys.readouterr()
    single.explain("formatted")
    plan = capsys.readouterr().out
    assert f"PartitionFilters: [isnotnull(sensor_id" in plan and f"(sensor_id#" in plan


def test_repair_then_repair_again_changes_nothing(spark, sf001):
    win = mirror.repair_mirror(spark, sf001)
    for name in ("primary_repaired", "backup_repaired"):
        repaired = spark.read.parquet(table_path(spark, name, sf001))
        assert repaired.count() == win.count()
        from luxlake.operators.mirror import patch_for
        assert patch_for(repaired, win).count() == 0


def _scaled(g):
    Z = []
    for f in ("lat", "lng", "sod"):
        x = g[f].to_numpy(float)
        sd = x.std(ddof=1) if len(x) > 1 and x.min() != x.max() else 0.0
        Z.append(x / sd if sd > 0 else np.zeros_like(x))
    return np.column_stack(Z)


def test_penalised_fits_on_real_slots(spark, sf001, rows):
    ridge = {r.slot: r for r in models.fit_slot_ridge(spark, sf001).collect()}
    lasso = {r.slot: r for r in models.fit_slot_lasso(spark, sf001).collect()}
    rng = np.random.default_rng(11)
    for slot, g in list(rows.groupby("slot"))[::7]:
        y = g["flux"].to_numpy()
        n = len(y)
        Z = _scaled(g)
        Zc, yc = Z - Z.mean(0), y - y.mean()
        w = np.linalg.solve(Zc.T @ Zc / n + 0.01 * np.eye(3), Zc.T @ yc / n)
        w[Z.std(0) == 0] = 0.0
        r = ridge[slot]
        assert [r.weight_lat, r.weight_lng, r.weight_sod] == pytest.approx(w.tolist(), rel=1e-6, abs=1e-6)
        assert r.intercept == pytest.approx(y.mean() - Z.mean(0) @ w, rel=1e-9, abs=1e-6)
        l = lasso[slot]
        wl = np.array([l.weight_lat, l.weight_lng, l.weight_sod])

        def objective(v):
            b = y.mean() - Z.mean(0) @ v
            return ((y - b - Z @ v) ** 2).sum() / (2 * n) + 0.01 * np.abs(v).sum()

        assert l.objective == pytest.approx(objective(wl), rel=1e-9, abs=1e-6)
        for _ in range(50):
            assert objective(wl + rng.normal(0, 1e-2, 3)) >= l.objective - 1e-6
