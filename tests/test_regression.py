import numpy as np
import pytest
from pyspark.sql import functions as F

from luxlake.operators import regression as R
from luxlake.operators.slots import assign_slots

ROWS = [(100, 210.0), (200, 410.0), (300, 610.0), (1000, 1.0), (1100, 3.0), (1200, 2.0), (1300, 4.0),
        (0, 5.0), (900, 5.0), (86399, 7.0)]


def _rows(spark):
    df = spark.createDataFrame([(s, f, 34.6775, -82.8374) for s, f in ROWS], "sod int, flux double, lat double, lng double")
    return assign_slots(df)


def test_slot_ols_example_samples(spark):
    rows = _rows(spark)
    models = R.fit_ols(rows)
    metrics = R.evaluate(R.predict(rows, models))
    m = {r.slot: r for r in models.join(metrics.select("slot", "r2", "rmse", "mse"), "slot").collect()}
    assert sorted(m) == [0, 1, 95]
    assert m[0].slope_sod == pytest.approx(2.0) and m[0].intercept == pytest.approx(10.0)
    assert m[0].slope_lat == 0.0 and m[0].slope_lng == 0.0
    assert m[0].r2 == pytest.approx(1.0) and m[0].rmse == pytest.approx(0.0, abs=1e-6)
    assert m[1].slope_sod == pytest.approx(0.008) and m[1].intercept == pytest.approx(-6.7)
    assert m[1].r2 == pytest.approx(0.64) and m[1].mse == pytest.approx(0.45)
    assert m[95].slope_sod == 0.0 and m[95].intercept == 7.0 and m[95].r2 is None and m[95].rmse == 0.0
    scored = R.predict(spark.createDataFrame([(1900, 1.0, 34.6775, -82.8374)], "sod int, flux double, lat double, lng double")
                       .withColumn("slot", F.lit(2)), models)
    assert scored.first().prediction is None


def test_gradient_descent_example_samples(spark):
    rows = _rows(spark).where("slot = 0")
    gd = R.fit_gradient_descent(rows).first()
    assert gd.steps == 2
    assert gd.weight_sod == pytest.approx(1.624027213e-4, rel=1e-8)
    assert gd.intercept == pytest.approx(1.000069821, rel=1e-8)
    assert gd.r2 == pytest.approx(-6.273024, rel=1e-6)
    assert gd.rmse == pytest.approx(440.394483, rel=1e-6)


def test_ols_matches_lstsq_with_collinear_positions(spark):
    rng = np.random.default_rng(7)
    n = 300
    sites = np.array([[41.0, -96.0], [41.2, -96.3]])
    pick = rng.integers(0, 2, n)
    sod = rng.integers(1, 899, n)
    flux = 3.0 * sod + 50 * pick + rng.normal(0, 5, n)
    df = spark.createDataFrame([(int(s), float(f), float(sites[p][0]), float(sites[p][1]))
                                for s, f, p in zip(sod, flux, pick)], "sod int, flux double, lat double, lng double")
    m = R.fit_ols(assign_slots(df)).first()
    assert m.slope_lng == 0.0
    X = np.column_stack([sod, sites[pick][:, 0], np.ones(n)])
    beta = np.linalg.lstsq(X, flux, rcond=None)[0]
    assert m.slope_sod == pytest.approx(beta[0], rel=1e-9)
    assert m.slope_lat == pytest.approx(beta[1], rel=1e-7)


def test_ridge_and_lasso_optimality(spark):
    rng = np.random.default_rng(3)
    n = 200
    sod = rng.integers(1, 899, n).astype(float)
    lat = rng.choice([41.0, 41.1, 41.3], n)
    lng = rng.normal(-96, 0.1, n)
    flux = 0.5 * sod + 30 * lat - 10 * lng + rng.normal(0, 20, n)
    df = spark.createDataFrame(list(zip(sod.astype(int).tolist(), flux.tolist(), lat.tolist(), lng.tolist())),
                               "sod int, flux double, lat double, lng double")
    rows = assign_slots(df)
    Z = np.column_stack([lat / lat.std(ddof=1), lng / lng.std(ddof=1), sod / sod.std(ddof=1)])
    ridge = R.fit_ridge(rows, reg=0.01).first()
    Zc, yc = Z - Z.mean(0), flux - flux.mean()
    w = np.linalg.solve(Zc.T @ Zc / n + 0.01 * np.eye(3), Zc.T @ yc / n)
    assert [ridge.weight_lat, ridge.weight_lng, ridge.weight_sod] == pytest.approx(w.tolist(), rel=1e-7)

    lasso = R.fit_lasso(rows, reg=0.01).first()
    wl = np.array([lasso.weight_lat, lasso.weight_lng, lasso.weight_sod])

    def objective(w, b):
        return ((flux - b - Z @ w) ** 2).sum() / (2 * n) + 0.01 * np.abs(w).sum()

    assert lasso.objective == pytest.approx(objective(wl, lasso.intercept), rel=1e-9)
    for _ in range(200):
        trial = wl + rng.normal(0, 1e-3, 3)
        assert objective(trial, flux.mean() - Z.mean(0) @ trial) >= lasso.objective - 1e-9


def test_split_is_stable_and_complete(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("_id"))
    a = R.train_test_split(df, seed=1234)
    b = R.train_test_split(df.repartition(7).orderBy(F.rand()), seed=1234)
    c = R.train_test_split(df, seed=99)
    ja = {r._id: r.split for r in a.collect()}
    assert ja == {r._id: r.split for r in b.collect()}
    assert ja != {r._id: r.split for r in c.collect()}
    n_test = sum(v == "test" for v in ja.values())
    assert abs(n_test - 1000) <= 5 * (0.16 * 5000) ** 0.5 + 1


def test_training_frame_feeds_pyspark_ml(spark):
    from pyspark.ml.regression import LinearRegression
    rows = _rows(spark).where("slot = 0")
    frame = R.training_frame(rows, "flux", ("sod",))
    assert frame.columns == ["label", "features"]
    model = LinearRegression(regParam=0.0).fit(frame)
    assert model.coefficients[0] == pytest.approx(2.0) and model.intercept == pytest.approx(10.0)
