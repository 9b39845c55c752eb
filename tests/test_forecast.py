"""Backtests, step sizes and the job chain against plain refits; rows made up here are for the tests only."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from luxlake.operators import regression as R
from luxlake.operators.ordering import order_statistics, share_rank
from luxlake.operators.slots import slot_of
from luxlake.plans import models
from luxlake.session import table_path


def test_backtest_equals_refitting_every_week(spark, odd_dir):
    found = {r.week_start: r for r in models.weekly_forecast_backtest(spark, odd_dir).collect()}
    rows = models._model_rows(spark, odd_dir).withColumn("slot", slot_of("sod")).withColumn("week", F.to_date(F.date_trunc("week", "ts"))).cache()
    pdf = rows.toPandas()
    assert {w: r.n for w, r in found.items()} == pdf.groupby("week").size().to_dict()
    for week in sorted(found)[1::4]:
        fitted = R.fit_ols(rows.where((F.col("week") < F.lit(week)) & (F.col("sod") % 900 != 0))).toPandas().set_index("slot")
        earlier = pdf[(pdf["week"] < week) & (pdf["sod"] % 900 != 0)].groupby("slot")["flux"].mean()
        now = pdf[(pdf["week"] == week) & pdf["slot"].isin(fitted.index)]
        m = fitted.loc[now["slot"]].reset_index(drop=True)
        x = now[["lat", "lng", "sod"]].reset_index(drop=True)
        error = now["flux"].to_numpy() - (m["intercept"] + m["slope_lat"] * x["lat"] + m["slope_lng"] * x["lng"] + m["slope_sod"] * x["sod"]).to_numpy()
        plain = now["flux"].to_numpy() - earlier.loc[now["slot"]].to_numpy()
        r = found[week]
        assert r.scored == len(now)
        if r.scored:
            want = [np.sqrt((error ** 2).mean()), np.sqrt((plain ** 2).mean()), np.median(abs(error)), np.median(abs(plain))]
            assert [r.rmse, r.baseline_rmse, r.median_error, r.baseline_median_error] == pytest.approx(want, rel=1e-6)


def _descend(x, y, size):
    """Gradient descent over the rows themselves; the error and number of steps, or None once an error is above the first."""
    v, steps = np.r_[np.zeros(x.shape[1] - 1), 1.0], 0
    error = lambda v: math.sqrt(((x @ v - y) ** 2).mean())
    first = error(v)
    for i in range(1, 1001):
        new = v - size / math.sqrt(i) * (x.T @ (x @ v - y)) / len(y)
        moved, v, steps = np.linalg.norm(new - v), new, i
        if not error(v) <= first:
            return None
        if i > 1 and moved < 0.001 * max(np.linalg.norm(v), 1):
            break
    return error(v), steps


def test_tuned_steps_equal_trying_each_on_the_rows(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"slot": np.repeat([1, 2, 3], 40), "lat": rng.choice([41.0, 41.3], 120), "lng": -96.0, "sod": rng.integers(900, 1799, 120).astype(float)})
    pdf["flux"] = pdf["sod"] * pdf["slot"] * 0.5 + rng.normal(0, 20, 120)
    pdf.loc[pdf["slot"] == 3, "flux"] = 1.0  # the start is already best there
    found = {r.slot: r for r in R.tune_gradient_descent(spark.createDataFrame(pdf)).collect()}
    for slot, rows in pdf.groupby("slot"):
        x = np.column_stack([(rows[f] / rows[f].std() if rows[f].nunique() > 1 else rows[f] * 0) for f in R.FEATURES] + [np.ones(len(rows))])
        tried = [(_descend(x, rows["flux"].to_numpy(), 10.0 ** -k), 10.0 ** -k) for k in range(13, 0, -1)]
        (error, steps), size = min((t for t in tried if t[0]), key=lambda t: t[0][0])
        assert found[slot].rmse == pytest.approx(error, rel=1e-6, abs=1e-6)
        if slot != 3:
            assert (found[slot].step_size, found[slot].steps) == (size, steps)


def test_order_statistics_are_exact(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"k": rng.choice([1, 1, 1, 2, 3], 500), "v": rng.integers(0, 50, 500) / 4})
    pdf.loc[len(pdf)] = [9, 1.5]
    found = order_statistics(spark.createDataFrame(pdf), "k", "v", {"half": share_rank(50), "most": share_rank(95), "all": lambda n: n}).collect()
    for r in found:
        v = np.sort(pdf[pdf["k"] == r.k]["v"])
        at = lambda share: v[(np.arange(1, len(v) + 1) * 100 >= share * len(v)).argmax()]
        assert (r.n, r.half, r.most, r["all"]) == (len(v), at(50), at(95), v[-1])
    assert len(found) == 4


def test_stored_models_follow_changed_documents(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/doc_store.parquet", tmp_path / "doc_store.parquet")
    (tmp_path / "doc_store.parquet").chmod(0o644)
    folder = str(tmp_path)
    fitted = lambda: {r.slot: r.n for r in models._stored_models(spark, folder).collect()}
    marks = lambda: spark.read.parquet(table_path(spark, "slot_models", folder)).select("fitted_on").distinct().collect()
    before, mark = fitted(), marks()
    assert fitted() == before and marks() == mark
    kept = spark.read.parquet(f"{odd_dir}/doc_store.parquet").toPandas().iloc[:900]
    kept.to_parquet(tmp_path / "doc_store.parquet")
    spark.catalog.clearCache()
    assert sum(fitted().values()) < sum(before.values()) and marks() != mark
