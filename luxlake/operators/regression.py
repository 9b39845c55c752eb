"""Least-squares light models, one per group (normally per slot of the day).

Fitting takes one pass over the rows: a single ``groupBy`` collects, per
group, the count, means and centred (co)variances of the label and
features.  Spark merges these moments stably across partitions, so a busy
group is combined map-side and never lands in one task.  Each group's model
is then solved from its moments row in ``mapInPandas`` with NumPy: a few
numbers per group, never the readings themselves.

Supported fits:

* ordinary least squares with a rank rule (features taken in elimination
  order; one with no variance, or that is a linear combination of the
  intercept and earlier kept features, gets weight 0);
* ridge and lasso on features scaled by their sample sd, solved exactly;
* early-stopped full-batch gradient descent (plain, ridge and lasso
  updates), computed step by step from the same moments, so models
  produced that way can be reproduced exactly.

Metrics are computed in a second pass over the rows with the models joined
back, so a perfect fit reports exactly zero error.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Model features in output order, and the order in which the rank rule
# eliminates them.
FEATURES = ("lat", "lng", "sod")
ELIMINATION_ORDER = ("sod", "lat", "lng")

# Relative residual variance below which a feature counts as a linear
# combination of the intercept and earlier kept features.
RANK_TOLERANCE = 1e-10

# Settings of the early-stopped gradient-descent fits.
GD_ITERATIONS = 1000
GD_STEP = 1e-7
GD_PENALISED_STEP = 1e-8
GD_REG = 0.01
GD_TOLERANCE = 1e-3


def _c(a: str, b: str) -> str:
    return f"c__{a}__{b}"


def moments(df: DataFrame, label: str = "flux", features=FEATURES, by=("slot",), bounds: bool = False) -> DataFrame:
    """Per group: n, means, centred (co)variances and constancy flags.

    Columns: ``by...``, ``n``, ``m__<x>``, ``k__<x>`` (true when constant),
    ``c__<a>__<b>`` (population covariance) for the label ``y`` and features.
    With ``bounds`` also ``lo__<x>`` and ``hi__<x>``, so that groups can be merged.
    Rows whose label and features are NULL add nothing.
    """
    names = ["y"] + list(features)
    cols = {"y": F.col(label)}
    cols.update({f: F.col(f) for f in features})
    aggs = [F.count(cols["y"]).alias("n")]
    for a in names:
        if bounds:
            aggs += [F.min(cols[a]).alias(f"lo__{a}"), F.max(cols[a]).alias(f"hi__{a}")]
        aggs.append(F.avg(cols[a]).alias(f"m__{a}"))
        aggs.append((F.min(cols[a]) == F.max(cols[a])).alias(f"k__{a}"))
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.covar_pop(cols[a], cols[b]).alias(_c(a, b)))
    return df.groupBy(*by).agg(*aggs)


def _moment_arrays(pdf: pd.DataFrame, features):
    """Unpack moment rows into NumPy arrays (G groups, k features)."""
    k = len(features)
    n = pdf["n"].to_numpy(dtype=float)
    m_y = pdf["m__y"].to_numpy(dtype=float)
    m_x = np.stack([pdf[f"m__{f}"].to_numpy(dtype=float) for f in features], axis=1)
    const = np.stack([pdf[f"k__{f}"].fillna(True).to_numpy(dtype=bool) for f in features], axis=1)
    const_y = pdf["k__y"].fillna(True).to_numpy(dtype=bool)
    S = np.zeros((len(pdf), k, k))
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            key = _c(a, b) if i <= j else _c(b, a)
            S[:, i, j] = pdf[key].to_numpy(dtype=float)
    s = np.stack([pdf[_c("y", f)].to_numpy(dtype=float) for f in features], axis=1)
    v_y = pdf[_c("y", "y")].to_numpy(dtype=float)
    # A constant feature has exactly zero (co)variance.
    S[np.broadcast_to(const[:, :, None], S.shape)] = 0.0
    S[np.broadcast_to(const[:, None, :], S.shape)] = 0.0
    s[const] = 0.0
    return n, m_y, m_x, const, const_y, S, s, v_y


def _ols_weights(S, s, const, order_idx):
    """Rank-revealing least squares on one group's centred moments."""
    k = S.shape[0]
    kept = []
    for j in order_idx:
        if const[j] or not S[j, j] > 0:
            continue
        if kept:
            sk = S[np.ix_(kept, [j])][:, 0]
            resid = S[j, j] - sk @ np.linalg.solve(S[np.ix_(kept, kept)], sk)
        else:
            resid = S[j, j]
        if resid > RANK_TOLERANCE * S[j, j]:
            kept.append(j)
    w = np.zeros(k)
    if kept:
        w[kept] = np.linalg.solve(S[np.ix_(kept, kept)], s[kept])
    return w


def _model_schema(by_fields, features, extra=()):
    fields = list(by_fields) + [T.StructField("n", T.LongType())]
    fields += [T.StructField(f"slope_{f}", T.DoubleType()) for f in features]
    fields += [T.StructField("intercept", T.DoubleType())]
    fields += [T.StructField(e, T.DoubleType()) for e in extra]
    return T.StructType(fields)


def fit_ols(df: DataFrame, label: str = "flux", features=FEATURES, by=("slot",),
            order=ELIMINATION_ORDER) -> DataFrame:
    """One least-squares model per group: ``by...``, n, slope_<f>..., intercept."""
    features = tuple(features)
    order_idx = [features.index(f) for f in order if f in features]
    mom = moments(df, label, features, by)
    by_fields = [mom.schema[b] for b in by]
    schema = _model_schema(by_fields, features)

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n, m_y, m_x, const, _, S, s, _ = _moment_arrays(pdf, features)
            out = pdf[list(by)].copy()
            out["n"] = pdf["n"].astype("int64")
            W = np.zeros((len(pdf), len(features)))
            for g in range(len(pdf)):
                W[g] = _ols_weights(S[g], s[g], const[g], order_idx)
            for i, f in enumerate(features):
                out[f"slope_{f}"] = W[:, i]
            out["intercept"] = m_y - np.einsum("gi,gi->g", W, m_x)
            yield out

    return mom.mapInPandas(solve, schema)


def merge_moments(parts: pd.DataFrame, features=FEATURES) -> pd.DataFrame:
    """Moments of all rows of parts 0..i for each part i, from ``moments(..., bounds=True)`` of disjoint parts in order."""
    names = ["y"] + list(features)
    mean, total, square = np.zeros(len(names)), 0.0, np.zeros((len(names), len(names)))
    low, high, rows = np.full(len(names), np.inf), np.full(len(names), -np.inf), []
    for part in parts.to_dict("records"):
        n = float(part["n"])
        if n:
            away = np.array([part[f"m__{a}"] for a in names]) - mean
            own = np.array([[part[_c(*sorted((a, b), key=names.index))] for b in names] for a in names])
            square = square + n * own + np.outer(away, away) * total * n / (total + n)
            mean, total = mean + away * n / (total + n), total + n
            low = np.minimum(low, [part[f"lo__{a}"] for a in names])
            high = np.maximum(high, [part[f"hi__{a}"] for a in names])
        row = {"n": int(total)} | {f"m__{a}": m for a, m in zip(names, mean)} | {f"k__{a}": l >= h for a, l, h in zip(names, low, high)}
        rows.append(row | {_c(a, b): square[i, j] / max(total, 1) for i, a in enumerate(names) for j, b in enumerate(names) if i <= j})
    return pd.DataFrame(rows)


def fit_on_earlier(df: DataFrame, time: str, label: str = "flux", features=FEATURES, by=("slot",), order=ELIMINATION_ORDER) -> DataFrame:
    """For each group and value of ``time``: the least-squares model of the group's rows with smaller values.

    One pass collects the moments of each group and time; a group's are then added up in order, so a model costs the same however
    long its history is. Columns: ``by...``, ``time``, n, slope_<f>..., intercept, mean (of the label). Groups
    without earlier rows have no model. Rows whose label and features are NULL only ask for a model.
    """
    features = tuple(features)
    order_idx = [features.index(f) for f in order if f in features]
    mom = moments(df, label, features, (*by, time), bounds=True)
    schema = _model_schema([mom.schema[b] for b in (*by, time)], features, ("mean",))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time, ignore_index=True)
        before = merge_moments(pdf, features).iloc[:-1]
        n, m_y, m_x, const, _, S, s, _ = _moment_arrays(before, features)
        W = np.array([_ols_weights(*g, order_idx) for g in zip(S, s, const)]).reshape(len(before), len(features))
        out = pdf.loc[1:, [*by, time]].reset_index(drop=True).assign(n=before["n"], **{f"slope_{f}": W[:, i] for i, f in enumerate(features)})
        return out.assign(intercept=m_y - (W * m_x).sum(axis=1), mean=m_y)[before["n"] > 0]

    return mom.groupBy(*by).applyInPandas(fit, schema)


def predict(df: DataFrame, models: DataFrame, features=FEATURES, by=("slot",),
            broadcast_models: bool = True, out: str = "prediction") -> DataFrame:
    """Score rows with their group's model; NULL when the group has no model.

    ``broadcast_models`` is for model tables whose size is bounded by the
    key space (96 slots); per-sensor model tables grow with the fleet and are
    joined normally.
    """
    m = models.select(*by, *[F.col(f"slope_{f}").alias(f"_w_{f}") for f in features],
                      F.col("intercept").alias("_b"))
    if broadcast_models:
        m = F.broadcast(m)
    pred = F.col("_b")
    for f in features:
        pred = pred + F.col(f"_w_{f}") * F.col(f)
    scored = df.join(m, list(by), "left").withColumn(out, pred)
    return scored.drop("_b", *[f"_w_{f}" for f in features])


def evaluate(scored: DataFrame, by=("slot",), label: str = "flux",
             prediction: str = "prediction") -> DataFrame:
    """Per group: n, sse, r2 = 1 - SSE/SST (NULL when SST = 0), rmse, mse."""
    err = F.col(label) - F.col(prediction)
    agg = scored.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(label).alias("_vy"),
        (F.min(label) == F.max(label)).alias("_ky"))
    sst = F.col("n") * F.col("_vy")
    return (agg.withColumn("r2", F.when(~F.col("_ky") & (sst > 0), 1 - F.col("sse") / sst))
               .withColumn("mse", F.col("sse") / F.col("n"))
               .withColumn("rmse", F.sqrt(F.col("mse")))
               .drop("_vy", "_ky"))


def fit_line(df: DataFrame, x: str = "sod", y: str = "flux", by=("slot",)) -> DataFrame:
    """Least-squares line per group in Column arithmetic: n, slope, intercept.

    The slope is 0 and the intercept the mean when x does not vary.
    """
    agg = df.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
        (F.min(x) == F.max(x)).alias("_kx"))
    slope = F.when(F.col("_kx") | (F.col("_vx") <= 0), F.lit(0.0)).otherwise(F.col("_cxy") / F.col("_vx"))
    return (agg.withColumn("slope", slope)
               .withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
               .select(*by, "n", "slope", "intercept"))


def line_with_metrics(df: DataFrame, x: str = "sod", y: str = "flux", by=("slot",),
                      broadcast_models: bool = True) -> DataFrame:
    """Per group: n, slope, intercept, r2, rmse of a least-squares line."""
    lines = fit_line(df, x, y, by)
    m = lines.select(*by, F.col("slope").alias("_s"), F.col("intercept").alias("_i"))
    if broadcast_models:
        m = F.broadcast(m)
    scored = df.join(m, list(by)).withColumn("prediction", F.col("_i") + F.col("_s") * F.col(x))
    metrics = evaluate(scored, by, y).select(*by, "r2", "rmse")
    return lines.join(metrics, list(by)).select(*by, "n", "slope", "intercept", "r2", "rmse")


# ---------------------------------------------------------------- scaled fits

def _scaled_moments(pdf, features):
    """Moments of features divided by their sample sd (0 for constant or n = 1)."""
    n, m_y, m_x, const, const_y, S, s, v_y = _moment_arrays(pdf, features)
    var_samp = np.where(n[:, None] > 1, np.diagonal(S, axis1=1, axis2=2) * n[:, None]
                        / np.maximum(n[:, None] - 1, 1), 0.0)
    sd = np.sqrt(np.maximum(var_samp, 0.0))
    sd[const] = 0.0
    inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    Sz = S * inv[:, :, None] * inv[:, None, :]
    sz = s * inv
    mz = m_x * inv
    return n, m_y, mz, sd, inv, Sz, sz, v_y, const_y


def _scaled_schema(by_fields, features, extra):
    fields = list(by_fields) + [T.StructField("n", T.LongType())]
    fields += [T.StructField(f"weight_{f}", T.DoubleType()) for f in features]
    fields += [T.StructField("intercept", T.DoubleType())]
    fields += [T.StructField(name, typ) for name, typ in extra]
    return T.StructType(fields)


def feature_scales(df: DataFrame, features=FEATURES, by=("slot",)) -> DataFrame:
    """Per group: n and scale_<f> = sample sd of f (exactly 0 when constant or n = 1)."""
    aggs = [F.count("*").alias("n")]
    for f in features:
        aggs.append(F.when((F.count(f) > 1) & (F.min(f) != F.max(f)), F.stddev_samp(f))
                    .otherwise(F.lit(0.0)).alias(f"scale_{f}"))
    return df.groupBy(*by).agg(*aggs)


def fit_ridge(df: DataFrame, label: str = "flux", features=FEATURES, by=("slot",),
              reg: float = GD_REG) -> DataFrame:
    """Exact ridge per group on sd-scaled features; the intercept is not penalised.

    Minimises (1/2n) * sum (y - b - w.z)^2 + reg/2 * |w|^2.
    """
    features = tuple(features)
    mom = moments(df, label, features, by)
    schema = _scaled_schema([mom.schema[b] for b in by], features, [])

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n, m_y, mz, sd, inv, Sz, sz, _, _ = _scaled_moments(pdf, features)
            k = len(features)
            W = np.linalg.solve(Sz + reg * np.eye(k)[None], sz[:, :, None])[:, :, 0]
            W[inv == 0] = 0.0
            out = pdf[list(by)].copy()
            out["n"] = pdf["n"].astype("int64")
            for i, f in enumerate(features):
                out[f"weight_{f}"] = W[:, i]
            out["intercept"] = m_y - np.einsum("gi,gi->g", W, mz)
            yield out

    return mom.mapInPandas(solve, schema)


def _lasso_exact(Sz, sz, reg, active):
    """Exact minimiser of 1/2 w'Sw - s'w + reg*|w|_1 over a few features.

    Every sign pattern (negative, zero, positive per feature) is a face of
    the problem; on each face the objective is quadratic, so its minimiser
    solves a small linear system.  The best sign-consistent solution over
    all faces is the global minimum (any of several when features are
    collinear).
    """
    k = len(sz)
    idx = [j for j in range(k) if active[j] and Sz[j, j] > 0]
    best_w, best_obj = np.zeros(k), 0.0
    for pattern in itertools.product((-1, 0, 1), repeat=len(idx)):
        on = [j for j, p in zip(idx, pattern) if p != 0]
        if not on:
            continue
        sign = np.array([p for p in pattern if p != 0], dtype=float)
        A = Sz[np.ix_(on, on)]
        rhs = sz[on] - reg * sign
        sol = np.linalg.lstsq(A, rhs, rcond=None)[0]
        if np.any(sol * sign <= 0):
            continue
        w = np.zeros(k)
        w[on] = sol
        obj = 0.5 * w @ Sz @ w - w @ sz + reg * np.abs(w).sum()
        if obj < best_obj:
            best_w, best_obj = w, obj
    return best_w


def fit_lasso(df: DataFrame, label: str = "flux", features=FEATURES, by=("slot",),
              reg: float = GD_REG) -> DataFrame:
    """Exact lasso per group on sd-scaled features, with its objective value.

    Minimises J = (1/2n) * sum (y - b - w.z)^2 + reg * |w|_1; b is free.
    """
    features = tuple(features)
    mom = moments(df, label, features, by)
    schema = _scaled_schema([mom.schema[b] for b in by], features,
                            [("objective", T.DoubleType())])

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n, m_y, mz, sd, inv, Sz, sz, v_y, _ = _scaled_moments(pdf, features)
            W = np.zeros((len(pdf), len(features)))
            obj = np.zeros(len(pdf))
            for g in range(len(pdf)):
                w = _lasso_exact(Sz[g], sz[g], reg, inv[g] > 0)
                W[g] = w
                obj[g] = 0.5 * (v_y[g] - 2 * w @ sz[g] + w @ Sz[g] @ w) + reg * np.abs(w).sum()
            out = pdf[list(by)].copy()
            out["n"] = pdf["n"].astype("int64")
            for i, f in enumerate(features):
                out[f"weight_{f}"] = W[:, i]
            out["intercept"] = m_y - np.einsum("gi,gi->g", W, mz)
            out["objective"] = obj
            yield out

    return mom.mapInPandas(solve, schema)


def _design_moments(m_y, mz, Sz, sz):
    """Uncentred moments of (z, 1), and of (z, 1) with y, for each group."""
    G, k = mz.shape
    Gm, c = np.ones((G, k + 1, k + 1)), np.zeros((G, k + 1))
    Gm[:, :k, :k] = Sz + mz[:, :, None] * mz[:, None, :]
    Gm[:, :k, k] = Gm[:, k, :k] = mz
    c[:, :k], c[:, k] = sz + mz * m_y[:, None], m_y
    return Gm, c


def gradient_descent(Gm, c, update: str = "plain", step: float = GD_STEP, reg: float = GD_REG,
                     iterations: int = GD_ITERATIONS, tol: float = GD_TOLERANCE):
    """Early-stopped full-batch gradient descent for many groups at once.

    ``Gm`` (G, p, p) and ``c`` (G, p) are the uncentred moments of the
    design (scaled features plus a column of ones) so the gradient is
    ``Gm v - c``.  The start is weights 0 and intercept 1; step i has size
    ``step / sqrt(i)``; from step 2 on a group stops after a step whose
    change has norm below ``tol * max(norm(v), 1)``.  Returns (v, steps).
    """
    G, p = c.shape
    v = np.zeros((G, p))
    v[:, -1] = 1.0
    steps = np.zeros(G, dtype=np.int32)
    active = np.ones(G, dtype=bool)
    with np.errstate(over="ignore", invalid="ignore"):
        return _descend(Gm, c, v, steps, active, update, step, reg, iterations, tol)


def _descend(Gm, c, v, steps, active, update, step, reg, iterations, tol, watch=None):
    for i in range(1, iterations + 1):
        if not active.any():
            break
        e = step / math.sqrt(i)
        g = np.einsum("gij,gj->gi", Gm, v) - c
        if update == "plain":
            new = v - e * g
        elif update == "ridge":
            new = v * (1.0 - reg * e) - e * g
        elif update == "lasso":
            u = v - e * g
            new = np.sign(u) * np.maximum(0.0, np.abs(u) - reg * e)
        else:
            raise ValueError(f"unknown update {update!r}")
        diff = np.linalg.norm(new - v, axis=1)
        norm = np.linalg.norm(new, axis=1)
        v = np.where(active[:, None], new, v)
        steps = np.where(active, i, steps)
        if watch:
            watch(v)
        if i >= 2:
            active = active & ~(diff < tol * np.maximum(norm, 1.0))
    return v, steps


def tune_gradient_descent(df: DataFrame, steps=tuple(10.0 ** -k for k in range(13, 0, -1)), label: str = "flux", features=FEATURES,
                          by=("slot",)) -> DataFrame:
    """Per group the step size of ``steps`` with which early-stopped gradient descent ends nearest to the labels.

    Columns: ``by...``, n, step_size, steps, rmse. A step size fails if any of its steps leaves a greater error than the start, or none that
    is finite. The smallest of equally good ones wins; the three are NULL where all fail. All are tried at once on each group's moments.
    """
    features = tuple(features)
    mom = moments(df, label, features, by)
    schema = T.StructType([mom.schema[b] for b in by] + [T.StructField("n", T.LongType()), T.StructField("step_size", T.DoubleType()),
                                                        T.StructField("steps", T.IntegerType()), T.StructField("rmse", T.DoubleType())])

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            _, m_y, mz, _, _, Sz, sz, v_y, _ = _scaled_moments(pdf, features)
            Gm, c = _design_moments(m_y, mz, Sz, sz)

            def error(v):
                w, off = v[:, :-1], m_y - v[:, -1] - (v[:, :-1] * mz).sum(axis=1)
                return np.maximum(v_y - 2 * (w * sz).sum(axis=1) + np.einsum("gi,gij,gj->g", w, Sz, w), 0) + off * off

            start = np.zeros(c.shape)
            start[:, -1] = 1.0
            most, tried = error(start), []
            for size in steps:
                good = np.ones(len(pdf), dtype=bool)

                def watch(v):
                    now = error(v)
                    good[~(np.isfinite(now) & (now <= most))] = False

                with np.errstate(over="ignore", invalid="ignore"):
                    v, taken = _descend(Gm, c, start.copy(), np.zeros(len(pdf), dtype=np.int32), np.ones(len(pdf), dtype=bool), "plain", size, 0.0,
                                        GD_ITERATIONS, GD_TOLERANCE, watch)
                    tried.append((np.where(good, error(v), np.inf), taken))
            errors = np.array([e for e, _ in tried])
            best = errors.argmin(axis=0)
            least, taken = errors.min(axis=0), np.array([t for _, t in tried])[best, np.arange(len(pdf))]
            found = np.isfinite(least)
            out = pdf[[*by, "n"]].copy()
            out["step_size"] = np.where(found, np.array(steps)[best], np.nan)
            out["steps"] = pd.array(np.where(found, taken, 0), dtype="Int32")
            out.loc[~found, "steps"] = pd.NA
            out["rmse"] = np.where(found, np.sqrt(least), np.nan)
            yield out

    null = lambda name: F.when(~F.isnan(name), F.col(name)).alias(name)
    return mom.mapInPandas(solve, schema).select(*by, "n", null("step_size"), "steps", null("rmse"))


def fit_gradient_descent(df: DataFrame, label: str = "flux", features=FEATURES, by=("slot",),
                         update: str = "plain", step: float = None, reg: float = GD_REG,
                         iterations: int = GD_ITERATIONS, with_fit: bool = True) -> DataFrame:
    """Per-group models exactly as the early-stopped gradient descent yields them.

    Features are divided by their sample sd in the group.  With ``with_fit``
    the in-sample r2 and rmse of the returned model are added; they follow
    from the same moments: SSE/n = E[y^2] - 2 v.c + v'Gv.
    """
    features = tuple(features)
    if step is None:
        step = GD_STEP if update == "plain" else GD_PENALISED_STEP
    mom = moments(df, label, features, by)
    extra = [("steps", T.IntegerType())]
    if with_fit:
        extra += [("r2", T.DoubleType()), ("rmse", T.DoubleType())]
    schema = _scaled_schema([mom.schema[b] for b in by], features, extra)

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n, m_y, mz, sd, inv, Sz, sz, v_y, const_y = _scaled_moments(pdf, features)
            k = mz.shape[1]
            Gm, c = _design_moments(m_y, mz, Sz, sz)
            v, steps = gradient_descent(Gm, c, update, step, reg, iterations)
            out = pdf[list(by)].copy()
            out["n"] = pdf["n"].astype("int64")
            for i, f in enumerate(features):
                out[f"weight_{f}"] = v[:, i]
            out["intercept"] = v[:, k]
            out["steps"] = steps.astype("int32")
            if with_fit:
                Eyy = v_y + m_y * m_y
                mse = Eyy - 2 * np.einsum("gi,gi->g", v, c) + np.einsum("gi,gij,gj->g", v, Gm, v)
                mse = np.maximum(mse, 0.0)
                sst = v_y
                r2 = np.where(~const_y & (sst > 0), 1.0 - mse / np.where(sst > 0, sst, 1.0), np.nan)
                out["r2"] = r2
                out["rmse"] = np.sqrt(mse)
            yield out

    result = mom.mapInPandas(solve, schema)
    if with_fit:
        result = result.withColumn("r2", F.when(~F.isnan("r2"), F.col("r2")))
    return result


def training_frame(df: DataFrame, label: str = "flux", features=FEATURES) -> DataFrame:
    """Rows as (label, features vector) for ``pyspark.ml`` estimators.

    Label and features stay in one row, so nothing is zipped back together;
    features are addressed by name, in the order given.
    """
    from pyspark.ml.feature import VectorAssembler
    assembled = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="skip").transform(df)
    return assembled.select(F.col(label).alias("label"), "features")


# ---------------------------------------------------------------- splits

def split_fraction(key, seed: int):
    """A number in [0, 1) fixed by ``key`` and ``seed`` alone.

    It does not depend on partitioning, order or other rows, unlike
    ``randomSplit``; another seed gives an independent draw.
    """
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(k, F.lit(seed))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def train_test_split(df: DataFrame, key: str = "_id", weights=(0.8, 0.2), seed: int = 1234,
                     labels=("train", "test")) -> DataFrame:
    """Add ``split``: 'train' or 'test' by a seeded hash of ``key``."""
    total = float(sum(weights))
    cut = weights[0] / total
    return df.withColumn("split", F.when(split_fraction(key, seed) < cut, F.lit(labels[0]))
                         .otherwise(F.lit(labels[1])))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "_id") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of ``key``."""
    return df.where(split_fraction(key, seed) < F.lit(fraction))
