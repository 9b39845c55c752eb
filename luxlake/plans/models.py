"""Per-slot light models: fitting, storing, scoring and evaluation.

The day is cut into 96 quarter-hour slots, all dates and sensors pooled,
and light is modelled in each slot on position (lat, lng) and second of the
day.  Fitting is one scan and one shuffle of a few moments per slot; the
96-row model table is the only thing ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxlake.functions import second_of_day
from luxlake.operators import cleaning, regression, slots
from luxlake.operators.asof import with_latest
from luxlake.operators.calibration import sensor_factors
from luxlake.operators.ordering import order_statistics
from luxlake.plans._common import load
from luxlake.plans.documents import MODEL_INPUTS_SQL
from luxlake.plans.samples import downsample_and_publish
from luxlake.session import table_path
from luxlake.sources.sinks import table_exists, write_table
from luxlake.streaming.jobs import DOCUMENT_SCHEMA, mirrored_ingest_batch

FEATURES = regression.FEATURES


def _model_rows(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return cleaning.model_inputs(load(spark, data_dir, "doc_store"), keep=keep)


def _slot_rows(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return slots.assign_slots(_model_rows(spark, data_dir, keep))


def input_mark(table: DataFrame) -> int:
    """A number that changes when a file of the stored ``table`` is added, removed or written anew."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.coalesce(F.bit_xor(F.xxhash64(*files.columns)), F.lit(0))).first()[0]


def store_slot_models(spark: SparkSession, data_dir: str) -> str:
    """Fit the per-slot models and write the ``slot_models`` table; returns its path.

    One pass over the documents: the moments aggregation and the small
    per-slot solve.  A rerun in the same session replaces the table.
    """
    path = table_path(spark, "slot_models", data_dir)
    _write_models(spark, data_dir, regression.fit_ols(_slot_rows(spark, data_dir), "flux", FEATURES, ("slot",)), path)
    return path


def _write_models(spark: SparkSession, data_dir: str, models: DataFrame, path: str) -> None:
    """Store models with the mark of the documents that they are fitted on."""
    mark = input_mark(load(spark, data_dir, "doc_store"))
    write_table(models.withColumn("fitted_on", F.lit(mark)), path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """The stored models table."""
    return spark.read.parquet(path)


def slot_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store and evaluate one least-squares light model per quarter-hour slot.

    Writes the ``slot_models`` table (slot, n, slopes, intercept), replaced on
    rerun, and the ``slot_metrics`` table (slot, n, r2, rmse) computed by
    scoring the training rows with the stored models.  Two passes over the
    documents in all.  Returns the stored models with their metrics.
    """
    # The typed rows feed both passes; keep them instead of parsing the documents twice.
    rows = _slot_rows(spark, data_dir).persist()
    models_path = table_path(spark, "slot_models", data_dir)
    _write_models(spark, data_dir, regression.fit_ols(rows, "flux", FEATURES, ("slot",)), models_path)
    return _with_metrics(spark, rows, models_path, table_path(spark, "slot_metrics", data_dir))


def _with_metrics(spark: SparkSession, rows: DataFrame, models_path: str, metrics_path: str) -> DataFrame:
    """Score the persisted training ``rows`` with the stored models, store the metrics and return both; frees ``rows``."""
    stored = load_models(spark, models_path)
    metrics = regression.evaluate(regression.predict(rows, stored))
    write_table(metrics.select("slot", "n", "r2", "rmse"), metrics_path)
    rows.unpersist()
    return (stored.join(spark.read.parquet(metrics_path).select("slot", "r2", "rmse"), "slot")
                  .select("slot", "n", "slope_lat", "slope_lng", "slope_sod", "intercept",
                          "r2", "rmse"))


def _stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models stored for these tables; they are fitted if there are none yet or the documents have changed since."""
    path = table_path(spark, "slot_models", data_dir)
    mark = input_mark(load(spark, data_dir, "doc_store"))
    if not table_exists(spark, path) or not load_models(spark, path).where(F.col("fitted_on") == mark).limit(1).count():
        store_slot_models(spark, data_dir)
    return load_models(spark, path)


def slot_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot: the least-squares line of light on second of day, with r2 and rmse."""
    return regression.line_with_metrics(_slot_rows(spark, data_dir), "sod", "flux", ("slot",))


def per_sensor_slot_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and slot: the line of light on second of day, with r2 and rmse."""
    rows = _slot_rows(spark, data_dir, keep=("URI",))
    rows = rows.where(F.col("URI").isNotNull()).withColumnRenamed("URI", "sensor_id")
    return regression.line_with_metrics(rows, "sod", "flux", ("sensor_id", "slot"),
                                        broadcast_models=False)


def slot_feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot: n and the sample sd of lat, lng and sod used to scale features."""
    return regression.feature_scales(_slot_rows(spark, data_dir), FEATURES, ("slot",))


def early_stopped_slot_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-slot models fitted by early-stopped gradient descent, with in-sample r2 and rmse.

    Step size 1e-7/sqrt(i), at most 1000 steps, stopping once a step moves
    the weights by less than 0.001 of their norm: the way the deployed
    models were produced, so their outputs can be reproduced and compared
    with the converged fit.
    """
    return regression.fit_gradient_descent(_slot_rows(spark, data_dir), update="plain")


def early_stopped_slot_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-slot ridge models by early-stopped gradient descent (step 1e-8/sqrt(i), L2 0.01)."""
    return regression.fit_gradient_descent(_slot_rows(spark, data_dir), update="ridge",
                                           with_fit=False)


def early_stopped_slot_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-slot lasso models by early-stopped proximal gradient descent (step 1e-8/sqrt(i), L1 0.01)."""
    return regression.fit_gradient_descent(_slot_rows(spark, data_dir), update="lasso",
                                           with_fit=False)


def fit_slot_ridge(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """Per-slot ridge model on scaled features, solved exactly."""
    return regression.fit_ridge(_slot_rows(spark, data_dir), reg=reg)


def fit_slot_lasso(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """Per-slot lasso model on scaled features, solved exactly, with its objective."""
    return regression.fit_lasso(_slot_rows(spark, data_dir), reg=reg)


def predict_slot_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every model row, edge rows included, with its slot's stored model."""
    models = _stored_models(spark, data_dir)
    rows = _model_rows(spark, data_dir).withColumn("slot", slots.slot_of("sod"))
    return regression.predict(rows, models).select("_id", "slot", "flux", "prediction")


def overall_prediction_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overall mean squared error of the slot models on the rows they score."""
    scored = predict_slot_flux(spark, data_dir).where(F.col("prediction").isNotNull())
    err = F.col("flux") - F.col("prediction")
    return scored.agg(F.count("*").alias("n"), F.avg(err * err).alias("mse"))


def predict_time_grid(spark: SparkSession, data_dir: str, step_seconds: int = 60) -> DataFrame:
    """Predicted light for every registered device position at every minute of the day."""
    models = _stored_models(spark, data_dir)
    devices = load(spark, data_dir, "devices").where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull())
    grid = devices.select("sensor_id", "lat", "lng",
                          F.explode(F.sequence(F.lit(0), F.lit(86400 - step_seconds),
                                               F.lit(step_seconds))).alias("sod"))
    grid = grid.withColumn("slot", slots.slot_of("sod"))
    return regression.predict(grid, models).select(
        "sensor_id", F.col("sod").cast("int").alias("sod"), "slot", "prediction")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 1234) -> DataFrame:
    """Each model row's split, 'train' (0.8) or 'test' (0.2), by a seeded hash of _id."""
    return regression.train_test_split(_model_rows(spark, data_dir), seed=seed).select("_id", "split")


def holdout_slot_regression(spark: SparkSession, data_dir: str, seed: int = 1234) -> DataFrame:
    """Per-slot models fitted on train rows, evaluated on train and held-out rows.

    The models are stored, one table per seed: one pass fits them, one scores both splits.
    """
    rows = regression.train_test_split(_slot_rows(spark, data_dir), seed=seed)
    path = table_path(spark, f"holdout_models_{seed}", data_dir)
    write_table(regression.fit_ols(rows.where(F.col("split") == "train")), path)
    scored = regression.predict(rows, load_models(spark, path)).where(F.col("prediction").isNotNull())
    ev = regression.evaluate(scored, ("slot", "split"))
    wide = ev.groupBy("slot").agg(*[F.max(F.when(F.col("split") == part, F.col(c))).alias(f"{c}_{part}")
                                    for part in ("train", "test") for c in ("n", "r2", "rmse")])
    return (wide.where(F.col("n_train") > 0)
                .select("slot", "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"),
                        "r2_train", "rmse_train", "r2_test", "rmse_test"))


def global_flux_model(spark: SparkSession, data_dir: str, seed: int = 1234) -> DataFrame:
    """One all-day model on position and time of day, fitted on the train split.

    Stores the scaler (train-split sd per feature) and the model, with
    weights on the scaled features, in the ``global_model`` table, then
    reports n, mse, rmse and r2 on train, test and all rows.
    """
    rows = regression.train_test_split(_model_rows(spark, data_dir), seed=seed)
    train = rows.where(F.col("split") == "train").withColumn("_all", F.lit(1))
    models = regression.fit_ols(train, by=("_all",))
    scales = regression.feature_scales(train, FEATURES, ("_all",)).drop("n")
    stored = models.join(scales, "_all").select(
        "n", *[F.col(f"scale_{f}") for f in FEATURES],
        *[(F.col(f"slope_{f}") * F.col(f"scale_{f}")).alias(f"weight_{f}") for f in FEATURES],
        *[F.col(f"slope_{f}") for f in FEATURES], "intercept")
    path = table_path(spark, "global_model", data_dir)
    write_table(stored, path)
    model = spark.read.parquet(path).withColumn("_all", F.lit(1))
    scored = regression.predict(rows.withColumn("_all", F.lit(1)), model, by=("_all",))
    # Each scored row counts in its own split and in 'all', from one pass.
    both = scored.withColumn("split", F.explode(F.array(F.col("split"), F.lit("all"))))
    ev = regression.evaluate(both, ("split",))
    return ev.select("split", "n", "mse", "rmse", "r2")


def tune_slot_step_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of 13 gradient-descent step sizes for each slot, and how far its fit is from the least-squares optimum."""
    best = regression.tune_gradient_descent(_slot_rows(spark, data_dir))
    optimum = slot_regression_job(spark, data_dir).select("slot", F.col("rmse").alias("optimum_rmse"))
    return best.join(optimum, "slot").select("slot", "n", "step_size", "steps", "rmse", "optimum_rmse")


def weekly_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well models of all earlier readings predict each week, beside the slot's mean of those readings.

    Errors are root mean squares and medians of absolute values over the rows whose slot has a model by then.
    """
    rows = _model_rows(spark, data_dir).withColumn("slot", slots.slot_of("sod")).withColumn("week_start", F.to_date(F.date_trunc("week", "ts")))
    inside = F.col("sod") % slots.SLOT_SECONDS != 0  # rows on a slot's edge are scored but not fitted
    fitted = rows.select("slot", "week_start", *[F.when(inside, F.col(c)).alias(c) for c in ("flux", *FEATURES)])
    models_path = table_path(spark, "weekly_models", data_dir)
    write_table(regression.fit_on_earlier(fitted, "week_start"), models_path)
    models = load_models(spark, models_path)
    scored = regression.predict(rows, models, by=("slot", "week_start"), broadcast_models=False)
    scored = scored.join(models.select("slot", "week_start", "mean"), ["slot", "week_start"], "left").select(
        "week_start", (F.col("flux") - F.col("prediction")).alias("error"), (F.col("flux") - F.col("mean")).alias("baseline")).persist()
    weeks = scored.groupBy("week_start").agg(F.count("*").alias("n"), F.count("error").alias("scored"),
                                             F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
                                             F.sqrt(F.avg(F.col("baseline") * F.col("baseline"))).alias("baseline_rmse"))
    for kind in ("error", "baseline"):
        sizes = scored.where("error IS NOT NULL").select("week_start", F.abs(kind).alias("size"))
        middle = order_statistics(sizes, "week_start", "size", {"low": lambda n: F.floor((n + 1) / 2), "high": lambda n: F.floor(n / 2) + 1})
        name = "median_error" if kind == "error" else "baseline_median_error"
        weeks = weeks.join(middle.select("week_start", ((F.col("low") + F.col("high")) / 2).alias(name)), "week_start", "left")
    path = table_path(spark, "weekly_backtest", data_dir)
    write_table(weeks.select("week_start", "n", "scored", "rmse", "baseline_rmse", "median_error", "baseline_median_error"), path)
    scored.unpersist()
    return spark.read.parquet(path)


def samples_to_slot_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw samples to light models: reduce, publish, store as documents in two tables, fit and evaluate.

    Every step adds only what its tables lack, so a run that was cut short goes on where it stopped and another run changes
    nothing. The models are replaced.
    """
    published = table_path(spark, "chain/published", data_dir)
    downsample_and_publish(spark, data_dir, published=published)
    primary, backup, quarantine = (table_path(spark, f"chain/{t}", data_dir) for t in ("documents", "documents_backup", "quarantine"))
    messages = spark.read.parquet(published).select("message_id", "topic", "value", "published_at")
    mirrored_ingest_batch(primary, backup, quarantine)(messages, 0)
    rows = slots.assign_slots(cleaning.model_inputs(spark.read.schema(DOCUMENT_SCHEMA).parquet(primary))).persist()
    models_path = table_path(spark, "chain/slot_models", data_dir)
    write_table(regression.fit_ols(rows), models_path)
    return _with_metrics(spark, rows, models_path, table_path(spark, "chain/slot_metrics", data_dir))


def weather_observations(events: DataFrame, delay_days: int = 425) -> DataFrame:
    """Cloud cover over the whole area, ``ts, cover``, told by the values of ``events`` moved on by ``delay_days``."""
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    return events.where(F.col("ts").isNotNull() & finite).select(
        F.timestamp_micros(F.unix_micros("ts") + F.lit(delay_days * 86_400_000_000)).alias("ts"), F.col("value").alias("cover"))


def weather_slot_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better each slot's light model fits with the cloud cover at the time of the reading as a further feature.

    Writes the ``weather_observations`` and ``weather_models`` tables, replaced on rerun. Readings before the first
    observation are left out of both fits.
    """
    weather_path, models_path = (table_path(spark, t, data_dir) for t in ("weather_observations", "weather_models"))
    write_table(weather_observations(load(spark, data_dir, "events")), weather_path)
    rows = with_latest(_slot_rows(spark, data_dir), spark.read.parquet(weather_path), "cover").where("cover IS NOT NULL").persist()
    features = (*FEATURES, "cover")
    write_table(regression.fit_ols(rows, features=features, order=(*regression.ELIMINATION_ORDER, "cover")), models_path)
    stored = load_models(spark, models_path)
    scored = regression.predict(regression.predict(rows, regression.fit_ols(rows), out="plain"), stored, features, out="with_cover")
    errors = [F.sqrt(F.avg(F.pow(F.col("flux") - F.col(c), 2))).alias(name) for c, name in (("plain", "rmse"), ("with_cover", "weather_rmse"))]
    path = table_path(spark, "weather_metrics", data_dir)
    write_table(scored.groupBy("slot").agg(F.count("*").alias("n"), *errors), path)
    rows.unpersist()
    return spark.read.parquet(path).join(stored.select("slot", "slope_cover"), "slot").select("slot", "n", "rmse", "weather_rmse", "slope_cover")


def sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor by which each sensor counts more than others in its group at the same time of day.

    Dividing by it puts the unitless counts of all sensors on one scale. Writes the ``sensor_factors`` table, replaced on rerun.
    """
    docs = load(spark, data_dir, "doc_store")
    parsed = cleaning.with_parsed_fields(docs).select(F.col("URI").alias("sensor_id"), F.col("_flux").alias("flux"), second_of_day("_ts").alias("sod"))
    path = table_path(spark, "sensor_factors", data_dir)
    write_table(sensor_factors(slots.assign_slots(parsed.where("sensor_id IS NOT NULL AND flux > 0 AND sod IS NOT NULL"))), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the single-feature lines and the feature scales.

_SLOT_ROWS_SQL = f"""
SELECT m.*, d.URI AS sensor_id, CAST(floor(sod / 900) AS INTEGER) AS slot
FROM ({MODEL_INPUTS_SQL}) m JOIN doc_store d ON m._id = d._id WHERE sod % 900 <> 0
"""


def _line_sql(keys: str) -> str:
    return f"""
WITH r AS ({_SLOT_ROWS_SQL}),
l AS (SELECT {keys}, count(*) AS n,
             CASE WHEN min(sod) = max(sod) THEN 0.0 ELSE covar_pop(flux, sod) / var_pop(sod) END AS slope,
             avg(flux) AS my, avg(sod) AS mx, var_pop(flux) AS vy, min(flux) = max(flux) AS ky
      FROM r GROUP BY ALL),
e AS (SELECT {', '.join('r.' + k.strip() for k in keys.split(','))},
             sum(power(r.flux - (l.my - l.slope * l.mx) - l.slope * r.sod, 2)) AS sse
      FROM r JOIN l USING ({keys}) GROUP BY ALL)
SELECT {keys}, n, slope, my - slope * mx AS intercept,
       CASE WHEN NOT ky AND n * vy > 0 THEN 1 - sse / (n * vy) END AS r2, sqrt(sse / n) AS rmse
FROM l JOIN e USING ({keys})
"""


SLOT_TREND_SUMMARY_SQL = _line_sql("slot")

PER_SENSOR_SLOT_REGRESSION_SQL = _line_sql("sensor_id, slot").replace(
    "WHERE sod % 900 <> 0", "WHERE sod % 900 <> 0 AND d.URI IS NOT NULL")

SLOT_FEATURE_SCALES_SQL = f"""
SELECT slot, count(*) AS n,
       CASE WHEN count(*) > 1 AND min(lat) <> max(lat) THEN stddev_samp(lat) ELSE 0.0 END AS scale_lat,
       CASE WHEN count(*) > 1 AND min(lng) <> max(lng) THEN stddev_samp(lng) ELSE 0.0 END AS scale_lng,
       CASE WHEN count(*) > 1 AND min(sod) <> max(sod) THEN stddev_samp(sod) ELSE 0.0 END AS scale_sod
FROM ({_SLOT_ROWS_SQL}) GROUP BY 1
"""


SLOT_TRAINING_POINTS_SQL = f"""
SELECT r._id, r.slot, r.flux AS label,
       CASE WHEN s.scale_lat = 0 THEN 0.0 ELSE r.lat / s.scale_lat END AS feature_lat,
       CASE WHEN s.scale_lng = 0 THEN 0.0 ELSE r.lng / s.scale_lng END AS feature_lng,
       CASE WHEN s.scale_sod = 0 THEN 0.0 ELSE r.sod / s.scale_sod END AS feature_sod
FROM ({_SLOT_ROWS_SQL}) r JOIN ({SLOT_FEATURE_SCALES_SQL}) s ON r.slot = s.slot
"""


def slot_training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows that the slot models are fitted on, with scaled features, for any trainer.

    A feature is divided by its standard deviation in the slot, and 0 where it
    is constant.  The rows are stored as the ``slot_training_points`` table.
    """
    rows = _slot_rows(spark, data_dir)
    scales = F.broadcast(regression.feature_scales(rows, FEATURES, ("slot",)).drop("n"))  # a row for each of 96 slots
    scaled = [F.when(F.col(f"scale_{f}") == 0, 0.0).otherwise(F.col(f) / F.col(f"scale_{f}")).alias(f"feature_{f}")
              for f in ("lat", "lng", "sod")]
    path = table_path(spark, "slot_training_points", data_dir)
    write_table(rows.join(scales, "slot").select("_id", "slot", F.col("flux").alias("label"), *scaled), path)
    return spark.read.parquet(path)
