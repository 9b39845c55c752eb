"""Cleaning of stored documents into typed readings.

The cleaning rules, applied in this order, with the first failing rule
naming the reason a document is rejected:

1. ``incomplete``  one of _id, _rev, lat, lng, flux, URI, timestamp is NULL
   (export documents also need lat, lng and URI to read as numbers);
2. ``coordinates`` lat outside [-90, 90] or lng outside [-180, 180];
3. ``flux``        the flux text is not a finite decimal number;
4. ``time``        the timestamp text is not a valid wall-clock time;
5. ``outlier``     flux >= mean + 4 * sample sd over the rows passing 1-4.

The outlier bound is computed once over the whole table, before any user
filter.  It is a scalar subquery, so the bound is evaluated by one
aggregation and applied as a plain filter, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxlake.functions import integral_number, numeric_text, parse_flux, parse_wallclock, second_of_day

REQUIRED_FIELDS = ("_id", "_rev", "lat", "lng", "flux", "URI", "timestamp")


def complete(cols=REQUIRED_FIELDS) -> Column:
    """True when every column in ``cols`` is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_coordinates(lat="lat", lng="lng") -> Column:
    """lat in [-90, 90] and lng in [-180, 180], bounds included."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lng) if isinstance(lng, str) else lng
    return la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)


def typed_export_documents(docs: DataFrame) -> DataFrame:
    """Export documents (all text) with lat, lng and URI read as numbers.

    Keeps the text fields and adds ``_lat``, ``_lng``, ``_uri``; a value
    that does not parse becomes NULL.
    """
    return (docs
            .withColumn("_lat", numeric_text("lat"))
            .withColumn("_lng", numeric_text("lng"))
            .withColumn("_uri", integral_number("URI")))


def with_parsed_fields(df: DataFrame) -> DataFrame:
    """Add lenient ``_flux`` (double) and ``_ts`` (timestamp) columns."""
    return (df.withColumn("_flux", parse_flux("flux"))
              .withColumn("_ts", parse_wallclock("timestamp")))


def rejection_reason(lat: Column, lng: Column, required_ok: Column) -> Column:
    """The first of rules 1-4 a row fails, or NULL when it passes them."""
    return (F.when(~required_ok, F.lit("incomplete"))
             .when(~valid_coordinates(lat, lng), F.lit("coordinates"))
             .when(F.col("_flux").isNull(), F.lit("flux"))
             .when(F.col("_ts").isNull(), F.lit("time")))


def outlier_stats(df: DataFrame, value: str = "flux", k: float = 4.0) -> DataFrame:
    """One row: n, mean, sample sd, bound = mean + k * sd (NULL when sd is NULL)."""
    return (df.agg(F.count(F.col(value)).alias("n"),
                   F.avg(value).alias("mean"),
                   F.stddev_samp(value).alias("sd"))
              .withColumn("bound", F.col("mean") + F.lit(k) * F.col("sd")))


def below_bound(df: DataFrame, value: str = "flux", k: float = 4.0) -> Column:
    """Predicate ``value < bound`` with the bound as a scalar subquery over ``df``.

    With a NULL bound (fewer than two rows) every row passes.
    """
    bound = outlier_stats(df, value, k).select("bound").scalar()
    return bound.isNull() | (F.col(value) < bound)


def trim_outliers(df: DataFrame, value: str = "flux", k: float = 4.0) -> DataFrame:
    """Keep rows with ``value < mean + k * sd`` over the whole table."""
    return df.where(below_bound(df, value, k))


def trim_sensor_outliers(df: DataFrame, value: str = "flux", key: str = "sensor_id",
                         k: float = 3.0) -> DataFrame:
    """Keep rows with ``value <= mean + k * sd`` of their own sensor.

    A sensor with a single row (NULL sd) keeps it.  The per-sensor
    statistics are a partial aggregation (no skew from a busy sensor); the
    join back is left to the planner, which broadcasts the statistics when
    they are small and otherwise splits skewed keys adaptively.
    """
    stats = (df.groupBy(key)
               .agg(F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s")))
    return (df.join(stats, key, "left")
              .where(F.col("_s").isNull() | (F.col(value) <= F.col("_m") + F.lit(k) * F.col("_s")))
              .drop("_m", "_s"))


# ---------------------------------------------------------------- documents

def with_document_rules(docs: DataFrame) -> DataFrame:
    """Stored documents with parsed ``_flux``, ``_ts`` and rule reason ``_reason`` (1-4)."""
    parsed = with_parsed_fields(docs)
    return parsed.withColumn(
        "_reason", rejection_reason(F.col("lat"), F.col("lng"), complete()))


def quarantine_documents(docs: DataFrame, k: float = 4.0) -> DataFrame:
    """Every rejected document with the first rule it fails: (_id, reason)."""
    checked = with_document_rules(docs)
    passing = checked.where(F.col("_reason").isNull()).select(F.col("_flux").alias("flux"))
    bound = outlier_stats(passing, "flux", k).select("bound").scalar()
    reason = F.coalesce(
        F.col("_reason"),
        F.when(bound.isNotNull() & (F.col("_flux") >= bound), F.lit("outlier")))
    return checked.select("_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def accepted_inputs(docs: DataFrame, k: float = 4.0) -> DataFrame:
    """Typed model rows (_id, flux, lat, lng, ts, sod) from the documents that ``quarantine_documents`` doesn't reject."""
    passing = with_document_rules(docs).where(F.col("_reason").isNull())
    return trim_outliers(passing.select("_id", F.col("_flux").alias("flux"), "lat", "lng", F.col("_ts").alias("ts"),
                                        second_of_day("_ts").alias("sod")), "flux", k)


def outlier_bound_report(docs: DataFrame, k: float = 4.0) -> DataFrame:
    """One row: n, mean, sd, bound and kept over documents passing rules 1-4."""
    passing = (with_document_rules(docs).where(F.col("_reason").isNull())
               .select(F.col("_flux").alias("flux")))
    bound = outlier_stats(passing, "flux", k).select("bound").scalar()
    return (passing.agg(F.count("*").alias("n"),
                        F.avg("flux").alias("mean"),
                        F.stddev_samp("flux").alias("sd"),
                        F.count_if(bound.isNull() | (F.col("flux") < bound)).alias("kept"))
            .withColumn("bound", F.col("mean") + F.lit(k) * F.col("sd"))
            .select("n", "mean", "sd", "bound", "kept"))


def model_inputs(docs: DataFrame, keep=(), strict: bool = False) -> DataFrame:
    """Typed model rows (_id, flux, lat, lng, ts, sod) from documents with usable fields.

    lat and lng are used as stored (no range check); outliers are kept.
    ``keep`` names extra document columns to carry along (such as URI).
    With ``strict`` a bad number or time fails the job instead of dropping
    the row (ANSI casts).
    """
    if strict:
        parsed = (docs.withColumn("_flux", parse_flux("flux", strict=True))
                      .withColumn("_ts", parse_wallclock("timestamp", strict=True)))
    else:
        parsed = with_parsed_fields(docs)
    return (parsed
            .where(F.col("_flux").isNotNull() & F.col("_ts").isNotNull()
                   & F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .select("_id", F.col("_flux").alias("flux"), "lat", "lng",
                    F.col("_ts").alias("ts"), second_of_day("_ts").alias("sod"), *keep))


def parse_document_fields(docs: DataFrame) -> DataFrame:
    """Every document with lenient flux, ts and sod (NULL when unusable)."""
    parsed = with_parsed_fields(docs)
    return parsed.select("_id", F.col("_flux").alias("flux"), F.col("_ts").alias("ts"),
                         second_of_day("_ts").alias("sod"))


def legacy_positions(docs: DataFrame, devices: DataFrame, legacy_layout: str = "legacy") -> DataFrame:
    """Positions with the legacy coordinate fields read for legacy-layout devices.

    For a document whose URI names a device with the legacy layout,
    lat = ycoor and lng = xcoor; every other document keeps its stored values.
    """
    legacy = (devices.where(F.col("layout") == legacy_layout)
              .select(F.col("sensor_id").alias("URI"), F.lit(True).alias("_legacy")))
    joined = docs.join(legacy, "URI", "left")
    is_legacy = F.coalesce(F.col("_legacy"), F.lit(False))
    return joined.select(
        "_id", F.col("URI").alias("sensor_id"),
        F.when(is_legacy, F.col("ycoor")).otherwise(F.col("lat")).alias("lat"),
        F.when(is_legacy, F.col("xcoor")).otherwise(F.col("lng")).alias("lng"))


# ---------------------------------------------------------------- dashboard export

def with_export_rules(docs: DataFrame) -> DataFrame:
    """Export documents with typed position and rule reason ``_reason`` (1-4)."""
    typed = with_parsed_fields(typed_export_documents(docs))
    required_ok = complete() & F.col("_lat").isNotNull() & F.col("_lng").isNotNull() \
        & F.col("_uri").isNotNull()
    return typed.withColumn("_reason", rejection_reason(F.col("_lat"), F.col("_lng"), required_ok))


def located_documents(docs: DataFrame) -> DataFrame:
    """Export documents that pass the completeness and coordinate rules (1-2)."""
    checked = with_export_rules(docs)
    return checked.where(F.col("_reason").isNull() | F.col("_reason").isin("flux", "time"))


def readings_before_outliers(docs: DataFrame) -> DataFrame:
    """Typed readings from export documents passing rules 1-4."""
    return (with_export_rules(docs).where(F.col("_reason").isNull())
            .select(F.col("_id").alias("id"), F.col("_rev").alias("rev"),
                    F.col("_lat").alias("lat"), F.col("_lng").alias("lng"),
                    F.col("_flux").alias("flux"), F.col("_uri").alias("sensor_id"),
                    F.col("_ts").alias("ts")))


def clean_readings(docs: DataFrame, k: float = 4.0) -> DataFrame:
    """The clean readings table: rules 1-4, then the whole-table outlier bound."""
    return trim_outliers(readings_before_outliers(docs), "flux", k)
