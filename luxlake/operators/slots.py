"""Quarter-hour slots of the day and per-slot light statistics.

A slot is a 15-minute interval of the day, pooled over all dates and
sensors.  For fitting, slots are open at both ends: a reading exactly on a
quarter hour lies in no slot.  For scoring, slots are half-open so that any
time of day has a slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_SECONDS = 900


def slot_of(sod="sod", width: int = SLOT_SECONDS):
    """Half-open slot number ``floor(sod / width)``."""
    c = F.col(sod) if isinstance(sod, str) else sod
    return F.floor(c / F.lit(width)).cast("int")


def assign_slots(df: DataFrame, sod: str = "sod", width: int = SLOT_SECONDS,
                 drop_edges: bool = True) -> DataFrame:
    """Add ``slot``; with ``drop_edges`` rows exactly on a slot edge are removed."""
    out = df.withColumn("slot", slot_of(sod, width))
    if drop_edges:
        out = out.where(F.col(sod) % F.lit(width) != 0)
    return out


def filter_time_of_day(df: DataFrame, low: int, high: int, sod: str = "sod") -> DataFrame:
    """Rows with ``low < sod < high`` on every date."""
    return df.where((F.col(sod) > low) & (F.col(sod) < high))


def flux_stats(df: DataFrame, by=(), value: str = "flux") -> DataFrame:
    """n, mean, sample sd, min and max of ``value`` per group (map-side combined)."""
    return (df.groupBy(*by)
              .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                   F.stddev_samp(value).alias("sd"), F.min(value).alias("min"),
                   F.max(value).alias("max")))


def describe_values(df: DataFrame, value: str = "flux") -> DataFrame:
    """Typed one-row summary: count, mean, stddev, min, max (empty input gives count 0)."""
    return df.agg(F.count(value).alias("count"), F.avg(value).alias("mean"),
                  F.stddev_samp(value).alias("stddev"), F.min(value).alias("min"),
                  F.max(value).alias("max"))
