"""Joining rows with the latest earlier observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, observations: DataFrame, value: str, time: str = "ts", at: str = "ts", bucket: str = "hour") -> DataFrame:
    """``rows`` with the column ``value`` of the latest of ``observations`` at or before ``time``, however old.

    Among observations of the same time the greatest value counts; those without time or value don't. Rows without a time
    or before the first observation get NULL.

    Rows and observations are sorted together within each ``bucket`` of time (a unit of ``date_trunc``). What a bucket inherits from
    earlier ones comes from a table with one row per bucket, whose size the calendar bounds.
    """
    seen = (observations.where(F.col(at).isNotNull() & F.col(value).isNotNull()).groupBy(F.col(at).alias("at"))
            .agg(F.max(value).alias("seen")).withColumn("bucket", F.date_trunc(bucket, "at")))
    asked = rows.select(F.struct("*").alias("row"), F.col(time).alias("at"), F.date_trunc(bucket, time).alias("bucket"))

    buckets = seen.groupBy("bucket").agg(F.max_by("seen", "at").alias("last")).unionByName(asked.select("bucket").distinct(), allowMissingColumns=True)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (buckets.groupBy("bucket").agg(F.max("last").alias("last"))
                 .select("bucket", F.last("last", ignorenulls=True).over(before).alias("inherited")))

    so_far = Window.partitionBy("bucket").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(seen, allowMissingColumns=True).withColumn("latest", F.last("seen", ignorenulls=True).over(so_far))
    return (both.where("row IS NOT NULL").join(inherited, "bucket", "left")
            .select("row.*", F.when(F.col("at").isNotNull(), F.coalesce("latest", "inherited")).alias(value)))
