"""Global ordering with a dense row position, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned and sorted by Spark, the
sorted result is checkpointed to shared storage so that its partitions are
fixed, and each row's position is its partition's offset (a running sum over
one count per partition) plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(df: DataFrame, order_by, name: str = "ord") -> DataFrame:
    """Sort ``df`` by ``order_by`` and add a 1-based position column ``name``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranked = (df.orderBy(*cols)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint())
    # One row per partition: its first id and row count, and the rows before it.
    sizes = ranked.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count("*").alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    # The offsets table has one row per partition, a size fixed by the plan.
    positioned = ranked.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    return (positioned
            .withColumn(name, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
            .drop("_pid", "_mid", "_first", "_offset"))


def order_statistics(df: DataFrame, by, value: str, ranks: dict) -> DataFrame:
    """Exact values of given ranks in each group: ``by...``, ``n`` and one column for each entry of ``ranks``.

    ``ranks`` maps a column name to a function from the group's size to a rank, counted from 1. The rows are sorted as a whole, so
    a group of any size is spread over tasks and never held in one.
    """
    by = [by] if isinstance(by, str) else list(by)
    placed = with_global_position(df.select(*by, value), [*by, value], "_ord")
    groups = placed.groupBy(*by).agg(F.count("*").alias("n"), F.min("_ord").alias("_first"))
    rank = F.col("_ord") - F.col("_first") + 1
    return (placed.join(groups, by).groupBy(*by, "n")
            .agg(*[F.max(F.when(rank == at(F.col("n")), F.col(value))).alias(name) for name, at in ranks.items()]))


def share_rank(percent: int):
    """Rank of the smallest value that at least ``percent`` per cent of a group don't exceed."""
    return lambda n: F.floor((n * percent + 99) / 100)
