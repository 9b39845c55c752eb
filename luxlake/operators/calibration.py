"""Common scale for devices that measure the same thing in units of their own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the day.
SLOTS = 96


def _slot_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Share of these sensors in the normal equations of the slots; column ``SLOTS`` is the right side."""
    total = np.zeros((SLOTS, SLOTS + 1))
    for batch in batches:
        for cells in batch["cells"]:
            slot, n, value = (np.array([c[k] for c in cells]) for k in ("slot", "n", "total"))
            total[np.ix_(slot, slot)] += np.diag(n) - np.outer(n, n) / n.sum()
            total[slot, SLOTS] += value - n * value.sum() / n.sum()
    i, j = np.nonzero(total)
    yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})


def slot_levels(equations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level and group of each slot from the normal equations. In each group of linked slots the first has level 0."""
    left, right = equations[:, :SLOTS], equations[:, SLOTS]
    level, group = np.zeros(SLOTS), np.full(SLOTS, -1)
    for first in range(SLOTS):
        if group[first] >= 0:
            continue
        members, ahead = {first}, [first]
        while ahead:
            new = set(np.flatnonzero(left[ahead.pop()]).tolist()) - members
            members |= new
            ahead += new
        members = sorted(members)
        group[members] = first
        rest = members[1:]
        if rest:
            level[rest] = np.linalg.solve(left[np.ix_(rest, rest)], right[rest])
    return level, group


def sensor_factors(readings: DataFrame) -> DataFrame:
    """``sensor_id, n, factor, group_id`` from ``sensor_id, slot, flux`` with positive flux.

    The model is log2(flux) = own level of the sensor + level of the slot, fitted by least squares over all readings; the factor
    is 2 to the power of the sensor's level. Sensors with readings in the same slot are in one group, also through
    other sensors; its levels add up to 0, and its id is the smallest sensor id.

    Readings are first added up per sensor and slot. With the sensors' levels eliminated, at most 96 equations for the slots
    are left, to which every task adds its sensors' share; only these are solved outside Spark.
    """
    spark = readings.sparkSession
    cells = readings.groupBy("sensor_id", "slot").agg(F.count("*").alias("n"), F.sum(F.log2("flux")).alias("total"))
    shares = (cells.groupBy("sensor_id").agg(F.collect_list(F.struct("slot", "n", "total")).alias("cells"))  # at most one for each slot
              .select("cells").mapInPandas(_slot_equations, "i int, j int, value double"))
    equations = np.zeros((SLOTS, SLOTS + 1))
    for i, j, value in shares.groupBy("i", "j").agg(F.sum("value")).collect():
        equations[i, j] = value
    level, group = slot_levels(equations)
    slots = F.broadcast(spark.createDataFrame([(i, float(level[i]), int(group[i])) for i in range(SLOTS)], "slot int, level double, part int"))

    own = (cells.join(slots, "slot").groupBy("sensor_id")
           .agg(F.sum("n").alias("n"), ((F.sum("total") - F.sum(F.col("n") * F.col("level"))) / F.sum("n")).alias("own"), F.min("part").alias("part")))
    groups = F.broadcast(own.groupBy("part").agg(F.avg("own").alias("middle"), F.min("sensor_id").alias("group_id")))  # at most one for each slot
    return own.join(groups, "part").select("sensor_id", "n", F.pow(F.lit(2.0), F.col("own") - F.col("middle")).alias("factor"), "group_id")
