"""Streaming reductions of samples that don't depend on the order in which files are read.

A watermark that follows the latest time seen drops on-time samples when files are read out of order. Here
the stream knows the first landing time in every file that it has still to read. No unread sample landed
before the earliest of these, so all on-time samples up to ``lateness`` before it are in: that part of time is
*settled*. Each micro-batch lands its samples in a table and then reduces what has newly settled, with the
same operators as the batch jobs. Files in landing order settle as they are read; files in any other order
wait, in the table and not in memory, until nothing can precede them. The landing times are looked up
only when a batch leaves files unread.

Everything a micro-batch writes is named by its number and derives from the batch before, so a batch
that is replayed after a failure replaces its own work.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxlake.operators import downsample as ds
from luxlake.sources.schemas import LIGHT_SAMPLES
from luxlake.sources.sinks import table_exists

LATENESS_SECONDS = 600

_ALWAYS = -(1 << 62)
_PROGRESS = "settled_to bigint, carried bigint, waiting array<struct<batch: bigint, last: bigint>>"
_LANDED = LIGHT_SAMPLES.simpleString()[7:-1].replace(":", " ") + ", file string"
_READ = "file string, ts bigint, arrived bigint, batch bigint"
_REST = -1


def not_late(lateness_s: int = LATENESS_SECONDS) -> F.Column:
    """A sample is on time when it landed at most ``lateness_s`` after its ts."""
    return F.unix_micros("arrived_at") - F.unix_micros("ts") <= F.lit(lateness_s * ds.MICROS)


def first_landings(samples: DataFrame) -> DataFrame:
    """``file, first``: the earliest landing time in every file of a stored table, from one column."""
    return samples.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.unix_micros(F.min("arrived_at")).alias("first"))


def file_names(samples: DataFrame) -> list[str]:
    """The files of a stored table as ``_metadata.file_path`` names them, from its listing; no file is read."""
    return [re.sub("^file:/+", "file:/", name) for name in samples.inputFiles()]


@dataclass
class Reduction:
    """How settled samples become result rows.

    ``reduce`` takes the samples of a stretch of time, each once, and what the stretch before left open. It
    returns the result rows. ``left_open`` takes the same two and the stored result rows, and returns what is still open.
    Stretches end at multiples of ``align_s`` seconds.
    """

    reduce: Callable[[DataFrame, DataFrame | None], DataFrame]
    left_open: Callable[[DataFrame, DataFrame | None, DataFrame], DataFrame] | None = None
    align_s: int = 1


class SettledStream:
    """One reduction of a stream of samples into the table ``out``, with its state in ``folder``."""

    def __init__(self, spark: SparkSession, reduction: Reduction, out: str, folder: str, lateness_s: int = LATENESS_SECONDS):
        self.spark, self.reduction, self.out, self.folder, self.lateness_s = spark, reduction, out, folder, lateness_s

    def start(self, samples: DataFrame, stored: DataFrame, available_now: bool = True):
        """Run over the stream ``samples``; ``stored`` is the table behind it, as it is now.

        With ``available_now`` the query ends with the files that are there, and ``finish`` gives the rest. Otherwise it
        goes on, and files that come later are taken to hold later landings than all before them.
        """
        names = self.spark.createDataFrame([(name,) for name in file_names(stored)], "file string")
        firsts = functools.cache(lambda: self._first_landings(stored))
        writer = (samples.select("*", F.col("_metadata.file_path").alias("file")).writeStream
                  .foreachBatch(lambda batch, number: self._add(batch, number, names, firsts, not available_now))
                  .option("checkpointLocation", f"{self.folder}/checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def _first_landings(self, stored: DataFrame) -> DataFrame:
        first_landings(stored).write.mode("overwrite").parquet(f"{self.folder}/first_landings")
        return self.spark.read.parquet(f"{self.folder}/first_landings")

    def _add(self, batch: DataFrame, number: int, names: DataFrame, firsts: Callable[[], DataFrame], live: bool) -> None:
        if table_exists(self.spark, f"{self.out}/part={_REST}"):  # what a finished run gave for the open end is settled anew
            self.spark.read.parquet(f"{self.out}/part={_REST}").limit(0).write.mode("overwrite").parquet(f"{self.out}/part={_REST}")
        batch.write.mode("overwrite").parquet(f"{self.folder}/landed/batch={number}")
        landed = self.spark.read.schema(_LANDED).parquet(f"{self.folder}/landed/batch={number}")
        last_times = (F.unix_micros(F.max("ts")).alias("ts"), F.unix_micros(F.max("arrived_at")).alias("arrived"))
        landed.groupBy("file").agg(*last_times).write.mode("overwrite").parquet(f"{self.folder}/files/batch={number}")
        read = self.spark.read.schema(_READ).parquet(f"{self.folder}/files")
        newest = read.where(F.col("batch") == number).agg(F.max("ts").alias("ts"), F.max("arrived").alias("arrived")).first()
        all_read = names.join(read, "file", "left_anti").isEmpty()
        frontier = None if all_read else firsts().join(read, "file", "left_anti").agg(F.min("first")).first()[0]
        if frontier is None and live:
            frontier = newest.arrived
        settled_to, carried, waiting = self._progress(number - 1)
        waiting = waiting + ([(number, newest.ts)] if newest.ts is not None else [])
        step = self.reduction.align_s * ds.MICROS
        until = settled_to if frontier is None else max(settled_to, (frontier - self.lateness_s * ds.MICROS) // step * step)
        if until > settled_to:
            self._reduce(waiting, settled_to, until, carried, number)
            carried, waiting = number, [(b, last) for b, last in waiting if last >= until]
        self.spark.createDataFrame([(until, carried, waiting)], _PROGRESS).write.mode("overwrite").parquet(f"{self.folder}/progress/{number}")

    def _progress(self, number: int) -> tuple[int, int | None, list]:
        if number < 0:
            return _ALWAYS, None, []
        row = self.spark.read.schema(_PROGRESS).parquet(f"{self.folder}/progress/{number}").first()
        return row.settled_to, row.carried, [tuple(w) for w in row.waiting]

    def _reduce(self, waiting: list, start: int, end: int | None, carried: int | None, part: int) -> None:
        """Write the result of the samples from ``start`` to ``end``, and what they leave open."""
        ts = F.unix_micros("ts")
        landed = self.spark.read.schema(_LANDED + ", batch bigint").parquet(f"{self.folder}/landed")
        rows = landed.where(F.col("batch").isin([b for b, _ in waiting]) & (ts >= start) & not_late(self.lateness_s))
        rows = ds.usable_samples((rows if end is None else rows.where(ts < end)).drop("file", "batch"))
        before = None if carried is None or not self.reduction.left_open else self.spark.read.parquet(f"{self.folder}/open/{carried}")
        self.reduction.reduce(rows, before).write.mode("overwrite").parquet(f"{self.out}/part={part}")
        if self.reduction.left_open and end is not None:
            result = self.spark.read.parquet(f"{self.out}/part={part}")
            self.reduction.left_open(rows, before, result).write.mode("overwrite").parquet(f"{self.folder}/open/{part}")

    def finish(self) -> DataFrame:
        """Reduce what no later sample will change once the stream has ended, and return the whole result.

        If the stream goes on after all, its next batch takes this last part back.
        """
        done = self.spark.read.schema(_READ).parquet(f"{self.folder}/files").agg(F.max("batch")).first()[0]
        settled_to, carried, waiting = self._progress(-1 if done is None else done)
        self._reduce(waiting, settled_to, None, carried, _REST)
        return self.spark.read.parquet(self.out).drop("part")


def tumbling(period_s: int = 30, how: str = "mean") -> Reduction:
    """One value per sensor and clock-aligned window; see :func:`luxlake.operators.downsample.tumbling`."""
    return Reduction(lambda rows, _: ds.tumbling(rows, period_s, how), align_s=period_s)


def _with_opened(rows: DataFrame, before: DataFrame | None) -> DataFrame:
    """The samples and, for each sensor's open window, one row in place of those it holds already; ``weight`` counts them."""
    rows = rows.withColumn("weight", F.lit(1).cast("bigint"))
    return rows if before is None else rows.unionByName(before.select(rows.columns))


def continued_windows(rows: DataFrame, before: DataFrame | None, period_s=30) -> DataFrame:
    """Data-driven windows of ``rows`` that go on from the windows left open by ``open_windows``."""
    found = ds.interval_windows(_with_opened(rows, before), period_s)
    if before is None:
        return found
    held = before.select("sensor_id", F.col("ts").alias("opened_at"), (F.col("weight") - 1).alias("_more"))
    return (found.join(held, ["sensor_id", "opened_at"], "left")
            .withColumn("n", F.col("n") + F.coalesce("_more", F.lit(0))).drop("_more").select(found.columns))


def open_windows(rows: DataFrame, before: DataFrame | None, closed: DataFrame) -> DataFrame:
    """Each sensor's window that is open after ``rows``, as one row: the sample at which it opened, and the sum and number of readings it holds."""
    last = closed.groupBy("sensor_id").agg(F.max(F.struct("ts", "sample_id")).alias("_last"))
    place, rows = F.struct("ts", "sample_id"), _with_opened(rows, before)
    held = F.col("_last").isNull() | (place > F.col("_last"))
    others = [c for c in rows.columns if c not in ("sensor_id", "sample_id", "ts", "reading", "weight", "arrived_at")]
    return (rows.join(last, "sensor_id", "left").groupBy("sensor_id")
            .agg(F.coalesce(F.max("_last"), F.min(place)).alias("_at"), F.coalesce(F.sum(F.when(held, F.col("reading"))), F.lit(0)).alias("reading"),
                 F.coalesce(F.sum(F.when(held, F.col("weight"))), F.lit(0)).alias("weight"), F.max("arrived_at").alias("arrived_at"),
                 *[F.max(c).alias(c) for c in others])
            .select("sensor_id", "_at.sample_id", "_at.ts", "reading", "weight", "arrived_at", *others))


def intervals(period_s: int = 30, how: str = "mean") -> Reduction:
    """One value per data-driven interval; see :func:`luxlake.operators.downsample.interval_downsample`."""
    def reduce(rows: DataFrame, before: DataFrame | None) -> DataFrame:
        value = ds.floor_div("sum", "n") if how == "mean" else F.col("last")
        return continued_windows(rows, before, period_s).select("sensor_id", "sample_id", "opened_at", "ts", value.alias("value"), "n")

    return Reduction(reduce, open_windows)
