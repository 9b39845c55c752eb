"""Session helpers: time zone, shared storage root and table locations.

Every job in this package reads device wall-clock text as UTC and formats
times in UTC, so the session time zone is pinned to UTC before a job runs.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a folder unique to the current session, so a
rerun inside one session replaces its own tables and nothing written by
another session is ever touched.  A job that is to resume after its
application ended names that folder itself, with ``spark.luxlake.run.id``:
sessions with the same id share tables, stored models and stream checkpoints.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

_RUN_KEY = "spark.luxlake.run.id"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: writing to a machine-local folder
    would lose data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_id(spark: SparkSession) -> str:
    """An id fixed for the lifetime of this session."""
    rid = spark.conf.get(_RUN_KEY, None)
    if not rid:
        rid = uuid.uuid4().hex
        spark.conf.set(_RUN_KEY, rid)
    return rid


def table_path(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """Location of the table ``name`` written by this session.

    ``scope`` (normally the input folder) separates the tables, checkpoints
    and streaming state of the same job run over different inputs.
    """
    base = f"{shared_root(spark)}/luxlake/{run_id(spark)}"
    if scope is not None:
        base += "/" + hashlib.sha1(scope.encode()).hexdigest()[:12]
    return f"{base}/{name}"
