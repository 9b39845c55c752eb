"""Mirror jobs: compare and repair the primary and backup document stores.

Every message is stored in a primary and a backup store.  These jobs
check which documents exist where, find documents whose revision or
content disagree, and merge the stores so both hold each document's
winning revision.  All are full outer or inner equi-joins on ``_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luxlake.operators.mirror import content_diff, mirror_status, patch_for, winners
from luxlake.plans._common import load
from luxlake.session import table_path
from luxlake.sources.sinks import write_table

VERIFY_MIRROR_SQL = """
SELECT coalesce(p._id, b._id) AS _id, p._id IS NOT NULL AS in_primary, b._id IS NOT NULL AS in_backup,
       CASE WHEN p._id IS NOT NULL AND b._id IS NOT NULL THEN p._rev = b._rev END AS same_rev
FROM doc_store p FULL OUTER JOIN doc_backup b ON p._id = b._id
"""

REPAIR_MIRROR_SQL = """
WITH j AS (
  SELECT p AS p, b AS b,
         TRY_CAST(split_part(p._rev, '-', 1) AS BIGINT) AS pn, TRY_CAST(split_part(b._rev, '-', 1) AS BIGINT) AS bn
  FROM doc_store p FULL OUTER JOIN doc_backup b ON p._id = b._id),
w AS (
  SELECT CASE WHEN b._id IS NULL THEN true WHEN p._id IS NULL THEN false
              WHEN pn > bn THEN true WHEN pn < bn THEN false
              WHEN p._rev >= b._rev THEN true ELSE false END AS use_p, p, b FROM j)
SELECT CASE WHEN use_p THEN p._id ELSE b._id END AS _id,
       CASE WHEN use_p THEN p._rev ELSE b._rev END AS _rev,
       CASE WHEN use_p THEN p.lat ELSE b.lat END AS lat,
       CASE WHEN use_p THEN p.lng ELSE b.lng END AS lng,
       CASE WHEN use_p THEN p.flux ELSE b.flux END AS flux,
       CASE WHEN use_p THEN p.URI ELSE b.URI END AS URI,
       CASE WHEN use_p THEN p.timestamp ELSE b.timestamp END AS timestamp,
       CASE WHEN use_p THEN p.xcoor ELSE b.xcoor END AS xcoor,
       CASE WHEN use_p THEN p.ycoor ELSE b.ycoor END AS ycoor,
       CASE WHEN use_p THEN 'primary' ELSE 'backup' END AS source
FROM w
"""


def verify_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document exists (primary, backup, both) and whether revisions agree."""
    return mirror_status(load(spark, data_dir, "doc_store"), load(spark, data_dir, "doc_backup"))


def mirror_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in both stores whose revision or content differ, with the differing fields."""
    return content_diff(load(spark, data_dir, "doc_store"), load(spark, data_dir, "doc_backup"))


def repair_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick each document's winning revision and upsert it into both stores.

    The repaired stores are written as ``primary_repaired`` and
    ``backup_repaired``: rows already holding the winner are kept as they
    are, missing or losing rows are replaced, so repairing again changes
    nothing.  Returns the winners with the store they came from.
    """
    primary = load(spark, data_dir, "doc_store")
    backup = load(spark, data_dir, "doc_backup")
    # The winners are computed once and stored; both patches read them back.
    winners_path = table_path(spark, "mirror_winners", data_dir)
    write_table(winners(primary, backup), winners_path)
    win = spark.read.parquet(winners_path)
    for name, target in (("primary_repaired", primary), ("backup_repaired", backup)):
        patch = patch_for(target, win)
        cols = target.columns
        repaired = (target.join(patch.select("_id"), "_id", "left_anti").select(*cols)
                    .unionByName(patch.select(*cols)))
        write_table(repaired, table_path(spark, name, data_dir))
    return win.select("_id", "_rev", "lat", "lng", "flux", "URI", "timestamp", "xcoor", "ycoor",
                      "source")


MIRROR_CONTENT_DIFF_SQL = """
SELECT _id, primary_rev, backup_rev, fields FROM (
  SELECT p._id, p._rev AS primary_rev, b._rev AS backup_rev,
         list_filter([CASE WHEN p.URI IS DISTINCT FROM b.URI THEN 'URI' END,
                      CASE WHEN p.flux IS DISTINCT FROM b.flux THEN 'flux' END,
                      CASE WHEN p.lat IS DISTINCT FROM b.lat THEN 'lat' END,
                      CASE WHEN p.lng IS DISTINCT FROM b.lng THEN 'lng' END,
                      CASE WHEN p.timestamp IS DISTINCT FROM b.timestamp THEN 'timestamp' END,
                      CASE WHEN p.xcoor IS DISTINCT FROM b.xcoor THEN 'xcoor' END,
                      CASE WHEN p.ycoor IS DISTINCT FROM b.ycoor THEN 'ycoor' END], lambda x: x IS NOT NULL) AS fields
  FROM doc_store p JOIN doc_backup b ON p._id = b._id)
WHERE primary_rev <> backup_rev OR len(fields) > 0
"""
