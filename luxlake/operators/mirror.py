"""Comparison and merge of two copies of a document store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Content fields compared between the stores, in ascending byte order.
CONTENT_FIELDS = ("URI", "flux", "lat", "lng", "timestamp", "xcoor", "ycoor")


def mirror_status(primary: DataFrame, backup: DataFrame) -> DataFrame:
    """One row per _id in either store: in_primary, in_backup, same_rev."""
    p = primary.select("_id", F.col("_rev").alias("_p_rev"), F.lit(True).alias("_in_p"))
    b = backup.select("_id", F.col("_rev").alias("_b_rev"), F.lit(True).alias("_in_b"))
    j = p.join(b, "_id", "full")
    in_p = F.coalesce("_in_p", F.lit(False))
    in_b = F.coalesce("_in_b", F.lit(False))
    return j.select("_id", in_p.alias("in_primary"), in_b.alias("in_backup"),
                    F.when(in_p & in_b, F.col("_p_rev") == F.col("_b_rev")).alias("same_rev"))


def content_diff(primary: DataFrame, backup: DataFrame, fields=CONTENT_FIELDS) -> DataFrame:
    """Documents in both stores whose _rev or content differ (NULL equals NULL).

    ``fields`` lists the differing content fields in ascending byte order;
    it is empty when only the revision differs.
    """
    p = primary.select("_id", F.col("_rev").alias("primary_rev"),
                       *[F.col(f).alias(f"_p_{f}") for f in fields])
    b = backup.select("_id", F.col("_rev").alias("backup_rev"),
                      *[F.col(f).alias(f"_b_{f}") for f in fields])
    j = p.join(b, "_id")
    names = sorted(fields, key=lambda s: s.encode())
    marks = F.array(*[F.when(~F.col(f"_p_{f}").eqNullSafe(F.col(f"_b_{f}")), F.lit(f)) for f in names])
    j = j.withColumn("fields", F.filter(marks, lambda x: x.isNotNull()))
    return (j.where((F.col("primary_rev") != F.col("backup_rev")) | (F.size("fields") > 0))
             .select("_id", "primary_rev", "backup_rev", "fields"))


def revision_number(rev) -> F.Column:
    """The integer before '-' in a revision such as ``3-ab12...``."""
    c = F.col(rev) if isinstance(rev, str) else rev
    return F.split_part(c, F.lit("-"), F.lit(1)).try_cast("bigint")


def winners(primary: DataFrame, backup: DataFrame) -> DataFrame:
    """Each document's winning row and its ``source`` ('primary' or 'backup').

    A document in one store wins there.  Otherwise the larger revision
    number wins, then the larger revision text in byte order, then the
    primary.
    """
    cols = [c for c in primary.columns if c != "seq"]
    p = primary.select(F.struct(*cols).alias("p"))
    b = backup.select(F.struct(*cols).alias("b"))
    j = p.join(b, F.col("p._id") == F.col("b._id"), "full")
    pn, bn = revision_number(F.col("p._rev")), revision_number(F.col("b._rev"))
    use_p = (F.when(F.col("b").isNull(), True).when(F.col("p").isNull(), False)
              .when(pn > bn, True).when(pn < bn, False)
              .otherwise(F.col("p._rev") >= F.col("b._rev")))
    win = F.when(use_p, F.col("p")).otherwise(F.col("b"))
    return j.select(win.alias("w"), F.when(use_p, "primary").otherwise("backup").alias("source")) \
            .select("w.*", "source")


def patch_for(target: DataFrame, win: DataFrame) -> DataFrame:
    """Winning rows to upsert into ``target``: documents it lacks, or holds with another revision or content.

    A replaced document keeps its ``seq`` in ``target``; a new one has none.
    """
    fields = [c for c in target.columns if c in win.columns and c != "_id"]
    held = target.select("_id", F.struct(*target.columns).alias("_held"))
    same = F.lit(True)
    for c in fields:
        same = same & F.col(c).eqNullSafe(F.col(f"_held.{c}"))
    out = win.join(held, "_id", "left").where(F.col("_held").isNull() | ~same)
    if "seq" in target.columns and "seq" not in win.columns:
        out = out.withColumn("seq", F.col("_held.seq"))
    return out.drop("_held")
