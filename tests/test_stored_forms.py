"""Tables stored as part files, payload validity, and mirrors with equal revisions but other content."""

import os

import pytest
from pyspark.sql import functions as F
from luxlake.operators.mirror import content_diff, patch_for, winners
from luxlake.plans import streams


@pytest.fixture(scope="module")
def both_forms(spark, data_root, tmp_path_factory):
    """The same rows, in order, as one file and as a folder of three part files."""
    single, parts = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("parts"))
    for name, order in (("messages", "published_at"), ("light_samples", "arrived_at")):
        rows = spark.read.parquet(f"{single}/{name}.parquet")
        cuts = rows.select(F.col(order).cast("double").alias("t")).approxQuantile("t", [0.33, 0.66], 0.0)
        t = F.col(order).cast("double")
        for part in (t <= cuts[0], (t > cuts[0]) & (t <= cuts[1]), t > cuts[1]):
            rows.where(part).orderBy(order).coalesce(1).write.mode("append").parquet(f"{parts}/{name}.parquet")
    return single, parts


@pytest.mark.parametrize("job", [streams.subscribe_topic, streams.ingest_messages_mirrored, streams.stream_tumbling_downsample,
                                 streams.stream_interval_mean])
def test_streams_read_part_files(spark, both_forms, job):
    single, parts = ([tuple(map(str, r)) for r in job(spark, folder).collect()] for folder in both_forms)
    assert single and sorted(single) == sorted(parts)


def test_repair_levels_content_of_equal_revisions(spark):
    schema = "_id string, _rev string, flux string, seq bigint"
    primary = spark.createDataFrame([("a", "1-x", "5", 1), ("b", "2-x", "6", 2)], schema)
    backup = spark.createDataFrame([("a", "1-x", "7", 8), ("b", "1-x", "6", 9), ("c", "1-x", None, 10)], schema)
    win = winners(primary, backup)
    patch = patch_for(backup, win)
    assert {tuple(r) for r in patch.select("_id", "_rev", "flux", "seq").collect()} == {("a", "1-x", "5", 8), ("b", "2-x", "6", 9)}
    repaired = backup.join(patch, "_id", "left_anti").unionByName(patch.select(backup.columns))
    assert content_diff(primary, repaired, ("flux",)).count() == 0 and patch_for(repaired, win).count() == 0
