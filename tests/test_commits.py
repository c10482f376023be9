"""The commit log behind exactly-once batch outputs, and shared scratch locations."""

from __future__ import annotations

from reelhouse.scratch import checkpoint_root, cut_lineage, fresh_location


def test_locations_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert fresh_location(spark, "z").startswith(root + "/")


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df)
    assert sorted(tuple(r) for r in cut.collect()) == [(i, 2 * i) for i in range(100)]
    assert "LogicalRDD" in cut._jdf.queryExecution().analyzed().toString()
