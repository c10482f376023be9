"""The warehouse in shares: equal to a full build after each refresh, at a cost that follows the feed."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from reelhouse.operators.feed import merge_into_source, valid_messages
from reelhouse.operators.normalize import build_all
from reelhouse.plans.incremental import (
    build_shared_warehouse,
    read_shared_warehouse,
    refresh_shares,
    restore_feed_files,
    withdraw_feed_files,
)
from reelhouse.scratch import fresh_location
from reelhouse.sources.shares import SHARE, SharedTables
from reelhouse.tables import RAW_COLUMNS, read_raw_export, read_table


def contents(tables) -> dict[str, list]:
    return {t: as_bag(df.collect()) for t, df in read_shared_warehouse(tables).items()}


def rebuilt(export, feed) -> dict[str, list]:
    merged = merge_into_source(export, valid_messages(feed)).select(*RAW_COLUMNS)
    return {t: as_bag(df.collect()) for t, df in build_all(merged).items()}


def test_refreshes_equal_a_full_build(spark, base_dir):
    export, feed = read_raw_export(spark, base_dir), read_table(spark, base_dir, "movie_feed")
    root = fresh_location(spark, "warehouse")
    tables = build_shared_warehouse(export, root, shares=8)
    assert contents(tables) == {t: as_bag(df.collect()) for t, df in build_all(export).items()}
    half = feed.where(F.col("feed_offset") % 2 == 0)
    refresh_shares(tables, export, half)
    refresh_shares(SharedTables(spark, root), export, feed, feed.exceptAll(half))
    tables = SharedTables(spark, root)
    want = rebuilt(export, feed)
    assert contents(tables) == want
    refresh_shares(tables, export, feed)  # a message that comes again changes nothing
    assert contents(tables) == want
    with pytest.raises(RuntimeError):
        build_shared_warehouse(export, root)


def test_one_changed_movie_rewrites_one_share(spark, data_root):
    base = f"{data_root}/sf0.001"
    export, feed = read_raw_export(spark, base), read_table(spark, base, "movie_feed")
    tables = build_shared_warehouse(export, fresh_location(spark, "warehouse"), shares=16)
    refresh_shares(tables, export, feed)
    row = merge_into_source(export, valid_messages(feed)).where("id rlike '^[0-9]+$' and genres like '%name%'").orderBy("id").limit(1)
    change = row.select(F.lit(10**9).cast("bigint").alias("feed_offset"), F.lit("late").alias("feed_file"), *(
        F.lit(datetime(2030, 1, 1)).cast("timestamp_ntz").alias(c) for c in ("delivered_at", "updated_at")), F.lit("upsert").alias("op"),
        *[F.lit("New title").alias(c) if c == "title" else F.col(c) for c in RAW_COLUMNS]).cache()
    before = {t: spec["parts"][-1][0] for t, spec in tables.state["tables"].items()}
    refresh_shares(tables, export, feed.unionByName(change), change)
    written = {t: spec["parts"][-1][1] for t, spec in tables.state["tables"].items() if spec["parts"][-1][0] != before[t]}
    assert {t: len(shares) for t, shares in written.items()} == {
        "source": 1, "movies": 1, "movie_genres": 1, "movie_prod_companies": 1, "movie_prod_countries": 1}
    assert contents(tables) == rebuilt(export, feed.unionByName(change))


def test_withdrawn_files_leave_no_trace_until_they_are_restored(spark, base_dir):
    export, feed = read_raw_export(spark, base_dir), read_table(spark, base_dir, "movie_feed")
    tables = build_shared_warehouse(export, fresh_location(spark, "warehouse"), shares=8)
    refresh_shares(tables, export, feed)
    source = lambda kept: as_bag(merge_into_source(export, valid_messages(kept)).collect())
    names = sorted(r[0] for r in feed.select("feed_file").distinct().collect())[1::2]
    rest = feed.where(~F.col("feed_file").isin(names))
    withdraw_feed_files(tables, export, feed, names)
    withdraw_feed_files(tables, export, feed, names[:3])
    refresh_shares(tables, export, feed)  # a later run leaves them out
    assert as_bag(tables.read("source").collect()) == source(rest)
    assert contents(tables) == rebuilt(export, rest)
    restore_feed_files(tables, export, feed, names)
    assert as_bag(tables.read("source").collect()) == source(feed)


def test_tables_built_from_stored_rows_need_no_shuffle(spark):
    tables = SharedTables(spark, fresh_location(spark, "shares"), shares=4)
    rows = tables.stage("numbers", spark.range(100).selectExpr("string(id) id", "id n"), "id")
    built = rows.select("id", SHARE)
    assert "Exchange" not in built._jdf.queryExecution().toString()
    tables.write({"numbers": (rows, "id", None), "ids": (built, "id", None)})
    for share in range(4):
        held = sorted(r[0] for r in tables.read("ids", [share]).collect())
        assert held == sorted(r.id for r in tables.read("numbers", [share]).collect())
        assert held and tables.shares_of(tables.read("ids", [share])) == [share]
    assert all(".zstd." in f for f in tables.read("ids").inputFiles())
