"""The feed streams keep every message, whatever order its files arrive in."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import as_bag
from reelhouse.operators.feed import merge_into_source, valid_messages
from reelhouse.operators.graph import connected_components
from reelhouse.sources.store import table_exists
from reelhouse.streaming.feed import run_dedup_feed, run_edit_bursts, run_feed_upsert, run_refresh_warehouse
from reelhouse.tables import read_raw_export, read_table


def land(feed, folder: str, newest_first: bool) -> None:
    """One file for each of six arrival spans; file times order them."""
    span = F.ntile(6).over(Window.orderBy("delivered_at"))
    feed.withColumn("span", span).coalesce(1).write.partitionBy("span").parquet(folder + "-parts")
    os.makedirs(folder)
    for k in range(1, 7):
        part = next(f for f in os.listdir(f"{folder}-parts/span={k}") if f.endswith(".parquet"))
        os.rename(f"{folder}-parts/span={k}/{part}", f"{folder}/{k}.parquet")
        when = 1_000_000_000 + (7 - k if newest_first else k) * 60
        os.utime(f"{folder}/{k}.parquet", (when, when))


@pytest.mark.parametrize("newest_first", [False, True])
def test_no_message_is_lost(spark, data_root, tmp_path, newest_first):
    feed = read_table(spark, f"{data_root}/sf0.001", "movie_feed")
    land(feed, str(tmp_path / "in"), newest_first)
    out = run_dedup_feed(spark, str(tmp_path / "in"), str(tmp_path / "out"), feed.schema, max_files=2)
    want = {r[0] for r in feed.select("feed_offset").distinct().collect()}
    assert sorted(r[0] for r in out.select("feed_offset").collect()) == sorted(want)


def test_bursts_do_not_depend_on_file_order(spark, data_root, tmp_path):
    feed = read_table(spark, f"{data_root}/sf0.001", "movie_feed")
    found = []
    for newest_first in (False, True):
        land(feed, str(tmp_path / f"in{newest_first}"), newest_first)
        out = run_edit_bursts(spark, str(tmp_path / f"in{newest_first}"), str(tmp_path / f"out{newest_first}"), feed.schema, 2, 2)
        found.append(sorted(map(tuple, out.collect())))
    assert found[0] == found[1] and found[0]


def deliver(source: str, landing: str, names: range) -> None:
    """Link some of the files that ``land`` made into a folder that a stream reads."""
    os.makedirs(landing, exist_ok=True)
    for k in names:
        os.link(f"{source}/{k}.parquet", f"{landing}/{k}.parquet")


def test_upserted_source_equals_the_merge_after_a_stop(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    export, feed = read_raw_export(spark, base), read_table(spark, base, "movie_feed")
    land(feed, str(tmp_path / "files"), newest_first=True)
    landing, root = str(tmp_path / "in"), str(tmp_path / "out")
    deliver(str(tmp_path / "files"), landing, range(1, 4))
    run_feed_upsert(spark, export, landing, root, feed.schema, max_files=1, compact_every=2)
    deliver(str(tmp_path / "files"), landing, range(4, 7))
    got = run_feed_upsert(spark, export, landing, root, feed.schema, max_files=1, compact_every=2)
    assert as_bag(got.collect()) == as_bag(merge_into_source(export, valid_messages(feed)).collect())


def test_unfinished_components_raise(spark):
    chain = spark.createDataFrame([(k + d, f"m{k}") for k in range(30) for d in (0, 1)], "node long, movie string")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_iter=1)


def test_a_leftover_folder_counts_as_a_table(spark, tmp_path):
    os.makedirs(tmp_path / "genres")
    assert table_exists(spark, str(tmp_path / "genres"))
    assert not table_exists(spark, str(tmp_path / "movies"))
