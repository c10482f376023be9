"""Change-feed semantics on made-up messages, and the blocked scans against plain windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import as_bag
from reelhouse.operators.feed import merge_into_source, messages, valid_messages
from reelhouse.operators.sequence import next_value, prior_max, running_total
from reelhouse.plans.feed import change_history, deleted_movies, late_messages, new_movies
from reelhouse.tables import FEED_META_COLUMNS, RAW_COLUMNS

T0 = dt.datetime(2026, 1, 1)


def _raw(**values):
    return tuple(values.get(c) for c in RAW_COLUMNS)


def _feed(spark, rows):
    full = []
    for offset, delivered_h, updated_h, op, ident, title in rows:
        meta = (offset, f"delta_{offset}.csv", T0 + dt.timedelta(hours=delivered_h),
                T0 + dt.timedelta(hours=updated_h), op)
        full.append(meta + _raw(id=ident, title=title))
    schema = ("feed_offset bigint, feed_file string, delivered_at timestamp_ntz, updated_at timestamp_ntz, op string, "
              + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    return spark.createDataFrame(full, schema)


def _export(spark, rows):
    return spark.createDataFrame([_raw(id=i, title=t, budget=b) for i, t, b in rows],
                                 ", ".join(f"{c} string" for c in RAW_COLUMNS))


# Made-up feed for the test: a copy, a late message, a delete, invalid ops, a null key.
FEED = [
    (1, 1, 0, "upsert", "10", "Ten v1"),
    (1, 1, 0, "upsert", "10", "Ten v1"),
    (2, 5, 4, " UPSERT ", "10", "Ten v2"),
    (3, 6, 2, "upsert", "10", "Ten late"),
    (4, 7, 6, "delete", "11", None),
    (5, 8, 3, "upsert", "11", "Eleven old"),
    (6, 9, 9, "merge", "12", "Twelve"),
    (7, 9, 9, None, "12", "Twelve"),
    (8, 10, 10, "upsert", None, "Nobody"),
    (9, 11, 11, "upsert", "13", "Thirteen"),
]
EXPORT = [("10", "Ten", "1"), ("11", "Eleven", "2"), ("12", "Twelve", "3"), ("12", "Twelve", "4"), (None, "x", "5")]


def test_merge_applies_versions_in_change_order(spark):
    valid = valid_messages(messages(_feed(spark, FEED)))
    merged = {r.id: r for r in merge_into_source(_export(spark, EXPORT), valid).collect()}
    assert set(merged) == {"10", "12", "13"}
    assert merged["10"].title == "Ten v2" and merged["10"].version_offset == 2
    assert merged["12"].budget == "4" and merged["12"].version_offset is None
    assert merged["13"].title == "Thirteen"


def test_late_and_deleted_and_new(spark):
    valid = valid_messages(messages(_feed(spark, FEED)))
    late = {r.feed_offset: r.lag_seconds for r in late_messages(valid).collect()}
    assert late == {3: 4 * 3600, 5: 5 * 3600}
    deleted = [(r.id, r.feed_offset) for r in deleted_movies(_export(spark, EXPORT), valid).collect()]
    assert deleted == [("11", 4)]
    added = [(r.id, r.title) for r in new_movies(_export(spark, EXPORT), valid).collect()]
    assert added == [("13", "Thirteen")]


def test_history_intervals(spark):
    valid = valid_messages(messages(_feed(spark, FEED)))
    h = {r.feed_offset: r for r in change_history(valid).collect()}
    assert h[1].valid_to == T0 + dt.timedelta(hours=2) and not h[1].is_current
    assert h[3].valid_to == T0 + dt.timedelta(hours=4)
    assert h[2].valid_to is None and h[2].is_current
    assert h[5].valid_to == T0 + dt.timedelta(hours=6) and h[4].is_current


def test_meta_columns_first():
    assert FEED_META_COLUMNS[0] == "feed_offset"


def _sequence_rows(spark):
    # Made-up ordered values: one hot key spread over many blocks, ties in order, nulls in value.
    rows = []
    for i in range(300):
        key = "hot" if i % 3 else f"k{i % 7}"
        rows.append((key, i // 2, i // 40, None if i % 11 == 0 else (i * 37) % 101))
    return spark.createDataFrame(rows, "k string, o bigint, b bigint, v bigint")


def test_prior_max_equals_plain_window(spark):
    df = _sequence_rows(spark)
    got = prior_max(df, ["k"], "o", "b", F.col("v"), "p").select("k", "o", "v", "p")
    w = Window.partitionBy("k").orderBy("o").rangeBetween(Window.unboundedPreceding, -1)
    exp = df.select("k", "o", "v", F.max("v").over(w).alias("p"))
    assert as_bag(got.collect()) == as_bag(exp.collect())


def test_running_total_equals_plain_window(spark):
    df = _sequence_rows(spark).withColumn("o", F.monotonically_increasing_id())
    for how, agg in (("sum", F.sum), ("max", F.max)):
        for inclusive in (True, False):
            got = running_total(df, ["k"], "o", "b", F.col("v"), "r", how=how, inclusive=inclusive)
            end = Window.currentRow if inclusive else -1
            w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, end)
            plain = agg("v").over(w)
            if how == "sum":
                plain = F.coalesce(plain, F.lit(0))
            exp = df.select("k", "o", "v", plain.alias("r"))
            assert as_bag(got.select("k", "o", "v", "r").collect()) == as_bag(exp.collect())


def test_next_value_equals_lead(spark):
    df = _sequence_rows(spark).withColumn("o", F.col("o") * 1000 + F.monotonically_increasing_id() % 1000)
    got = next_value(df, ["k"], ["o"], "b", "v", "n").select("k", "o", "n")
    exp = df.select("k", "o", F.lead("v").over(Window.partitionBy("k").orderBy("o")).alias("n"))
    assert as_bag(got.collect()) == as_bag(exp.collect())
