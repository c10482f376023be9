"""Daily genre sizes against a rebuild of every day's source."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from reelhouse.operators.feed import merge_into_source, valid_messages
from reelhouse.operators.normalize import GENRES, build_bridge
from reelhouse.plans.catalog import genre_catalog_by_day
from reelhouse.tables import FEED_COLUMNS, RAW_COLUMNS, read_raw_export, read_table


def rebuilt(export, valid, day: date) -> dict[int, int]:
    source = merge_into_source(export, valid.where(F.to_date("updated_at") <= F.lit(day)))
    counts = build_bridge(source, GENRES).groupBy("genre_id").agg(F.countDistinct("movie_tmdb_id").alias("n"))
    return {r.genre_id: r.n for r in counts.collect()}


def by_day(df) -> dict[date, dict[int, int]]:
    out = {}
    for r in df.collect():
        out.setdefault(r.day, {})[r.genre_id] = r.n_movies
    return out


def test_days_equal_a_rebuild(spark, base_dir):
    export, valid = read_raw_export(spark, base_dir), valid_messages(read_table(spark, base_dir, "movie_feed")).cache()
    got = by_day(genre_catalog_by_day(export, valid))
    first, last = valid.agg(F.to_date(F.min("updated_at")), F.to_date(F.max("updated_at"))).first()
    assert sorted(got) == [first + timedelta(k) for k in range((last - first).days + 1)]
    for day in (first, first + timedelta(4), first + timedelta(40), last):
        assert got[day] == rebuilt(export, valid, day)
    valid.unpersist()


def test_quiet_days_and_ids_that_are_one_movie(spark):
    drama, comedy = "[{'id': 1, 'name': 'Drama'}]", "[{'id': 2, 'name': 'Comedy'}]"
    blank = dict.fromkeys(RAW_COLUMNS)
    export = spark.createDataFrame([tuple((blank | {"id": i, "genres": g}).values()) for i, g in [("7", drama), ("8", drama), ("8", None)]],
                                   ", ".join(f"{c} string" for c in RAW_COLUMNS))
    # Made-up changes: " 7" is movie 7 too, and leaves before "7" does; the comedy of the second day lasts for hours only.
    changes = [(1, " 7", "upsert", 1, 5, drama), (2, " 7", "delete", 2, 5, None), (3, "7", "upsert", 2, 6, comedy), (4, "7", "delete", 2, 7, None),
               (5, "9", "upsert", 5, 1, comedy)]
    rows = [(k, "f", datetime(2026, 1, 9), datetime(2026, 1, day, hour), op, *(blank | {"id": i, "genres": g}).values()) for k, i, op, day, hour, g in changes]
    types = ["bigint", "string", "timestamp_ntz", "timestamp_ntz", "string"] + ["string"] * len(RAW_COLUMNS)
    feed = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(FEED_COLUMNS, types)))
    got = by_day(genre_catalog_by_day(export, feed))
    want = {date(2026, 1, 1): {1: 2}} | {date(2026, 1, d): {1: 1} for d in (2, 3, 4)} | {date(2026, 1, 5): {1: 1, 2: 1}}
    assert got == want
