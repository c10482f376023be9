"""Typed movies, weekly trends and recovered links against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from reelhouse.operators.feed import merge_into_source, valid_messages
from reelhouse.operators.normalize import build_movies
from reelhouse.plans import typed
from reelhouse.plans.recovery import recover_lost_links_job
from reelhouse.plans.trending import trending_movies
from reelhouse.tables import read_raw_export, read_table

VALUES = {
    typed.read_count: {" 12\n": 12, "0": 0, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "1.0": None, "-1": None, "": None, "١": None},
    typed.read_decimal: {"3": 3.0, " 4.50": 4.5, "5.": None, ".5": None, "1e3": None, "NaN": None},
    typed.read_flag: {"TRUE": True, " false ": False, "yes": None, "1": None},
    typed.read_date: {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2/9/1999": date(1999, 2, 9), "02/30/1999": None, "13/1/1999": None,
                      "0000-01-01": None, "0001-01-01": date(1, 1, 1), "1999-1-1": None, "1/1/99": None, "1999": None},
}


@pytest.mark.parametrize("read", VALUES, ids=lambda f: f.__name__)
def test_values(spark, read):
    df = spark.createDataFrame([(t,) for t in [*VALUES[read], None]], "t string")
    assert dict(map(tuple, df.select("t", read("t")).collect())) == VALUES[read] | {None: None}


def test_typed_movies(spark, base_dir):
    movies = build_movies(read_raw_export(spark, base_dir))
    best = {}
    for r in movies.collect():
        if re.fullmatch(r"\s*[+-]?[0-9]+\s*", r.tmdb_id) and abs(int(r.tmdb_id)) < 2**31:
            key = tuple((v is not None, v or "") for v in r)
            best[int(r.tmdb_id)] = max(best.get(int(r.tmdb_id), ((), None)), (key, r))
    got = {r.tmdb_id: r for r in typed.build_typed_movies_job(spark, base_dir).collect()}
    assert {i: (r.title, r.overview) for i, r in got.items()} == {i: (r.title, r.overview) for i, (_, r) in best.items()}
    lost = {(r.tmdb_id, r.column_name, r.value) for r in typed.unreadable_values(movies).collect()}
    for i, (_, r) in best.items():
        for c in typed.READERS:
            assert ((r.tmdb_id, c, r[c]) in lost) == (got[i][c] is None and r[c] is not None)


def test_trends_equal_the_difference_of_two_sources(spark, base_dir):
    export, valid = read_raw_export(spark, base_dir), valid_messages(read_table(spark, base_dir, "movie_feed"))
    got = defaultdict(list)
    for r in trending_movies(export, valid, top=5).orderBy("week_start", "rank").collect():
        got[r.week_start].append(tuple(r)[1:])
    for monday in sorted(got)[::5]:
        ends = []
        for end in (monday, monday + timedelta(7)):
            rows = merge_into_source(export, valid.where(F.col("updated_at") < F.lit(end).cast("timestamp_ntz"))).collect()
            ends.append({r.id: (float(r.popularity), r.title) for r in rows if re.fullmatch(r"\s*[0-9]+(\.[0-9]+)?\s*", r.popularity or "")})
        rises = sorted((ends[0][i][0] - now, i, title, now) for i, (now, title) in ends[1].items() if i in ends[0] and now > ends[0][i][0])
        assert monday.weekday() == 0
        assert got[monday] == [(k, i, title, now, pytest.approx(-fall)) for k, (fall, i, title, now) in enumerate(rises[:5], 1)]
