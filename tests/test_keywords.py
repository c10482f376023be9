"""The keyword index against a plain BM25 calculation, and its searches."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.titles import normalize_text
from reelhouse.operators.normalize import build_movies
from reelhouse.plans.keywords import keyword_search, keyword_search_index_job, write_keyword_index
from reelhouse.scratch import fresh_location
from reelhouse.tables import read_raw_export


def plain_index(rows) -> dict[tuple[str, str], tuple[int, float]]:
    best = {}
    for r in rows:
        key = tuple((v is not None, v or "") for v in r)
        if r.tmdb_id not in best or key > best[r.tmdb_id][0]:
            best[r.tmdb_id] = key, r
    words = {i: Counter(((normalize_text(r.title) or "") + " " + (normalize_text(r.overview) or "")).split()) for i, (_, r) in best.items()}
    words = {i: c for i, c in words.items() if c}
    holders = Counter(w for c in words.values() for w in c)
    mean = sum(map(Counter.total, words.values())) / len(words)
    return {(w, i): (tf, math.log(1 + (len(words) - holders[w] + 0.5) / (holders[w] + 0.5)) * tf * 2.2
                     / (tf + 1.2 * (0.25 + 0.75 * c.total() / mean))) for i, c in words.items() for w, tf in c.items()}


def test_index_equals_a_plain_calculation(spark, base_dir):
    got = {(r.word, r.tmdb_id): (r.tf, r.weight) for r in keyword_search_index_job(spark, base_dir).collect()}
    want = plain_index(build_movies(read_raw_export(spark, base_dir)).collect())
    assert got.keys() == want.keys()
    assert all(got[k][0] == tf and got[k][1] == pytest.approx(weight, rel=1e-12) for k, (tf, weight) in want.items())


def test_searches_rank_by_weight_and_read_only_their_words(spark):
    rows = [("1", "Café nights", "A quiet river."), ("2", "River", "river, RIVER!"), ("3", None, None), ("4", "Other", "words")]
    movies = spark.createDataFrame(rows, "tmdb_id string, title string, overview string")
    index = write_keyword_index(movies, fresh_location(spark, "keywords"))
    found = keyword_search(index, "the CAFE river")
    assert [r.tmdb_id for r in found.collect()] == ["1", "2"]
    weights = {(r.word, r.tmdb_id): r.weight for r in index.collect()}
    assert found.first().score == pytest.approx(weights["cafe", "1"] + weights["river", "1"])
    assert "PushedFilters: [In(word, [cafe,river,the])]" in found._jdf.queryExecution().toString()
    assert keyword_search(index, "--").count() == 0
    assert write_keyword_index(movies.where(F.lit(False)), fresh_location(spark, "keywords")).count() == 0
