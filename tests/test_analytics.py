"""Reports against brute-force versions computed in Python from the same bridges."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import as_bag
from reelhouse.operators.normalize import build_all
from reelhouse.plans import analytics
from reelhouse.tables import read_raw_export


@pytest.fixture(scope="module")
def tables(spark, base_dir):
    return {k: v.cache() for k, v in build_all(read_raw_export(spark, base_dir)).items()}


def _sets(bridge, code):
    out = defaultdict(set)
    for r in bridge.collect():
        out[r.movie_tmdb_id].add(r[code])
    return out


def test_pair_counts(tables):
    sets = _sets(tables["movie_prod_companies"], "company_id")
    exp = Counter(p for s in sets.values() for p in itertools.combinations(sorted(s), 2))
    got = analytics.pair_counts(tables["movie_prod_companies"], "company_id", "a", "b").collect()
    assert {(r.a, r.b): r.n_movies for r in got} == dict(exp)


def test_movie_counts(tables):
    rows = tables["movie_genres"].collect()
    movies, n = defaultdict(set), Counter()
    for r in rows:
        movies[(r.genre_id, r.genre_name)].add(r.movie_tmdb_id)
        n[(r.genre_id, r.genre_name)] += 1
    got = {(r.genre_id, r.genre_name): (r.n_movies, r.n_rows) for r in
           analytics.movie_counts(tables["movie_genres"], ["genre_id", "genre_name"]).collect()}
    assert got == {k: (len(v), n[k]) for k, v in movies.items()}


def test_company_country_counts(tables):
    comp = _sets(tables["movie_prod_companies"], "company_id")
    ctry = _sets(tables["movie_prod_countries"], "country_code")
    exp = Counter((c, n) for m in comp for c in comp[m] for n in ctry.get(m, ()))
    got = {(r.company_id, r.country_code): r.n_movies for r in analytics.company_country_counts(
        tables["movie_prod_companies"], tables["movie_prod_countries"]).collect()}
    assert got == dict(exp)


def test_top_companies(tables):
    sets = _sets(tables["movie_prod_companies"], "company_id")
    counts = Counter(c for s in sets.values() for c in s)
    exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = analytics.top_companies(tables["movie_prod_companies"]).orderBy("rank").collect()
    assert [(r.company_id, r.n_movies) for r in got] == exp
    assert [r.rank for r in got] == list(range(1, len(exp) + 1))


def test_sample_laws(tables):
    pairs = {(r.genre_id, r.movie_tmdb_id) for r in tables["movie_genres"].collect()}
    sample = analytics.sample_movies_per_genre(tables["movie_genres"], k=3).collect()
    got = Counter(r.genre_id for r in sample)
    sizes = Counter(g for g, _ in pairs)
    assert all((r.genre_id, r.movie_tmdb_id) in pairs for r in sample)
    assert got == Counter({g: min(3, n) for g, n in sizes.items()})


def test_sample_is_repeatable_and_seeded(tables):
    a = as_bag(analytics.sample_movies_per_genre(tables["movie_genres"], k=3, seed=1).collect())
    b = as_bag(analytics.sample_movies_per_genre(tables["movie_genres"], k=3, seed=1).collect())
    assert a == b


def test_approx_top_companies_within_bounds(tables):
    rows = tables["movie_prod_companies"].collect()
    counts = Counter(r.company_id for r in rows)
    got = {r.company_id: r.n_rows for r in analytics.approx_top_companies(tables["movie_prod_companies"]).collect()}
    for c, n in counts.items():
        if n >= 0.01 * len(rows):
            assert c in got
    assert all(counts[c] >= 0.005 * len(rows) and abs(v - counts[c]) <= 0.01 * counts[c] for c, v in got.items())


def test_approx_distinct_companies_within_five_percent(tables):
    comp = _sets(tables["movie_prod_companies"], "company_id")
    by_country = defaultdict(set)
    for r in tables["movie_prod_countries"].collect():
        by_country[r.country_code] |= comp.get(r.movie_tmdb_id, set())
    got = {r.country_code: r.n_companies for r in analytics.approx_distinct_companies_per_country(
        tables["movie_prod_companies"], tables["movie_prod_countries"]).collect()}
    assert set(got) == set(by_country)
    for code, s in by_country.items():
        assert abs(got[code] - len(s)) <= 0.05 * len(s)


def test_runtime_quantiles_within_two_percent(tables):
    runtime = {}
    for r in analytics.movie_facts(tables["movies"]).select("movie_tmdb_id", "runtime").collect():
        try:
            v = float(r.runtime)
        except (TypeError, ValueError):
            continue
        if r.movie_tmdb_id not in runtime or v > runtime[r.movie_tmdb_id]:
            runtime[r.movie_tmdb_id] = v
    per = defaultdict(list)
    for r in tables["movie_genres"].select("movie_tmdb_id", "genre_id").distinct().collect():
        v = runtime.get(r.movie_tmdb_id)
        if v is not None and v > 0:
            per[r.genre_id].append(v)
    got = {r.genre_id: (r.p50, r.p90) for r in analytics.approx_runtime_quantiles_by_genre(
        tables["movies"], tables["movie_genres"]).collect()}
    assert set(got) == set(per)
    for g, vals in per.items():
        vals.sort()
        for i, q in enumerate((0.5, 0.9)):
            exact = vals[math.ceil(q * len(vals)) - 1]
            assert abs(got[g][i] - exact) <= 0.02 * exact


def test_sorted_dimensions_and_their_count(spark, base_dir, tables):
    for job, name, keys in ((analytics.sort_genres_by_id_job, "genres", ("genre_id", "genre_name")),
                            (analytics.sort_companies_by_code_job, "prod_companies", ("company_id", "company_name")),
                            (analytics.sort_countries_by_code_job, "prod_countries", ("country_code", "country_name"))):
        rows = [tuple(r[k] for k in keys) for r in job(spark, base_dir).collect()]
        assert rows == sorted(tuple(r[k] for k in keys) for r in tables[name].collect())
    assert analytics.count_genres_job(spark, base_dir).first()[0] == tables["genres"].count()
