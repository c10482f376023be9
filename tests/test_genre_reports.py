"""Genre reports that read the movies table through the genre key, against Python brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from reelhouse.operators.normalize import build_all
from reelhouse.plans import analytics
from reelhouse.tables import read_raw_export


def _whole(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    v = int(text.strip())
    return v if -2**31 <= v < 2**31 else None


@pytest.fixture(scope="module")
def data(spark, base_dir):
    tables = build_all(read_raw_export(spark, base_dir))
    movies = tables["movies"].collect()
    pairs = {(r.movie_tmdb_id, r.genre_id) for r in tables["movie_genres"].collect()}
    rows = defaultdict(list)
    for m in movies:
        k = _whole(m.tmdb_id)
        if k is not None:
            rows[k].append(m)
    return tables, rows, pairs


def test_genre_share_by_decade(data):
    tables, rows, pairs = data
    year = {}
    for k, ms in rows.items():
        ys = [int(m.release_date[:4]) for m in ms
              if m.release_date and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", m.release_date)]
        if ys:
            year[k] = min(ys)
    per = defaultdict(set)
    decade_movies = defaultdict(set)
    for k, g in pairs:
        if k in year:
            d = year[k] // 10 * 10
            per[(d, g)].add(k)
            decade_movies[d].add(k)
    expected = {key: (len(s), len(s) / len(decade_movies[key[0]])) for key, s in per.items()}
    got = {(r.decade, r.genre_id): (r.n_movies, r.share) for r in
           analytics.genre_share_by_decade(tables["movies"], tables["movie_genres"]).collect()}
    assert set(got) == set(expected)
    for key, (n, share) in expected.items():
        assert got[key][0] == n and abs(got[key][1] - share) < 1e-12


def test_budget_revenue_by_genre(data):
    tables, rows, pairs = data

    def most(ms, field):
        vals = [int(getattr(m, field)) for m in ms if getattr(m, field) and re.fullmatch(r"[0-9]+", getattr(m, field))]
        return max(vals) if vals else None

    money = {}
    for k, ms in rows.items():
        b, r = most(ms, "budget"), most(ms, "revenue")
        if b and r and b > 0 and r > 0:
            money[k] = (b, r)
    per = defaultdict(list)
    for k, g in pairs:
        if k in money:
            per[g].append(money[k])
    got = {r.genre_id: r for r in analytics.budget_revenue_by_genre(tables["movies"], tables["movie_genres"]).collect()}
    assert set(got) == set(per)
    for g, vals in per.items():
        row = got[g]
        assert row.n_movies == len(vals)
        assert abs(row.avg_budget - sum(b for b, _ in vals) / len(vals)) <= 1e-9 * row.avg_budget
        assert abs(row.avg_revenue - sum(r for _, r in vals) / len(vals)) <= 1e-9 * row.avg_revenue
        assert abs(row.avg_ratio - sum(r / b for b, r in vals) / len(vals)) <= 1e-9 * max(1.0, row.avg_ratio)


def test_top_rated_per_genre(data):
    tables, rows, pairs = data

    def votes(m):
        vc = int(m.vote_count.strip()) if m.vote_count and re.fullmatch(r"\s*[0-9]+\s*", m.vote_count) else None
        try:
            va = float(m.vote_average) if m.vote_average is not None else None
        except ValueError:
            va = None
        return vc, va

    def order_key(m):
        vc, va = votes(m)
        return (vc is not None, vc or 0, va is not None, va or 0.0, m.tmdb_id)

    best = {}
    for k, ms in rows.items():
        vc, va = votes(max(ms, key=order_key))
        if vc is not None and vc >= 50 and va is not None:
            best[k] = (va, vc)
    per = defaultdict(list)
    for k, g in pairs:
        if k in best:
            per[g].append((-best[k][0], -best[k][1], k))
    expected = {(g, i + 1): (k, -va, -vc) for g, lst in per.items()
                for i, (va, vc, k) in enumerate(sorted(lst)[:10])}
    got = {(r.genre_id, r.rank): (r.movie_tmdb_id, r.vote_average, r.vote_count) for r in
           analytics.top_rated_per_genre(tables["movies"], tables["movie_genres"]).collect()}
    assert got == expected
