"""Similar movies against an all-pairs brute force, with and without hot features."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from reelhouse.operators.normalize import build_all
from reelhouse.plans.similarity import movie_features, similar_movies
from reelhouse.tables import read_raw_export


def brute_force(rows, k=5):
    sets = defaultdict(set)
    for movie, f in rows:
        sets[movie].add(f)
    out = {}
    for a, fa in sets.items():
        scored = []
        for b, fb in sets.items():
            if a != b and fa & fb:
                scored.append((-len(fa & fb) / len(fa | fb), b))
        out[a] = [(b, -s) for s, b in sorted(scored)[:k]]
    return out


@pytest.mark.parametrize(("k", "hot_threshold"), [(5, 1000), (1, 3), (5, 3), (10, 3)])
def test_best_match_all_pairs(spark, base_dir, k, hot_threshold):
    tables = build_all(read_raw_export(spark, base_dir))
    features = movie_features(tables["movie_genres"], tables["movie_prod_companies"]).cache()
    expected = brute_force([(r.movie, r.f) for r in features.collect()], k)
    got = defaultdict(list)
    for r in similar_movies(features, k, hot_threshold).collect():
        got[r.movie_id].append((r.rank, r.other_id, r.similarity))
    assert set(got) == {a for a, lst in expected.items() if lst}
    for a, lst in got.items():
        lst.sort()
        assert [r for r, _, _ in lst] == list(range(1, len(lst) + 1))
        assert [(b, round(s, 12)) for _, b, s in lst] == [(b, round(s, 12)) for b, s in expected[a]]


@pytest.mark.parametrize("most_hot", [12, 2])
def test_profiles_are_not_compared_in_pairs(spark, most_hot):
    """Every set of up to four of nine popular features, four times; all are hot."""
    sets = [c for size in range(1, 5) for c in combinations("abcdefghi", size)] * 4
    rows = [(f"m{i:04}", f) for i, held in enumerate(sets) for f in held]
    got = defaultdict(list)
    for r in similar_movies(spark.createDataFrame(rows, "movie string, f string"), 5, 3, most_hot).orderBy("rank").collect():
        got[r.movie_id].append((r.other_id, round(r.similarity, 12)))
    assert got == {m: [(b, round(s, 12)) for b, s in best] for m, best in brute_force(rows).items()}
