"""Genre tagging: shape of the output and accuracy on held-out movies."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from reelhouse.operators.normalize import build_all
from reelhouse.plans import tagger
from reelhouse.tables import read_raw_export


def test_tags_are_ranked_scores_and_beat_the_bar(spark, data_root):
    tables = build_all(read_raw_export(spark, f"{data_root}/sf0.01"))
    tags = tagger.genre_tagger(tables["movies"], tables["movie_genres"]).cache()
    rows = tags.collect()
    by_movie = defaultdict(list)
    for r in rows:
        by_movie[r.movie_tmdb_id].append(r)
    genre_ids = {r.genre_id for r in tables["movie_genres"].select("genre_id").distinct().collect()}
    for tags_of in by_movie.values():
        tags_of.sort(key=lambda r: r.rank)
        assert [r.rank for r in tags_of] == list(range(1, len(tags_of) + 1)) and len(tags_of) <= 3
        assert all(0.0 <= r.score <= 1.0 and r.genre_id in genre_ids for r in tags_of)
        assert all(a.score >= b.score for a, b in zip(tags_of, tags_of[1:]))
    docs = tagger.movie_documents(tables["movies"])
    with_overview = {r.movie_tmdb_id for r in docs.where(F.col("has_overview")).select("movie_tmdb_id").collect()}
    assert set(by_movie) == with_overview
    accuracy = tagger.holdout_accuracy(tags, tables["movie_genres"])
    assert accuracy >= 0.7
    quality = tagger.tagger_quality(tags, tables["movie_genres"]).collect()
    tagged = sum(r.n_tagged for r in quality)
    assert tagged > 0 and abs(sum(r.n_correct for r in quality) / tagged - accuracy) < 1e-9
    assert all(r.precision is None or 0.0 <= r.precision <= 1.0 for r in quality)
    assert all(r.recall is None or 0.0 <= r.recall <= 1.0 for r in quality)
