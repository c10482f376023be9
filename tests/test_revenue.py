"""Revenue estimates: better than the median where revenues follow from other fields, and never worse."""

from __future__ import annotations

import numpy as np

from reelhouse.plans.revenue import revenue_forecast, revenue_forecast_job

SCHEMA = ("tmdb_id int, title string, budget bigint, revenue bigint, vote_count bigint, popularity double, runtime double, "
          "vote_average double, release_date date")


def made_up_movies(n: int) -> tuple[list[tuple], dict[int, float]]:
    """Movies that earn about three times their budget; every third revenue is unknown."""
    draw, rows, truth = np.random.default_rng(6), [], {}
    for k in range(n):
        budget = int(np.exp(draw.normal(15, 2)))
        truth[k] = 3 * budget * np.exp(draw.normal(0, 0.3))
        rows.append((k, f"Movie {k}", budget, [int(truth[k]), 0, None][k % 3] if k % 3 else int(truth[k]), 10, 1.0, 90.0, None, None))
    return rows, truth


def test_estimates_beat_the_median(spark):
    rows, truth = made_up_movies(600)
    got = revenue_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.tmdb_id for r in got} == {k for k, *_ in rows if k % 3} and {r.method for r in got} == {"regression"}
    known = [np.log(truth[k]) for k, *_ in rows if k % 3 == 0]
    error = np.mean([abs(np.log(r.revenue / truth[r.tmdb_id])) for r in got])
    assert error < 0.5 * np.mean([abs(np.log(truth[r.tmdb_id]) - np.median(known)) for r in got])
    assert 0.6 < np.mean([r.low <= truth[r.tmdb_id] <= r.high for r in got]) < 0.95


def test_without_known_revenues_there_are_no_estimates(spark):
    rows, _ = made_up_movies(9)
    got = revenue_forecast(spark.createDataFrame([(*r[:3], None, *r[4:]) for r in rows], SCHEMA)).collect()
    assert len(got) == 9 and {r.revenue for r in got} == {None}


def test_every_movie_without_revenue_gets_an_estimate(spark, base_dir):
    got = revenue_forecast_job(spark, base_dir).collect()
    assert got and all(0 < r.low <= r.high for r in got) and len({r.tmdb_id for r in got}) == len(got)
