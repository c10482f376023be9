"""Estimates of unknown revenues, learnt from the movies whose revenue is known."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.normalize import build_movies
from reelhouse.plans.typed import typed_movies
from reelhouse.tables import read_raw_export

HOLDOUT_MODULUS = 5


def revenue_features(movies: DataFrame) -> DataFrame:
    """Typed movies with numeric features and ``label``, the logarithm of a known revenue; 0 counts as unknown."""
    known = lambda c: F.when(F.col(c) > 0, F.log(F.col(c).cast("double")))
    features = {"log_budget": known("budget"), "has_budget": (F.col("budget") > 0).cast("double"), "log_votes": F.log1p("vote_count"),
                "log_popularity": F.log1p("popularity"), "minutes": F.least("runtime", F.lit(600.0)), "rating": F.col("vote_average"),
                "age": (F.lit(2000) - F.year("release_date")).cast("double")}
    rows = movies.select("tmdb_id", "title", known("revenue").alias("label"), *[F.coalesce(x, F.lit(0.0)).alias(c) for c, x in features.items()])
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select("tmdb_id", "title", "label", "features")


def is_held_out() -> Column:
    """The fifth of the movies that only measures the error."""
    return F.pmod("tmdb_id", F.lit(HOLDOUT_MODULUS)) == 0


def revenue_forecast(movies: DataFrame, smoothing: float = 0.01) -> DataFrame:
    """``(tmdb_id, title, revenue, low, high, method)`` for each typed movie without a known revenue.

    A linear regression on logarithms competes with the plain median on held-out movies; the one with the smaller mean error
    makes the estimates, and ``method`` names it.  Four of five held-out revenues lie between ``low`` and ``high`` of their estimate.
    Without enough known revenues to learn from and to measure, all estimates are null.
    """
    rows = revenue_features(movies)
    train, test = rows.where(F.col("label").isNotNull() & ~is_held_out()), rows.where(F.col("label").isNotNull() & is_held_out())
    median = train.agg(F.percentile_approx("label", 0.5, 10_000)).first()[0]
    unknown = rows.where("label is null")
    if median is None or test.isEmpty():
        none = F.lit(None).cast("double")
        return unknown.select("tmdb_id", "title", none.alias("revenue"), none.alias("low"), none.alias("high"), F.lit(None).cast("string").alias("method"))
    model = Pipeline(stages=[LinearRegression(regParam=smoothing)]).fit(train)
    guesses = {"regression": F.col("prediction"), "median": F.lit(median)}
    errors = held_out_errors(model, test, guesses)
    method = min(errors, key=lambda m: errors[m][0])
    _, low, high = errors[method]
    scored, guess = model.transform(unknown), guesses[method]
    return scored.select("tmdb_id", "title", F.exp(guess).alias("revenue"), F.exp(guess + low).alias("low"), F.exp(guess + high).alias("high"),
                         F.lit(method).alias("method"))


def held_out_errors(model: PipelineModel, test: DataFrame, guesses: dict[str, Column]) -> dict[str, tuple[float, float, float]]:
    """For each way of guessing: the mean absolute error, and the errors below which a tenth and nine tenths lie."""
    scored = model.transform(test)
    row = scored.agg(*[x for g in guesses.values() for x in (
        F.avg(F.abs(F.col("label") - g)), F.percentile_approx(F.col("label") - g, [0.1, 0.9], 10_000))]).first()
    return {m: (row[2 * k], *row[2 * k + 1]) for k, m in enumerate(guesses)}


def revenue_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_forecast(typed_movies(build_movies(read_raw_export(spark, base_dir))))
