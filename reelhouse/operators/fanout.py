"""Per-movie fan-out of the wide view, computed without building the view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import whole_int


def fanout_per_movie(movies: DataFrame, genres: DataFrame, companies: DataFrame,
                     countries: DataFrame) -> DataFrame:
    """Per distinct key text: its rows, its bridge matches and its wide-view rows.

    Every input is aggregated to one row per key before the joins, so the
    joins move one row per movie, whatever the fan-out.
    """
    m = movies.groupBy("tmdb_id").agg(F.count(F.lit(1)).alias("n_movie_rows")).withColumn(
        "__k", whole_int("tmdb_id"))
    g = genres.groupBy(F.col("movie_tmdb_id").alias("__k")).agg(F.count(F.lit(1)).alias("n_genre_rows"))
    c = companies.groupBy(F.col("movie_tmdb_id").alias("tmdb_id")).agg(F.count(F.lit(1)).alias("n_company_rows"))
    n = countries.groupBy(F.col("movie_tmdb_id").alias("tmdb_id")).agg(F.count(F.lit(1)).alias("n_country_rows"))
    out = m.join(c, "tmdb_id", "left").join(n, "tmdb_id", "left").join(g, "__k", "left")
    cnt = {x: F.coalesce(F.col(x), F.lit(0)).cast("bigint")
           for x in ("n_movie_rows", "n_genre_rows", "n_company_rows", "n_country_rows")}
    wide = cnt["n_movie_rows"] * F.greatest(cnt["n_genre_rows"], F.lit(1)) * F.greatest(
        cnt["n_company_rows"], F.lit(1)) * F.greatest(cnt["n_country_rows"], F.lit(1))
    return out.select("tmdb_id", *[cnt[x].alias(x) for x in cnt], wide.cast("bigint").alias("n_wide_rows"))
