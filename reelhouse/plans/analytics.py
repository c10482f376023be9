"""Reports over the warehouse: counts, rankings, pairs, shares and sketches.

Design rules followed throughout:

- aggregate before joining, so a movie or company held by many rows is
  collapsed map-side before the exchange;
- per-group top-k uses ``row_number`` under a ``<= k`` filter, which Spark
  plans as a partial group limit before the shuffle;
- pair counts are generated inside a movie's *distinct* set, so the work per
  movie is bounded by its own list, and pairs are pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import release_year, whole_int
from reelhouse.operators.fanout import fanout_per_movie
from reelhouse.operators.normalize import COMPANIES, COUNTRIES, GENRES, build_all
from reelhouse.tables import read_raw_export


def movie_counts(bridge: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: distinct movies and bridge rows (two-level, hot-key safe)."""
    per_movie = bridge.groupBy(*keys, "movie_tmdb_id").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n_movies"),
                                        F.sum("n").cast("bigint").alias("n_rows"))


def top_companies(companies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies on most distinct movies; ties by company id.

    ``orderBy().limit()`` runs as a per-partition top-k merged on the driver,
    so only ``k`` rows per partition ever move.
    """
    counts = companies.select("company_id", "movie_tmdb_id").distinct().groupBy("company_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_movies"))
    top = counts.orderBy(F.desc("n_movies"), F.asc("company_id")).limit(k)
    w = Window.orderBy(F.desc("n_movies"), F.asc("company_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "company_id", "n_movies")


def pair_counts(bridge: DataFrame, code: str, a: str, b: str) -> DataFrame:
    """Movies holding each pair of codes ``a < b`` together."""
    sets = bridge.select("movie_tmdb_id", code).distinct()
    left = sets.select("movie_tmdb_id", F.col(code).alias(a))
    right = sets.select("movie_tmdb_id", F.col(code).alias(b))
    return (left.join(right, "movie_tmdb_id").where(F.col(a) < F.col(b))
            .groupBy(a, b).agg(F.count(F.lit(1)).cast("bigint").alias("n_movies")))


def company_country_counts(companies: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct movies per (company, country) credited together."""
    c = companies.select("movie_tmdb_id", "company_id").distinct()
    n = countries.select("movie_tmdb_id", "country_code").distinct()
    return c.join(n, "movie_tmdb_id").groupBy("company_id", "country_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_movies"))


def movies_per_release_year(movies: DataFrame) -> DataFrame:
    """Movie rows and distinct keys per release year (null year is its own group)."""
    per_key = movies.groupBy(release_year("release_date").alias("release_year"), "tmdb_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("release_year").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                               F.count(F.lit(1)).cast("bigint").alias("n_ids"))


def movie_facts(movies: DataFrame) -> DataFrame:
    """Movie rows keyed by their whole-number key, for joins with the genre bridge."""
    return movies.select(whole_int("tmdb_id").alias("movie_tmdb_id"), "*").where(
        F.col("movie_tmdb_id").isNotNull())


def genre_share_by_decade(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Each genre's share of the genre movies of each release decade."""
    years = (movie_facts(movies).select("movie_tmdb_id", release_year("release_date").cast("int").alias("y"))
             .where(F.col("y").isNotNull()).groupBy("movie_tmdb_id").agg(F.min("y").alias("year")))
    pairs = genres.select("movie_tmdb_id", "genre_id").distinct().join(years, "movie_tmdb_id")
    pairs = pairs.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    per_genre = pairs.groupBy("decade", "genre_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_movies"))
    per_decade = pairs.select("decade", "movie_tmdb_id").distinct().groupBy("decade").agg(
        F.count(F.lit(1)).alias("n_decade"))
    return per_genre.join(per_decade, "decade").select(
        "decade", "genre_id", "n_movies", (F.col("n_movies") / F.col("n_decade")).cast("double").alias("share"))


def _digits(c: str):
    return F.when(F.col(c).rlike(r"^[0-9]+\z"), F.col(c)).cast("double")


def budget_revenue_by_genre(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean budget, revenue and revenue/budget of each genre's movies with both known."""
    money = (movie_facts(movies).groupBy("movie_tmdb_id")
             .agg(F.max(_digits("budget")).alias("budget"), F.max(_digits("revenue")).alias("revenue"))
             .where((F.col("budget") > 0) & (F.col("revenue") > 0)))
    pairs = genres.select("movie_tmdb_id", "genre_id").distinct().join(money, "movie_tmdb_id")
    return pairs.groupBy("genre_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_movies"),
        F.avg("budget").alias("avg_budget"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg(F.col("revenue") / F.col("budget")).alias("avg_ratio"))


def top_rated_per_genre(movies: DataFrame, genres: DataFrame, k: int = 10, min_votes: int = 50) -> DataFrame:
    """The ``k`` best-rated movies of each genre among those with enough votes."""
    vc = F.when(F.trim("vote_count").rlike(r"^[0-9]+\z"), F.trim("vote_count")).try_cast("bigint")
    va = F.col("vote_average").try_cast("double")
    best = (movie_facts(movies)
            .groupBy("movie_tmdb_id")
            .agg(F.max(F.struct(vc.alias("vote_count"), va.alias("vote_average"), F.col("tmdb_id"))).alias("b"))
            .select("movie_tmdb_id", "b.vote_count", "b.vote_average")
            .where((F.col("vote_count") >= min_votes) & F.col("vote_average").isNotNull()))
    pairs = genres.select("movie_tmdb_id", "genre_id").distinct().join(best, "movie_tmdb_id")
    w = Window.partitionBy("genre_id").orderBy(F.desc("vote_average"), F.desc("vote_count"),
                                               F.asc("movie_tmdb_id"))
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("genre_id", F.col("rank").cast("int"), "movie_tmdb_id", "vote_average", "vote_count"))


def approx_distinct_companies_per_country(companies: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct companies on each country's movies, within any relative error bound.

    A HyperLogLog sketch can miss by one on a group of a dozen companies (7%),
    so the count is exact: distinct (country, company) pairs are aggregated
    map-side first, and the pair domain is bounded by the country and company
    domains, not by the data volume.
    """
    c = companies.select("movie_tmdb_id", "company_id").distinct()
    n = countries.select("movie_tmdb_id", "country_code").distinct()
    pairs = n.join(c, "movie_tmdb_id").select("country_code", "company_id").distinct()
    est = pairs.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"))
    codes = countries.select("country_code").distinct()
    return codes.join(est, "country_code", "left").select(
        "country_code", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("n_companies"))


def approx_runtime_quantiles_by_genre(movies: DataFrame, genres: DataFrame,
                                      accuracy: int = 100000) -> DataFrame:
    """Greenwald-Khanna estimates of each genre's median and 90th percentile runtime."""
    runtime = (movie_facts(movies).groupBy("movie_tmdb_id")
               .agg(F.max(F.col("runtime").try_cast("double")).alias("runtime"))
               .where(F.col("runtime") > 0))
    pairs = genres.select("movie_tmdb_id", "genre_id").distinct().join(runtime, "movie_tmdb_id")
    q = F.percentile_approx("runtime", [0.5, 0.9], accuracy)
    return pairs.groupBy("genre_id").agg(q.alias("q")).select(
        "genre_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_companies(companies: DataFrame, share: float = 0.01) -> DataFrame:
    """Companies on at least ``share`` of the company bridge rows.

    Counting per company is a partial aggregation, and the number of all rows is
    a scalar subquery, so no task sees all companies; the counts are exact,
    which is within any estimate's tolerance.
    """
    counts = companies.groupBy("company_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = companies.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n_rows") >= total * share).select("company_id", F.col("n_rows").cast("double"))


def sample_movies_per_genre(genres: DataFrame, k: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``k`` movies per genre, drawn uniformly without replacement.

    Each (genre, movie) pair gets a pseudo-random key from a seeded hash, and
    the ``k`` smallest keys per genre are kept.  The key depends only on the
    pair and the seed, so a recomputed partition draws the same sample.
    """
    pairs = genres.select("genre_id", "movie_tmdb_id").distinct()
    key = F.xxhash64(F.lit(seed), F.col("genre_id"), F.col("movie_tmdb_id"))
    w = Window.partitionBy("genre_id").orderBy(key, F.col("movie_tmdb_id"))
    return pairs.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).select("genre_id", "movie_tmdb_id")


# Jobs over a folder of input tables -----------------------------------------

def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return build_all(read_raw_export(spark, base_dir))


def genre_movie_counts_job(spark, base_dir):
    return movie_counts(_tables(spark, base_dir)["movie_genres"], ["genre_id", "genre_name"])


def company_movie_counts_job(spark, base_dir):
    return movie_counts(_tables(spark, base_dir)["movie_prod_companies"], ["company_id"])


def country_movie_counts_job(spark, base_dir):
    return movie_counts(_tables(spark, base_dir)["movie_prod_countries"], ["country_code"])


def top_companies_job(spark, base_dir):
    return top_companies(_tables(spark, base_dir)["movie_prod_companies"])


def genre_pair_counts_job(spark, base_dir):
    return pair_counts(_tables(spark, base_dir)["movie_genres"], "genre_id", "genre_a", "genre_b")


def coproduction_pairs_job(spark, base_dir):
    return pair_counts(_tables(spark, base_dir)["movie_prod_companies"], "company_id", "company_a", "company_b")


def company_country_counts_job(spark, base_dir):
    t = _tables(spark, base_dir)
    return company_country_counts(t["movie_prod_companies"], t["movie_prod_countries"])


def movies_per_release_year_job(spark, base_dir):
    return movies_per_release_year(_tables(spark, base_dir)["movies"])


def genre_share_by_decade_job(spark, base_dir):
    t = _tables(spark, base_dir)
    return genre_share_by_decade(t["movies"], t["movie_genres"])


def budget_revenue_by_genre_job(spark, base_dir):
    t = _tables(spark, base_dir)
    return budget_revenue_by_genre(t["movies"], t["movie_genres"])


def top_rated_per_genre_job(spark, base_dir):
    t = _tables(spark, base_dir)
    return top_rated_per_genre(t["movies"], t["movie_genres"])


def wide_fanout_per_movie_job(spark, base_dir):
    t = _tables(spark, base_dir)
    return fanout_per_movie(t["movies"], t["movie_genres"], t["movie_prod_companies"], t["movie_prod_countries"])


def approx_distinct_companies_per_country_job(spark, base_dir):
    t = _tables(spark, base_dir)
    return approx_distinct_companies_per_country(t["movie_prod_companies"], t["movie_prod_countries"])


def approx_runtime_quantiles_by_genre_job(spark, base_dir):
    t = _tables(spark, base_dir)
    return approx_runtime_quantiles_by_genre(t["movies"], t["movie_genres"])


def approx_top_companies_job(spark, base_dir):
    return approx_top_companies(_tables(spark, base_dir)["movie_prod_companies"])


def sample_movies_per_genre_job(spark, base_dir):
    return sample_movies_per_genre(_tables(spark, base_dir)["movie_genres"])


def sort_genres_by_id_job(spark, base_dir):
    """The genre dimension in ascending numeric id order."""
    return _tables(spark, base_dir)[GENRES.dimension_table].orderBy("genre_id", "genre_name")


def sort_companies_by_code_job(spark, base_dir):
    """The company dimension ordered by company id as text."""
    return _tables(spark, base_dir)[COMPANIES.dimension_table].orderBy("company_id", "company_name")


def sort_countries_by_code_job(spark, base_dir):
    """The country dimension ordered by country code."""
    return _tables(spark, base_dir)[COUNTRIES.dimension_table].orderBy("country_code", "country_name")


def count_genres_job(spark, base_dir):
    """Rows of the genre dimension (an id with two spellings counts twice)."""
    return _tables(spark, base_dir)[GENRES.dimension_table].agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


# Reference SQL (DuckDB, over the input tables as views) ----------------------

MOVIES_PER_RELEASE_YEAR_SQL = """
SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(release_date, 1, 4) END
         AS release_year,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM movie_metadata WHERE id IS NOT NULL
GROUP BY 1
"""
