"""Most similar movies by shared genres and production companies (Jaccard index).

A movie's features are ``g<genre_id>`` and ``c<company_id>``.  Listing every
pair of movies that share a popular genre grows with the square of that
genre's movies, so pairs are found in two exact ways:

- *Cold* features (held by at most ``hot_threshold`` movies) are self-joined;
  each such group has a bounded size, so its pairs are bounded too.
- Pairs that share only *hot* features have a similarity that depends only on
  each movie's profile: its set of hot features and its number of features.
  Every set of hot features that a profile holds keeps the ``k + 1`` movies with
  the fewest features, then the smallest ids, among those that hold the whole
  set.  A profile looks up all of its own subsets.  A match that shares exactly
  such a set is among these movies, unless ``k`` others are at least as similar
  and come first.

So the work grows with the movies and their subsets, not with pairs of movies or
profiles.  Profiles of more than ``most_hot`` features have too many subsets;
these few are compared with every profile that shares a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.intermediate import leftovers_deleted, stored
from reelhouse.operators.normalize import build_all
from reelhouse.tables import read_raw_export


def movie_features(genres: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct ``(movie, feature)``: movie keys as text, features ``g<id>`` and ``c<id>``."""
    g = genres.select(F.col("movie_tmdb_id").cast("string").alias("movie"),
                      F.concat(F.lit("g"), F.col("genre_id").cast("string")).alias("f"))
    c = companies.select(F.col("movie_tmdb_id").alias("movie"), F.concat(F.lit("c"), F.col("company_id")).alias("f"))
    return g.unionByName(c).distinct()


def _hot_matches(profiles: DataFrame, k: int, most_hot: int) -> DataFrame:
    """``(p, other, similarity)``: the ``k + 1`` best movies of each profile by its hot features alone.

    ``profiles`` has ``p``, ``n`` features, ``hot_set`` and in ``ids`` the ``k + 1`` smallest movies.
    """
    similarity = lambda shared: F.col(shared) / (F.col("na") + F.col("nb") - F.col(shared))
    few = F.size("hot_set") <= most_hot
    picks = F.sequence(F.lit(1), (F.pow(F.lit(2.0), F.size("hot_set")) - 1).cast("int"))
    texts = F.col("hot_set").cast("array<string>")
    subsets = profiles.where(few).select("p", "n", "ids", texts.alias("texts"), F.explode(picks).alias("pick")).select(
        "p", "n", "ids", F.bit_count("pick").alias("shared"), F.array_join(F.filter("texts", lambda x, i: F.call_function(
            "shiftright", F.col("pick"), i).bitwiseAND(F.lit(1)) == 1), ",").alias("subset"))
    first = Window.partitionBy("subset").orderBy("nb", "other")
    holders = (subsets.select("subset", F.col("n").alias("nb"), F.explode("ids").alias("other"))
               .withColumn("r", F.row_number().over(first)).where(F.col("r") <= k + 1)
               .groupBy("subset").agg(F.collect_list(F.struct("nb", "other")).alias("holders")))
    found = (subsets.select("subset", "p", F.col("n").alias("na"), "shared").join(holders, "subset")
             .select("p", "na", "shared", "holders").repartition("p")
             .select("p", "na", "shared", F.explode("holders").alias("h")).select("p", "na", "shared", "h.*")
             .select("p", "other", similarity("shared").alias("similarity")))

    # Profiles with many hot features, against all others and the other way round.
    of = lambda df, side: df.select(F.col("p").alias(f"p{side}"), F.col("n").alias(f"n{side}"), F.explode("hot_set").alias("f"))
    pairs = of(profiles.where(~few), "a").join(of(profiles, "b"), "f").groupBy("pa", "na", "pb", "nb").agg(
        F.count(F.lit(1)).alias("shared")).select("pa", "pb", similarity("shared").alias("similarity"))
    back = pairs.join(profiles.where(few).select(F.col("p").alias("pb")), "pb", "left_semi").select(
        F.col("pb").alias("pa"), F.col("pa").alias("pb"), "similarity")
    large = pairs.unionByName(back).join(profiles.select(F.col("p").alias("pb"), "ids"), "pb").select(
        F.col("pa").alias("p"), F.explode("ids").alias("other"), "similarity")
    best = Window.partitionBy("p").orderBy(F.desc("similarity"), F.asc("other"))
    return (found.groupBy("p", "other").agg(F.max("similarity").alias("similarity")).unionByName(large)
            .withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1).drop("r"))


def similar_movies(features: DataFrame, k: int = 5, hot_threshold: int = 50, most_hot: int = 12) -> DataFrame:
    """``(movie_id, rank, other_id, similarity)``: each movie's ``k`` most similar others.

    The result is exact for any ``hot_threshold`` and ``most_hot``; they only decide how pairs are found.
    """
    with leftovers_deleted(features.sparkSession):
        features = stored(features, "movie-features")
        freq = stored(features.groupBy("f").agg(F.count(F.lit(1)).alias("n_f")).select(
            "f", F.when(F.col("n_f") > hot_threshold, F.monotonically_increasing_id()).alias("hot")), "features")
        mf = stored(features.join(freq, "f"), "movie-features")
        movies = stored(mf.groupBy("movie").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("hot")).alias("hot_set")), "movie-profiles")

        # Pairs sharing a cold feature, with their exact similarity.
        cold = mf.where("hot is null").select("movie", "f")
        shared_cold = (cold.alias("a").join(cold.alias("b"), "f").where(F.col("a.movie") != F.col("b.movie"))
                       .groupBy(F.col("a.movie").alias("movie"), F.col("b.movie").alias("other"))
                       .agg(F.count(F.lit(1)).alias("shared")))
        ma = movies.select(F.col("movie"), F.col("n").alias("na"), F.col("hot_set").alias("ha"))
        mb = movies.select(F.col("movie").alias("other"), F.col("n").alias("nb"), F.col("hot_set").alias("hb"))
        inter = F.col("shared") + F.size(F.array_intersect("ha", "hb"))
        cold_pairs = shared_cold.join(ma, "movie").join(mb, "other").select(
            "movie", "other", (inter / (F.col("na") + F.col("nb") - inter)).alias("similarity"))

        hot = movies.where(F.size("hot_set") > 0)
        by_profile = Window.partitionBy("hot_set", "n").orderBy("movie")
        profiles = stored(hot.withColumn("r", F.row_number().over(by_profile)).where(F.col("r") <= k + 1).groupBy("hot_set", "n").agg(
            F.collect_list("movie").alias("ids")).withColumn("p", F.monotonically_increasing_id()), "profiles")
        matches = stored(_hot_matches(profiles, k, most_hot), "profile-matches")
        hot_pairs = (hot.join(profiles.select("hot_set", "n", "p"), ["hot_set", "n"]).select("movie", "p").join(matches, "p")
                     .where(F.col("movie") != F.col("other")).select("movie", "other", "similarity"))

        candidates = cold_pairs.unionByName(hot_pairs).groupBy("movie", "other").agg(
            F.max("similarity").alias("similarity"))
        ranked = candidates.withColumn("rank", F.row_number().over(
            Window.partitionBy("movie").orderBy(F.desc("similarity"), F.asc("other"))))
        return stored(ranked.where(F.col("rank") <= k).select(
            F.col("movie").alias("movie_id"), F.col("rank").cast("int"), F.col("other").alias("other_id"),
            F.col("similarity").cast("double")), "similar-movies", keep=True)


def similar_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = build_all(read_raw_export(spark, base_dir))
    return similar_movies(movie_features(tables["movie_genres"], tables["movie_prod_companies"]))
