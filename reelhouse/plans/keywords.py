"""An inverted index over titles and overviews, and ranked keyword searches that read only the searched words' rows.

A row of the index says how often a movie holds a word and how much that counts.  The weight is BM25: a rare word
counts more than a common one, further occurrences count less and less, and words of long texts less than those of
short ones.  The index is stored in the order of its words, so Parquet's statistics lead a search to the few row
groups that hold its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.titles import normalize_text, normalized_title
from reelhouse.operators.normalize import build_movies, one_row_per_movie
from reelhouse.scratch import fresh_location
from reelhouse.sources.store import write_table
from reelhouse.tables import read_raw_export

#: How fast repeated words lose weight, and how much the length of a text matters.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def movie_words(movies: DataFrame) -> DataFrame:
    """``(tmdb_id, length, word, tf)``: how often each movie's title and overview hold a word, and their number of words."""
    text = normalized_title(F.concat_ws(" ", "title", "overview"))
    words = one_row_per_movie(movies).select("tmdb_id", F.split(text, " ").alias("words")).where(F.col("words")[0] != "")
    # The movies are dealt by id already, so this count moves no row.
    return (words.select("tmdb_id", F.size("words").alias("length"), F.explode("words").alias("word"))
            .groupBy("tmdb_id", "length", "word").agg(F.count(F.lit(1)).alias("tf")))


def write_keyword_index(movies: DataFrame, root: str) -> DataFrame:
    """Write the index of ``movies`` to ``root`` and return it: ``(word, tmdb_id, tf, weight)``.

    Case, accents and punctuation make no difference, and repeated movie rows count once.  A common word's rows are
    spread over several files.
    """
    counts = write_table(movie_words(movies), root, "movie_words")
    lengths = counts.groupBy("tmdb_id").agg(F.first("length").alias("length"))
    n_movies, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(n_movies) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0))
    weight = rarity * (F.col("tf") * (SATURATION + 1) / (F.col("tf") + damping))
    index = counts.join(holders, "word").select("word", "tmdb_id", "tf", weight.alias("weight"))
    return write_table(index.repartitionByRange("word", "tmdb_id").sortWithinPartitions("word", "tmdb_id"), root, "keyword_index")


def keyword_search(index: DataFrame, query: str) -> DataFrame:
    """``(tmdb_id, score)`` of the movies that hold any word of ``query``, best first; equal scores by id."""
    words = sorted(set((normalize_text(query) or "").split()))
    return (index.where(F.col("word").isin(words)).groupBy("tmdb_id").agg(F.sum("weight").alias("score"))
            .orderBy(F.desc("score"), "tmdb_id"))


def keyword_search_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the keyword index of a folder's export."""
    return write_keyword_index(build_movies(read_raw_export(spark, base_dir)), fresh_location(spark, "keywords"))
