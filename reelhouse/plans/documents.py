"""One nested document for each movie, so that a lookup reads one row instead of joined combinations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import whole_int
from reelhouse.operators.normalize import BRIDGES, build_all, one_row_per_movie
from reelhouse.scratch import fresh_location
from reelhouse.sources.store import write_table
from reelhouse.tables import read_raw_export

LISTS = {"movie_genres": "genres", "movie_prod_companies": "companies", "movie_prod_countries": "countries"}


def movie_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The columns of ``movies`` with the sorted lists ``genres``, ``companies`` and ``countries``; one row for each ``tmdb_id``.

    Each bridge becomes one row a movie before it is joined, so no combination of lists is ever made.  Repeated pairs
    count once, and a movie without any has an empty list.  Genres belong to the id read as a whole number.
    """
    movies = one_row_per_movie(tables["movies"])
    columns = movies.columns
    for spec in BRIDGES:
        name, pair = LISTS[spec.bridge_table], F.struct(spec.code_column, spec.name_column)
        lists = (tables[spec.bridge_table].groupBy(F.col("movie_tmdb_id").alias("__key"))
                 .agg(F.array_sort(F.collect_set(pair)).alias(name)))
        key = whole_int("tmdb_id") if spec.integer_keys else F.col("tmdb_id")
        movies = movies.join(lists, key == F.col("__key"), "left").drop("__key")
        columns = [*columns, name]
    empty = lambda name: F.coalesce(name, F.array().cast(movies.schema[name].dataType)).alias(name)
    return movies.select(*[empty(c) if c in LISTS.values() else F.col(f"`{c}`") for c in columns])


def movie_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents of the folder's export as a table and return it."""
    return write_table(movie_documents(build_all(read_raw_export(spark, base_dir))), fresh_location(spark, "documents"), "movie_documents")
