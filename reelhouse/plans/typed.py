"""Movies with real numbers, dates and flags instead of texts, and the values that can't be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import trim_space, whole_int
from reelhouse.operators.normalize import build_movies
from reelhouse.scratch import fresh_location
from reelhouse.sources.store import write_tables
from reelhouse.tables import read_raw_export


def read_count(c: Column | str) -> Column:
    """A whole number of ASCII digits that fits 64 bits."""
    t = trim_space(c)
    return F.when(t.rlike(r"^[0-9]+\z"), t).try_cast("bigint")


def read_decimal(c: Column | str) -> Column:
    """ASCII digits, optionally with a point and more digits."""
    t = trim_space(c)
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?\z"), t).try_cast("double")


def read_flag(c: Column | str) -> Column:
    t = F.lower(trim_space(c))
    return F.when(t == "true", True).when(t == "false", False)


def read_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``M/D/YYYY``, if there is such a day in the years 1 to 9999."""
    t = trim_space(c)
    american = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    part = lambda k, width: F.lpad(F.regexp_extract(t, american, k), width, "0")
    iso = F.when(t.rlike(american), F.concat_ws("-", part(3, 4), part(1, 2), part(2, 2))).when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t)
    return F.when(~iso.startswith("0000"), iso).try_cast("date")


READERS = {"tmdb_id": whole_int, "budget": read_count, "revenue": read_count, "vote_count": read_count, "popularity": read_decimal,
           "runtime": read_decimal, "vote_average": read_decimal, "adult": read_flag, "video": read_flag, "release_date": read_date}


def typed_movies(movies: DataFrame) -> DataFrame:
    """One row for each ``tmdb_id`` that is a whole number, with typed columns; what can't be read is null.

    Of several rows with the same number, the one with the greatest tuple of its texts in column order stands (null lowest).
    """
    best = (movies.where(whole_int("tmdb_id").isNotNull()).groupBy(whole_int("tmdb_id").alias("__number"))
            .agg(F.max(F.struct(*movies.columns)).alias("row")).select("row.*"))
    return best.select(*[READERS[c](c).alias(c) if c in READERS else F.col(c) for c in movies.columns])


def unreadable_values(movies: DataFrame) -> DataFrame:
    """``(tmdb_id, column_name, value)``: each distinct non-null value that ``typed_movies`` can't read, ids included."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(read(c).isNull(), F.col(c)).alias("value"))
                      for c, read in READERS.items() if c in movies.columns])
    return (movies.select("tmdb_id", F.explode(F.filter(cells, lambda x: x["value"].isNotNull())).alias("x"))
            .select("tmdb_id", "x.*").distinct())


def build_typed_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed movies and the unreadable values of the folder's export; return the movies."""
    movies, root = build_movies(read_raw_export(spark, base_dir)), fresh_location(spark, "typed")
    return write_tables([(typed_movies(movies), root, "typed_movies", "errorifexists"),
                         (unreadable_values(movies), root, "unreadable_values", "errorifexists")])["typed_movies"]
