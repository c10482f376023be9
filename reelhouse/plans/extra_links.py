"""Spoken languages and film collections: two more bridges and dimensions of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.literals import literal_links
from reelhouse.plans.warehouse import TableExistsError
from reelhouse.scratch import fresh_location
from reelhouse.sources.store import existing_tables, write_tables
from reelhouse.tables import read_raw_export

#: Link: its source column, the code's field, the form of a cell, the tables, and what their columns are called.
LINKS = {
    "language": ("spoken_languages", "iso_639_1", list, "movie_languages", "languages", ("language_code", "language_name")),
    "collection": ("belongs_to_collection", "id", dict, "movie_collections", "collections", ("collection_id", "collection_name")),
}


def build_links(raw: DataFrame, link: str) -> DataFrame:
    """The bridge of one link: a row for each object of a cell, rows with any null removed."""
    column, field, kind, _, _, names = LINKS[link]
    # Nulls are left out first: Python sees only cells that hold something.
    cells = raw.select(F.col("id").alias("movie_tmdb_id"), F.col(column).alias("cell")).where("movie_tmdb_id is not null and cell is not null")
    return (cells.select("movie_tmdb_id", F.explode(literal_links(F.col("cell"), field, kind)).alias("x"))
            .select("movie_tmdb_id", F.col("x.code").alias(names[0]), F.col("x.name").alias(names[1])).dropna())


def write_languages_collections(raw: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write both bridges and their dimensions to the warehouse at ``target``.

    Fails with ``TableExistsError``, writing nothing, when one of the four tables exists.
    """
    tables = [t for spec in LINKS.values() for t in spec[3:5]]
    present = existing_tables(raw.sparkSession, target, tables)
    if present:
        raise TableExistsError(f"tables already exist at {target}: {', '.join(present)}")
    stored = write_tables([(build_links(raw, link), target, spec[3], "errorifexists") for link, spec in LINKS.items()])
    stored |= write_tables([(stored[bridge].select(*names).distinct(), target, dimension, "errorifexists")
                            for *_, bridge, dimension, names in LINKS.values()])
    return {t: stored[t] for t in tables}


def movies_linked_to(movies: DataFrame, bridge: DataFrame, value: str) -> DataFrame:
    """The movies that a language or collection bridge links to a code or name."""
    _, code, name = bridge.columns
    found = bridge.where((F.col(code) == value) | (F.col(name) == value)).select(F.col("movie_tmdb_id").alias("tmdb_id"))
    return movies.join(found, "tmdb_id", "left_semi").select(movies.columns)


def build_languages_collections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the four tables to a new warehouse location and return both bridges as one list of links."""
    stored = write_languages_collections(read_raw_export(spark, base_dir), fresh_location(spark, "warehouse"))
    parts = [stored[bridge].select(F.lit(link).alias("link"), "movie_tmdb_id", F.col(names[0]).alias("code"), F.col(names[1]).alias("name"))
             for link, (*_, bridge, _, names) in LINKS.items()]
    return parts[0].unionByName(parts[1])
