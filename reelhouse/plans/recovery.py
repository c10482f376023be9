"""Links that the warehouse loses with an unreadable list cell, as far as the cell still holds them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import lenient_int, list_array
from reelhouse.functions.literals import literal_links
from reelhouse.operators.normalize import COMPANIES, COUNTRIES, GENRES
from reelhouse.scratch import fresh_location
from reelhouse.sources.store import write_table
from reelhouse.tables import read_raw_export

LINKS = {"genre": GENRES, "company": COMPANIES, "country": COUNTRIES}


def recovered_links(raw: DataFrame) -> DataFrame:
    """``(link, movie_tmdb_id, code, name)`` of the complete objects in cells from which no bridge gets anything.

    A cell is read as Python would have printed it, up to where it breaks off or stops making sense.
    """
    parts = []
    for link, spec in LINKS.items():
        cell = F.col(spec.list_column)
        lost = raw.where(F.col("id").isNotNull() & cell.isNotNull() & list_array(cell, spec.text_after).isNull())
        parts.append(lost.select(F.lit(link).alias("link"), F.col("id").alias("movie_tmdb_id"),
                                 F.explode(literal_links(cell, spec.code_field, object, whole=False)).alias("x")))
    return reduce(DataFrame.unionByName, parts).select("link", "movie_tmdb_id", "x.*").dropna()


def with_recovered_links(tables: Mapping[str, DataFrame], links: DataFrame) -> dict[str, DataFrame]:
    """The tables with the recovered links in their bridges, for searches that shall find those movies too."""
    out = dict(tables)
    for link, spec in LINKS.items():
        read = lenient_int if spec.integer_keys else F.col
        more = links.where(F.col("link") == link).select(read("movie_tmdb_id").alias("movie_tmdb_id"), read("code").alias(spec.code_column),
                                                         F.col("name").alias(spec.name_column)).dropna()
        out[spec.bridge_table] = tables[spec.bridge_table].unionByName(more)
    return out


def recover_lost_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the recovered links of the folder's export as a table and return it."""
    return write_table(recovered_links(read_raw_export(spark, base_dir)), fresh_location(spark, "recovered"), "recovered_links")
