"""Normalisation of the raw export into the entity table, bridges and dimensions.

The three list jobs differ only in their parameters, so one bridge builder
serves all of them.  Bridge builds are narrow (scan, parse, explode, filter):
they need no shuffle.  A dimension is a ``distinct`` over its bridge, which
Spark aggregates partially before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import LIST_CODE_FIELDS, lenient_int, list_array, list_elements, strip_prefix
from reelhouse.tables import NESTED_COLUMNS


@dataclass(frozen=True)
class BridgeSpec:
    """How one list column becomes a bridge table and a dimension table."""

    list_column: str
    code_column: str
    name_column: str
    bridge_table: str
    dimension_table: str
    integer_keys: bool
    text_after: bool  # elements count even if text follows the list

    @property
    def code_field(self) -> str:
        return LIST_CODE_FIELDS[self.list_column]


GENRES = BridgeSpec("genres", "genre_id", "genre_name", "movie_genres", "genres", True, True)
COMPANIES = BridgeSpec("production_companies", "company_id", "company_name",
                       "movie_prod_companies", "prod_companies", False, False)
COUNTRIES = BridgeSpec("production_countries", "country_code", "country_name",
                       "movie_prod_countries", "prod_countries", False, False)
BRIDGES = (GENRES, COMPANIES, COUNTRIES)


def _q(name: str) -> str:
    """Quote a column name so dots or spaces in export headers stay literal."""
    return "`" + name.replace("`", "``") + "`"


def build_movies(raw: DataFrame, imdb_prefix: int = 3) -> DataFrame:
    """The movie entity table.

    ``id`` becomes ``tmdb_id`` in place, ``imdb_id`` loses its first
    ``imdb_prefix`` characters (3 cuts one digit of ``tt0123456``; 2 is
    lossless), the nested list columns are dropped and rows without a key are
    removed.  Every other column passes through unchanged, in header order.
    """
    cols = []
    for c in raw.columns:
        if c in NESTED_COLUMNS:
            continue
        if c == "id":
            cols.append(F.col(_q(c)).alias("tmdb_id"))
        elif c == "imdb_id":
            cols.append(strip_prefix(F.col(_q(c)), imdb_prefix).alias("imdb_id"))
        else:
            cols.append(F.col(_q(c)).alias(c))
    return raw.select(*cols).where(F.col("tmdb_id").isNotNull())


def explode_list(raw: DataFrame, spec: BridgeSpec, text_after: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per object element of ``spec.list_column``: (movie_id, code, name).

    Cells with text after the list count only with ``text_after``.  Columns named in ``keep`` come first.  Null ids and null fields are kept; callers filter.
    """
    return (raw.select(*keep, F.col("id").alias("movie_id"),
                       F.explode(list_elements(F.col(_q(spec.list_column)), spec.code_field, text_after)).alias("e"))
            .select(*keep, "movie_id", F.col("e.code").alias("code"), F.col("e.name").alias("name")))


def build_bridge(raw: DataFrame, spec: BridgeSpec, keep: Sequence[str] = ()) -> DataFrame:
    """A bridge table: one row per element, rows with any null removed; columns of ``raw`` named in ``keep`` come first.

    Genre keys follow the lenient integer rule; company and country keys stay
    as text, so padded or prefixed movie ids survive there.
    """
    e = explode_list(raw, spec, spec.text_after, keep)
    if spec.integer_keys:
        key, code = lenient_int(F.col("movie_id")), lenient_int(F.col("code"))
    else:
        key, code = F.col("movie_id"), F.col("code")
    out = e.select(*keep, key.alias("movie_tmdb_id"), code.alias(spec.code_column),
                   F.col("name").alias(spec.name_column))
    return out.where(F.col("movie_tmdb_id").isNotNull() & F.col(spec.code_column).isNotNull()
                     & F.col(spec.name_column).isNotNull())


def build_dimension(bridge: DataFrame, spec: BridgeSpec) -> DataFrame:
    """Distinct (code, name) pairs of a bridge; one code with two names gives two rows."""
    return bridge.select(spec.code_column, spec.name_column).distinct()


def build_all(raw: DataFrame, imdb_prefix: int = 3) -> dict[str, DataFrame]:
    """The seven warehouse tables as lazy plans over one raw table."""
    out = {"movies": build_movies(raw, imdb_prefix)}
    for spec in BRIDGES:
        bridge = build_bridge(raw, spec)
        out[spec.bridge_table] = bridge
        out[spec.dimension_table] = build_dimension(bridge, spec)
    return out


def list_cell_profile(raw: DataFrame, list_column: str) -> DataFrame:
    """Counts of null, empty, unreadable and parsed cells of one list column."""
    code_field = LIST_CODE_FIELDS[list_column]
    cell = F.col(_q(list_column))
    arr = list_array(cell)
    n_obj = F.size(list_elements(cell, code_field))
    return raw.select(
        F.lit(list_column).alias("list_name"),
        F.sum(F.when(cell.isNull(), 1).otherwise(0)).alias("n_null"),
        F.sum(F.when(cell.isNotNull() & arr.isNotNull() & (F.size(arr) == 0), 1).otherwise(0)).alias("n_empty"),
        F.sum(F.when(cell.isNotNull() & arr.isNull(), 1).otherwise(0)).alias("n_unparsed"),
        F.sum(F.when(arr.isNotNull() & (F.size(arr) > 0), 1).otherwise(0)).alias("n_parsed"),
        F.sum(F.when(arr.isNotNull(), n_obj).otherwise(0)).alias("n_elements"),
    )


def one_row_per_movie(movies: DataFrame) -> DataFrame:
    """One row for each ``tmdb_id``: of several, the one with the greatest tuple of its texts in column order (null lowest)."""
    best = movies.groupBy("tmdb_id").agg(F.max(F.struct(*[F.col(_q(c)) for c in movies.columns])).alias("row"))
    return best.select("row.*")
