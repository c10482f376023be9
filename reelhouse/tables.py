"""Names and schemas of the input tables, and how to read them from a folder.

A folder of inputs holds one Parquet dataset per table, named
``<table>.parquet``.  Every job takes the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 24 columns of a raw film metadata export, in export header order.
RAW_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
    "imdb_id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries",
    "release_date", "revenue", "runtime", "spoken_languages", "status",
    "tagline", "title", "video", "vote_average", "vote_count",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Columns that hold nested lists and never reach the movies table.
NESTED_COLUMNS = [
    "belongs_to_collection", "genres", "production_companies",
    "production_countries", "spoken_languages",
]

# Delivery metadata that precedes the raw columns in a change-feed message.
FEED_META_COLUMNS = ["feed_offset", "feed_file", "delivered_at", "updated_at", "op"]
FEED_COLUMNS = FEED_META_COLUMNS + RAW_COLUMNS

WAREHOUSE_TABLES = [
    "movies", "movie_genres", "genres", "movie_prod_companies",
    "prod_companies", "movie_prod_countries", "prod_countries",
]

MOVIE_METADATA = "movie_metadata"
MOVIE_FEED = "movie_feed"
METADATA_CSV = "metadata_csv"
SEARCH_REQUESTS = "search_requests"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from a folder of ``<name>.parquet`` datasets."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export with every column as text, in header order."""
    df = read_table(spark, base_dir, MOVIE_METADATA)
    return df.select(*[df[c].cast("string").alias(c) for c in df.columns])
