"""The warehouse on storage: one Parquet folder per table under a root folder.

Only Spark's reader and writer touch storage, so the root may be any
filesystem Spark can reach.  Existence is tested by asking Spark for the
folder's files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.tables import WAREHOUSE_TABLES


def table_location(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, be it only a folder that a failed load left."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        return error.getCondition() != "PATH_NOT_FOUND"
    return True


def existing_tables(spark: SparkSession, root: str, tables: Iterable[str] = WAREHOUSE_TABLES) -> list[str]:
    return [t for t in tables if table_exists(spark, table_location(root, t))]


def read_warehouse(spark: SparkSession, root: str, tables: Iterable[str] = WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """The stored tables as DataFrames, keyed by table name."""
    return {t: spark.read.parquet(table_location(root, t)) for t in tables}


def write_table(df: DataFrame, root: str, table: str, mode: str = "errorifexists") -> DataFrame:
    """Write one table and return it read back from storage."""
    path = table_location(root, table)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(items: list[tuple[DataFrame, str, str, str]]) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs; ``items`` are (df, root, table, mode).

    Each write is its own job, so small tables do not wait for one another
    and the scheduler fills the cluster with their tasks together.
    """
    if len(items) == 1:
        df, root, table, mode = items[0]
        return {table: write_table(df, root, table, mode)}
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = {item[2]: pool.submit(write_table, *item) for item in items}
        return {table: f.result() for table, f in futures.items()}


def row_counts(stored: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``n_rows``, counted from storage in one job."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
             for name, df in stored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bare(path: str) -> str:
    """A path without its scheme and leading slashes (``file:/a`` and ``file:///a`` agree)."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", path).lstrip("/")


def source_inside(source: DataFrame, root: str) -> bool:
    """True when any file read by ``source`` lies under ``root``."""
    prefix = _bare(root).rstrip("/") + "/"
    return any(_bare(f).startswith(prefix) for f in source.inputFiles())
