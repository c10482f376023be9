"""Intermediate tables in the shared checkpoint folder, so that a lost executor costs one stage at most."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.scratch import fresh_location

FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: For each open ``leftovers_deleted``: the folders written within it.
WRITTEN: list[list[str]] = []
#: Words of 64 bits in a key filter; the filter has this many rows at most, so it may be broadcast.
FILTER_WORDS = 1 << 18


def stored(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    ``keep`` saves the table from ``leftovers_deleted``.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    FOLDERS[table] = path
    if WRITTEN and not keep:
        WRITTEN[-1].append(path)
    return table


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned; nothing that is still to be computed may read them."""
    for table in tables:
        _delete(table.sparkSession, FOLDERS.pop(table))


@contextmanager
def leftovers_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stored`` writes in this block when it ends, but for tables to keep."""
    WRITTEN.append([])
    try:
        yield
    finally:
        for path in WRITTEN.pop():
            _delete(spark, path)


def _bitmap(keys: DataFrame, columns: list[str]) -> tuple[DataFrame, Column]:
    """A bitmap of the keys' hashes, of a fixed size, and the condition that a row's bit is set."""
    place = F.pmod(F.xxhash64(*columns), F.lit(FILTER_WORDS * 64))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int"))
    bits = keys.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    return F.broadcast(bits), (word == F.col("__word")) & (bit.bitwiseAND(F.col("__bits")) != 0)


def maybe_in(df: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``df`` whose key columns may be in ``keys``, before a join that makes sure.

    Only these rows need a shuffle.  The filter lets some other rows pass, the more the more keys there are, and never loses one.
    """
    return df.join(*_bitmap(keys, columns), "left_semi")


def surely_not_in(df: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that ``maybe_in`` leaves out."""
    return df.join(*_bitmap(keys, columns), "left_anti")
