"""Tables stored in shares of their keys, so that an update rewrites only the shares it touches.

A share is a hash of a row's key.  An update writes the new content of some shares to new folders and then appends one commit
that says where each share of each table lies.  Readers follow the last commit: they see all tables before an update or
all after it, and a stopped update leaves nothing visible.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.streaming.commits import CommitLog

SHARE = "__share"
#: Part of a share; rows are dealt by both, so that no task has to sort a whole share.
SLICE = "__slice"
SLICES = 8


class SharedTables:
    """The tables under ``root``; their keys are dealt into ``shares`` when the first of them is written."""

    def __init__(self, spark: SparkSession, root: str, shares: int = 256):
        self.spark, self.log = spark, CommitLog(spark, root)
        self.state = self.log.latest() or {"shares": shares, "number": -1, "tables": {}, "notes": {}}
        self.staged: dict[str, str] = {}

    def share(self, key: Column) -> Column:
        """The share of a key."""
        return F.pmod(F.xxhash64(key), F.lit(self.state["shares"])).cast("int")

    def shares_of(self, keys: DataFrame) -> list[int]:
        """The shares that the only column of ``keys`` touches; at most as many as there are."""
        return sorted(r[0] for r in keys.select(self.share(F.col(keys.columns[0]))).distinct().collect())

    def read(self, table: str, shares: Iterable[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its shares only; no other share is read."""
        spec, wanted = self.state["tables"][table], set(range(self.state["shares"]) if shares is None else shares)
        parts = []
        for folder, held in spec["parts"]:
            part = self.spark.read.schema(f"{spec['schema']}, {SHARE} INT").parquet(folder)
            parts.append(part.where(F.col(SHARE).isin(sorted(wanted & set(held)))).drop(SHARE))
        return reduce(DataFrame.unionByName, parts)

    def deal(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with their ``SHARE`` and ``SLICE``, shuffled by both; grouping by these and the key needs no other shuffle."""
        return rows.withColumn(SHARE, self.share(F.col(key))).withColumn(SLICE, F.pmod(F.hash(key), F.lit(SLICES))).repartition(SHARE, SLICE)

    def stage(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Write new rows of a table that ``write`` shows later, and return them as stored, with their ``SHARE``.

        Rows that have a ``SHARE`` are written where they are: what is built row by row from a stored table needs no shuffle.
        """
        rows = (rows if SHARE in rows.columns else self.deal(rows, key)).drop(SLICE)
        folder = self.log.new_folder(table, self.state["number"] + 1)
        rows.write.partitionBy(SHARE).option("compression", "zstd").parquet(folder)
        self.staged[table] = folder
        return self.spark.read.schema(f"{_schema(rows)}, {SHARE} INT").parquet(folder)

    def write(self, changes: Mapping[str, tuple[DataFrame, str, Iterable[int] | None]], **notes: object) -> None:
        """Replace shares of several tables at once.

        ``changes`` has for each table the new rows (staged, or to be written), their key's column and the shares that they
        replace; None stands for all.  ``notes`` are kept with the tables.
        """
        number, tables = self.state["number"] + 1, dict(self.state["tables"])
        for table, (rows, key, shares) in changes.items():
            shares = list(range(self.state["shares"]) if shares is None else shares)
            if not shares:
                continue
            if table not in self.staged:
                rows = self.stage(table, rows, key)
            folder = self.staged[table]
            before = [[f, sorted(set(held) - set(shares))] for f, held in tables.get(table, {"parts": []})["parts"]]
            tables[table] = {"schema": _schema(rows), "parts": [[f, held] for f, held in before if held] + [[folder, shares]]}
        state = {"shares": self.state["shares"], "number": number, "tables": tables, "notes": self.state["notes"] | notes}
        self.log.commit(number, **state)
        self.state, self.staged = state, {}


def _schema(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != SHARE)
