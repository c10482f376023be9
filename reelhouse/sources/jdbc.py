"""The warehouse in a relational database, through Spark's JDBC source and sink.

Writing creates each table from the DataFrame schema (strings as text, genre
ids as integers) and fails when the table exists.  Reading is partitioned:
by ranges of a numeric column when the table has one, otherwise by a set of
predicates that split the rows by a hash of a text column, so no row is read
twice or missed whatever the number of partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.tables import WAREHOUSE_TABLES


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                     mode: str = "errorifexists", num_partitions: int | None = None,
                     batch_size: int = 10000) -> None:
    """Create ``table`` and insert every row of ``df``; fails if the table exists (by default)."""
    props = {"batchsize": str(batch_size), **properties}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                    num_partitions: int = 8, numeric_column: str | None = None,
                    text_column: str | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel partitions.

    With ``numeric_column`` the bounds come from the table's min and max of that
    column.  With ``text_column`` each partition reads the rows whose
    ``MOD(ABS(hash), n)`` matches, using the database's own ``LENGTH`` of the
    text as the hash, plus one partition for nulls, so every row lands in
    exactly one partition.
    """
    if numeric_column:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({numeric_column}) AS lo, MAX({numeric_column}) AS hi "
                                      f"FROM {table}) b", properties=dict(properties)).first()
        lo, hi = bounds["lo"], bounds["hi"]
        if lo is None:
            return spark.read.jdbc(url, table, properties=dict(properties))
        return spark.read.jdbc(url, table, column=numeric_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                               numPartitions=num_partitions, properties=dict(properties))
    if text_column:
        preds = [f"MOD(LENGTH({text_column}), {num_partitions}) = {i}" for i in range(num_partitions)]
        preds.append(f"{text_column} IS NULL")
        return spark.read.jdbc(url, table, predicates=preds, properties=dict(properties))
    return spark.read.jdbc(url, table, properties=dict(properties))


def export_warehouse_jdbc(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str]) -> DataFrame:
    """Create and fill the seven tables, then count each one by reading it back."""
    spark = next(iter(tables.values())).sparkSession
    for name in WAREHOUSE_TABLES:
        write_table_jdbc(tables[name], url, name, properties)
    parts = [spark.read.jdbc(url, name, properties=dict(properties)).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for name in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
