"""What a refresh changes in the warehouse, as differences between two states of its tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.feed import valid_messages
from reelhouse.plans.feed import read_feed, refreshed_tables, write_rebuilt
from reelhouse.plans.warehouse import build_warehouse
from reelhouse.scratch import fresh_location
from reelhouse.sources.store import read_warehouse, write_table
from reelhouse.tables import read_raw_export


def warehouse_diff(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_values, change, n_copies)``: each distinct row whose number of copies differs.

    Tables are compared as bags: rows of ``after`` count +1, those of ``before`` -1, and what doesn't cancel out is
    ``added`` or ``removed``.  Unchanged rows cancel out as far as they can before anything is shuffled.  ``row_values`` are the
    columns as text in table order.  A table that only one side has counts as empty on the other.
    """
    def signed(table: str, df: DataFrame, sign: int) -> DataFrame:
        values = F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns])
        return df.select(F.lit(table).alias("table_name"), values.alias("row_values"), F.lit(sign).alias("sign"))

    rows = [signed(table, df, sign) for tables, sign in ((before, -1), (after, 1)) for table, df in tables.items()]
    total = reduce(DataFrame.unionByName, rows).groupBy("table_name", "row_values").agg(F.sum("sign").alias("n"))
    return total.where("n != 0").select("table_name", "row_values", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"),
                                        F.abs("n").alias("n_copies"))


def audit_refresh(export: DataFrame, feed: DataFrame, warehouse: str, root: str) -> DataFrame:
    """Stage an incremental refresh of ``warehouse`` under ``root`` and store its differences there, as ``warehouse_diff``.

    The warehouse itself stays as it is, so the differences can be read before the refresh is.
    """
    stored = read_warehouse(export.sparkSession, warehouse)
    staged = write_rebuilt(refreshed_tables(export, valid_messages(feed), stored), f"{root}/staged")
    return write_table(warehouse_diff(stored, staged), root, "warehouse_diff")


def warehouse_refresh_diff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a warehouse from the folder's export and show what its change feed would do to it."""
    export, target = read_raw_export(spark, base_dir), fresh_location(spark, "warehouse")
    build_warehouse(export, target).collect()
    return audit_refresh(export, read_feed(spark, base_dir), target, fresh_location(spark, "refresh-audit"))
