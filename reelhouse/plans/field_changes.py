"""A log of every field that the change feed changed, with its old and new value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import epoch_micros
from reelhouse.intermediate import maybe_in, surely_not_in
from reelhouse.operators.feed import export_versions, settled_versions, valid_messages
from reelhouse.operators.sequence import next_value
from reelhouse.plans.feed import DAY_MICROS, read_feed
from reelhouse.scratch import cut_lineage, fresh_location
from reelhouse.sources.store import write_table
from reelhouse.tables import RAW_COLUMNS, read_raw_export

FIELDS = [c for c in RAW_COLUMNS if c != "id"]
BEFORE_ALL_DAYS = -(1 << 40)
#: Keys with more messages are compared day by day.
BUSY = 1000


def field_changes(export: DataFrame, valid: DataFrame) -> DataFrame:
    """``(feed_offset, id, changed_at, column_name, old_value, new_value)``: a row for each field that a message changes.

    Each valid message is compared with the version before it in the order of change times, whenever it arrived: the key's
    previous message, else its export row (of several the greatest), else nothing.  A delete has null in every field.
    Texts are compared exactly, and null differs from any text.  A repeated delivery changes nothing.

    The versions of a key with much of the feed are handled day by day, so that it is spread over its days.
    """
    fields = lambda there: F.struct(*[F.when(there, F.col(c)).alias(c) for c in FIELDS])
    # Every key has a version before its first message: its export row, or one without any value.
    ts_type = valid.schema["updated_at"].dataType.simpleString()
    new = valid.select("id").distinct().join(export.select("id"), "id", "left_anti")
    rows = settled_versions(export_versions(export, ts_type)).select(*RAW_COLUMNS).unionByName(new, allowMissingColumns=True)
    start = rows.select("id", F.lit(None).cast(ts_type).alias("updated_at"), F.lit(None).cast("bigint").alias("feed_offset"),
                        fields(F.lit(True)).alias("row"), F.lit(BEFORE_ALL_DAYS).cast("bigint").alias("day"))
    messages = valid.select("id", "updated_at", "feed_offset", fields(F.col("op") != "delete").alias("row"),
                            F.floor(epoch_micros("updated_at") / DAY_MICROS).alias("day"))
    versions = start.unionByName(messages).withColumn("version", F.struct("feed_offset", "updated_at", "row"))
    order = ["updated_at", "feed_offset"]
    busy = cut_lineage(valid.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUSY).select("id"))
    after = F.lead("version").over(Window.partitionBy("id").orderBy(*order))
    pairs = surely_not_in(versions, busy, ["id"]).withColumn("after", after).unionByName(
        next_value(maybe_in(versions, busy, ["id"]), ["id"], order, "day", "version", "after")).where("after is not null")
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"row.{c}").alias("old_value"), F.col(f"after.row.{c}").alias("new_value"))
                     for c in FIELDS])
    changed = F.filter(each, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return pairs.select("after.feed_offset", "id", F.col("after.updated_at").alias("changed_at"), F.explode(changed).alias("x")).select(
        "feed_offset", "id", "changed_at", "x.*")


def movie_field_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the folder's change log as a table and return it."""
    changes = field_changes(read_raw_export(spark, base_dir), valid_messages(read_feed(spark, base_dir)))
    return write_table(changes, fresh_location(spark, "history"), "movie_field_changes")
