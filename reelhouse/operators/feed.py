"""Change-feed semantics: messages, validity, version order and the merge.

- A *message* is a distinct ``feed_offset``; repeated deliveries are copies.
- A message is *valid* when its ``id`` is not null and its ``op``, trimmed
  and lower-cased, is ``upsert`` or ``delete``.
- Versions of a key (the exact ``id`` text) are ordered by ``updated_at``,
  then ``feed_offset``; every export row is older than every message.

The merge is one grouped ``max`` over a struct whose leading fields are the
version order, so it is partially aggregated before the shuffle and a hot
key collapses to one row per map task.  Its full result keeps deleted keys as
tombstones (``op = 'delete'``), so that a later merge still knows that an
older upsert arriving late must not bring a deleted movie back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import trim_space
from reelhouse.intermediate import maybe_in, surely_not_in
from reelhouse.scratch import cut_lineage
from reelhouse.tables import RAW_COLUMNS

VALID_OPS = ("upsert", "delete")
VERSION_COLUMNS = ["version_offset", "version_at"]


def normalized_op(c: Column | str = "op") -> Column:
    return F.lower(trim_space(c))


def messages(feed: DataFrame) -> DataFrame:
    """One row per distinct ``feed_offset`` (copies are identical)."""
    return feed.dropDuplicates(["feed_offset"])


def valid_messages(msgs: DataFrame) -> DataFrame:
    """Valid messages with ``op`` normalised to ``upsert`` or ``delete``."""
    op = normalized_op("op")
    return msgs.where(F.col("id").isNotNull() & op.isin(*VALID_OPS)).withColumn("op", op)


def export_versions(export: DataFrame, ts_type: str = "timestamp_ntz") -> DataFrame:
    """Export rows with a key as versions older than any message."""
    return export.where(F.col("id").isNotNull()).select(
        *[F.col(c) for c in RAW_COLUMNS], F.lit(None).cast("bigint").alias("version_offset"),
        F.lit(None).cast(ts_type).alias("version_at"), F.lit("upsert").alias("op"))


def message_versions(valid: DataFrame) -> DataFrame:
    """Valid messages as versions."""
    return valid.select(*[F.col(c) for c in RAW_COLUMNS], F.col("feed_offset").cast("bigint").alias("version_offset"),
                        F.col("updated_at").alias("version_at"), F.col("op"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest version of each key, deletes included.

    Order: any message beats any export row; messages by ``version_at`` then
    ``version_offset``; export rows by the tuple of their 24 texts (null lowest).
    """
    order = [(F.col("version_at").isNotNull()).alias("__is_msg"), F.col("version_at"), F.col("version_offset"),
             *[F.col(c) for c in RAW_COLUMNS], F.col("op")]
    latest = versions.groupBy(F.col("id").alias("__key")).agg(F.max(F.struct(*order)).alias("v"))
    return latest.select(*[F.col(f"v.{c}").alias(c) for c in RAW_COLUMNS],
                         *[F.col(f"v.{c}").alias(c) for c in VERSION_COLUMNS], F.col("v.op").alias("op"))


def settled_versions(versions: DataFrame) -> DataFrame:
    """``latest_versions`` for tables where most keys have one version: only rows of the other keys are shuffled."""
    repeated = cut_lineage(versions.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id"))
    several = latest_versions(maybe_in(versions, repeated, ["id"]))
    return surely_not_in(versions, repeated, ["id"]).select(several.columns).unionByName(several)


def current_rows(latest: DataFrame) -> DataFrame:
    """Drop tombstones: one row per live key with its 24 columns and version."""
    return latest.where(F.col("op") != "delete").select(*RAW_COLUMNS, *VERSION_COLUMNS)


def merge_into_source(export: DataFrame, valid: DataFrame) -> DataFrame:
    """The current raw source after applying valid messages to the export.

    One row per key whose latest version is an export row or an upsert; keys
    whose latest version is a delete are absent.  Among several export rows of
    a key with no message, the greatest tuple of the 24 texts wins.
    ``version_offset`` and ``version_at`` identify the winning message, null
    for export rows.
    """
    ts_type = valid.schema["updated_at"].dataType.simpleString()
    return current_rows(latest_versions(export_versions(export, ts_type).unionByName(message_versions(valid))))


def latest_messages(valid: DataFrame) -> DataFrame:
    """Each key's latest valid message: id, op, updated_at, feed_offset."""
    best = valid.groupBy("id").agg(F.max(F.struct("updated_at", "feed_offset", "op")).alias("v"))
    return best.select("id", "v.op", "v.updated_at", "v.feed_offset")
