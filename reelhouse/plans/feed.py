"""Jobs over the change feed: dedup, validation, merge, history and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import intermediate
from reelhouse.functions import epoch_micros, is_digit_key, lenient_int, utc_day
from reelhouse.intermediate import maybe_in
from reelhouse.operators.feed import latest_messages, merge_into_source, messages, normalized_op, valid_messages
from reelhouse.operators.normalize import BRIDGES, build_bridge, build_dimension, build_movies
from reelhouse.operators.sequence import next_value, prior_max
from reelhouse.scratch import cut_lineage, fresh_location
from reelhouse.sources.store import read_warehouse, row_counts, write_table, write_tables
from reelhouse.tables import FEED_COLUMNS, MOVIE_FEED, RAW_COLUMNS, read_raw_export, read_table

DAY_MICROS = 86_400_000_000


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MOVIE_FEED)


def feed_validation(msgs: DataFrame) -> DataFrame:
    """Strict checks of each message, with the first failing check as ``reason``."""
    op = normalized_op("op")
    reason = (F.when(F.col("id").isNull(), "null_id")
              .when(~is_digit_key("id"), "bad_id")
              .when(~F.coalesce(op.isin("upsert", "delete"), F.lit(False)), "bad_op"))
    return msgs.select("feed_offset", "id", "op", reason.alias("reason")).select(
        "feed_offset", "id", "op", F.col("reason").isNull().alias("passed"), "reason")


def late_messages(valid: DataFrame) -> DataFrame:
    """Valid messages that arrived after a newer version of the same key had arrived.

    The running max of the version order over earlier arrivals is computed per
    key and arrival day, then carried across days, so a hot key is spread over
    its days.
    """
    df = valid.withColumn("__arrival", epoch_micros("delivered_at")).withColumn(
        "__day", F.floor(F.col("__arrival") / DAY_MICROS))
    df = prior_max(df, ["id"], "__arrival", "__day", F.struct("updated_at", "feed_offset"), "__newest_before")
    late = df.where(F.col("__newest_before") > F.struct("updated_at", "feed_offset"))
    lag = F.floor((epoch_micros("delivered_at") - epoch_micros("updated_at")) / 1_000_000)
    return late.select("feed_offset", "id", "updated_at", "delivered_at", lag.cast("bigint").alias("lag_seconds"))


def change_history(valid: DataFrame) -> DataFrame:
    """Every valid version of each key with its validity interval."""
    df = valid.withColumn("__day", F.floor(epoch_micros("updated_at") / DAY_MICROS))
    df = next_value(df, ["id"], ["updated_at", "feed_offset"], "__day", "updated_at", "valid_to")
    return df.select("id", "feed_offset", "op", F.col("updated_at").alias("valid_from"), "valid_to",
                     F.col("valid_to").isNull().alias("is_current"))


def daily_change_counts(valid: DataFrame) -> DataFrame:
    """Per UTC day of change time: messages, upserts, deletes, distinct keys."""
    per_key = valid.groupBy(utc_day("updated_at").alias("day"), "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("op") == "upsert", 1).otherwise(0)).alias("u"),
        F.sum(F.when(F.col("op") == "delete", 1).otherwise(0)).alias("d"))
    return per_key.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("n_messages"), F.sum("u").cast("bigint").alias("n_upserts"),
        F.sum("d").cast("bigint").alias("n_deletes"), F.count(F.lit(1)).cast("bigint").alias("n_movies"))


def key_lag(valid: DataFrame) -> DataFrame:
    """Per key: valid messages and the least, mean and greatest arrival lag in whole seconds.

    The lag of a message is ``delivered_at - updated_at``, rounded down; keys
    with large lags point at sources that deliver late.
    """
    lag = F.floor((epoch_micros("delivered_at") - epoch_micros("updated_at")) / 1_000_000)
    return valid.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_messages"),
        F.min(lag).cast("bigint").alias("min_lag_seconds"),
        F.avg(lag).cast("double").alias("avg_lag_seconds"),
        F.max(lag).cast("bigint").alias("max_lag_seconds"))


def export_keys(export: DataFrame) -> DataFrame:
    return export.where(F.col("id").isNotNull()).select("id").distinct()


def deleted_movies(export: DataFrame, valid: DataFrame) -> DataFrame:
    """Export keys whose latest valid message is a delete."""
    latest = latest_messages(valid).where(F.col("op") == "delete")
    return latest.join(export_keys(export), "id", "left_semi").select(
        "id", F.col("updated_at").alias("deleted_at"), "feed_offset")


def new_movies(export: DataFrame, valid: DataFrame) -> DataFrame:
    """Current keys absent from the export, with their first upsert time and title."""
    merged = merge_into_source(export, valid).join(export_keys(export), "id", "left_anti")
    first = valid.where(F.col("op") == "upsert").groupBy("id").agg(F.min("updated_at").alias("first_seen_at"))
    return merged.join(first, "id", "left").select("id", "first_seen_at", "title")


def refreshed_tables(export: DataFrame, valid: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven tables after applying the feed to a warehouse built from ``export``.

    Only keys the feed touches, and keys whose repeated export rows the merge
    collapses, are rebuilt; every other stored row is kept.  Genre rows are
    keyed by the integer reading of the key, so every key sharing an affected
    integer is rebuilt there.
    """
    ids, numbers = affected_keys(export, valid, valid.select("id").union(repeated_export_keys(export)))
    # Any message beats an export row, so only ids without one need theirs.
    bare = cut_lineage(ids.join(valid.select("id"), "id", "left_anti"))
    rows = maybe_in(export, bare, ["id"]).join(bare, "id", "left_semi")
    source = intermediate.stored(merge_into_source(rows, valid).select(*RAW_COLUMNS), "refreshed-source")
    return replace_keys(source, ids, numbers, stored)


def affected_keys(export: DataFrame, valid: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ids, numbers)``: what a refresh of ``touched`` ids rebuilds.

    Genre rows have the integer reading of an id as their key, so all ids with the same reading are rebuilt together.
    """
    numbers = cut_lineage(touched.select(lenient_int("id").alias("number")).where("number is not null").distinct())
    same = export.select("id").union(valid.select("id")).join(numbers, lenient_int("id") == F.col("number"), "left_semi")
    return cut_lineage(touched.select("id").union(same).where("id is not null").distinct()), numbers


def repeated_export_keys(export: DataFrame) -> DataFrame:
    """Keys held by several export rows; the merge keeps one row for each."""
    return (export.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).select("id"))


def replace_keys(source: DataFrame, ids: DataFrame, numbers: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the stored rows of some keys by a build from ``source``, which holds the current raw rows of these keys.

    ``ids`` has the keys and ``numbers`` their integer readings.  Other stored rows are kept as they are.
    """
    out = {"movies": stored["movies"].join(ids, F.col("tmdb_id") == F.col("id"), "left_anti").unionByName(build_movies(source))}
    for spec in BRIDGES:
        keys = (numbers if spec.integer_keys else ids).toDF("key")
        keep = stored[spec.bridge_table].join(keys, F.col("movie_tmdb_id") == F.col("key"), "left_anti")
        out[spec.bridge_table] = keep.unionByName(build_bridge(source, spec))
        out[spec.dimension_table] = build_dimension(out[spec.bridge_table], spec)
    return out


def incremental_refresh_warehouse(export: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Bring the stored warehouse at ``target`` up to date with the feed.

    The new tables depend on the stored ones, so they are first written to a
    staging location in the shared checkpoint folder, then copied over the
    stored tables.  Rerunning with no new messages rebuilds the same keys to the
    same rows, so it changes nothing.
    """
    spark = export.sparkSession
    valid = valid_messages(feed)
    new = refreshed_tables(export, valid, read_warehouse(spark, target))
    staged = write_rebuilt(new, fresh_location(spark, "warehouse-staging"))
    stored = write_tables([(df, target, name, "overwrite") for name, df in staged.items()])
    stored = {t: stored[t] for t in WAREHOUSE_ORDER}
    return row_counts(stored)


WAREHOUSE_ORDER = ["movies", "movie_genres", "genres", "movie_prod_companies", "prod_companies",
                   "movie_prod_countries", "prod_countries"]


def write_rebuilt(new: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write rebuilt tables to a new ``root``: entity and bridges, then dimensions from the written bridges."""
    staged = write_tables([(new[name], root, name, "errorifexists")
                           for name in ("movies", "movie_genres", "movie_prod_companies", "movie_prod_countries")])
    staged.update(write_tables([(build_dimension(staged[spec.bridge_table], spec), root, spec.dimension_table,
                                 "errorifexists") for spec in BRIDGES]))
    return {t: staged[t] for t in WAREHOUSE_ORDER}


# Jobs over a folder of input tables -----------------------------------------

def _valid(spark, base_dir):
    return valid_messages(messages(read_feed(spark, base_dir)))


def feed_dedup_messages_job(spark, base_dir):
    return messages(read_feed(spark, base_dir)).select(*FEED_COLUMNS)


def feed_validation_job(spark, base_dir):
    """Validate every message; write the rejected ones to a quarantine table."""
    checked = feed_validation(messages(read_feed(spark, base_dir)))
    write_table(checked.where(~F.col("passed")), fresh_location(spark, "quarantine"), "rejected_feed_messages")
    return checked


def merge_feed_into_source_job(spark, base_dir):
    """Merge the feed into the export and write the merged source as a table."""
    # Repeated deliveries stay in: the latest version per key is the same with them, and removing them is a shuffle.
    merged = merge_into_source(read_raw_export(spark, base_dir), valid_messages(read_feed(spark, base_dir)))
    return write_table(merged, fresh_location(spark, "merged-source"), "source")


def late_feed_messages_job(spark, base_dir):
    return late_messages(_valid(spark, base_dir))


def movie_change_history_job(spark, base_dir):
    """Write the version history as a table and return it."""
    return write_table(change_history(_valid(spark, base_dir)), fresh_location(spark, "history"),
                       "movie_change_history")


def feed_key_lag_job(spark, base_dir):
    return key_lag(_valid(spark, base_dir))


def feed_daily_change_counts_job(spark, base_dir):
    return daily_change_counts(_valid(spark, base_dir))


def deleted_movies_job(spark, base_dir):
    return deleted_movies(read_raw_export(spark, base_dir), _valid(spark, base_dir))


def new_movies_from_feed_job(spark, base_dir):
    return new_movies(read_raw_export(spark, base_dir), _valid(spark, base_dir))


# Reference SQL (DuckDB, over the input tables as views) ----------------------

_RAW = ", ".join(RAW_COLUMNS)
_RAW_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in RAW_COLUMNS)

_VALID_CTE = r"""
msgs AS (SELECT * EXCLUDE (rn) FROM (
           SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn FROM movie_feed) WHERE rn = 1),
valid AS (SELECT * REPLACE (lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op) FROM msgs
          WHERE id IS NOT NULL AND lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) IN ('upsert', 'delete'))
"""

_MERGED_CTE = f"""
versions AS (
  SELECT 0 AS src, CAST(NULL AS TIMESTAMP) AS version_at, CAST(NULL AS BIGINT) AS version_offset,
         'upsert' AS vop, {_RAW}
  FROM movie_metadata WHERE id IS NOT NULL
  UNION ALL
  SELECT 1, updated_at, feed_offset, op, {_RAW} FROM valid),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, version_at DESC NULLS LAST,
                               version_offset DESC NULLS LAST, {_RAW_DESC}) AS rn
  FROM versions),
merged AS (SELECT {_RAW}, version_offset, version_at FROM ranked WHERE rn = 1 AND vop <> 'delete')
"""

DEDUPLICATED_FEED_SQL = f"WITH {_VALID_CTE} SELECT * FROM msgs"

FEED_VALIDATION_SQL = r"""
WITH msgs AS (SELECT DISTINCT feed_offset, id, op FROM movie_feed),
checked AS (
  SELECT feed_offset, id, op,
         CASE WHEN id IS NULL THEN 'null_id'
              WHEN NOT regexp_full_match(id, '[0-9]+') THEN 'bad_id'
              WHEN op IS NULL OR lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) NOT IN ('upsert', 'delete')
                THEN 'bad_op' END AS reason
  FROM msgs)
SELECT feed_offset, id, op, reason IS NULL AS passed, reason FROM checked
"""

MERGED_SOURCE_SQL = f"WITH {_VALID_CTE}, {_MERGED_CTE} SELECT * FROM merged"

LATE_FEED_MESSAGES_SQL = f"""
WITH {_VALID_CTE}
SELECT v.feed_offset, v.id, v.updated_at, v.delivered_at,
       CAST(floor((epoch_us(v.delivered_at) - epoch_us(v.updated_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM valid v
WHERE EXISTS (SELECT 1 FROM valid w
              WHERE w.id = v.id AND w.delivered_at < v.delivered_at
                AND (w.updated_at > v.updated_at OR (w.updated_at = v.updated_at AND w.feed_offset > v.feed_offset)))
"""

CHANGE_HISTORY_SQL = f"""
WITH {_VALID_CTE},
h AS (SELECT id, feed_offset, op, updated_at AS valid_from,
             lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at, feed_offset) AS valid_to,
             row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, feed_offset DESC) AS from_last
      FROM valid)
SELECT id, feed_offset, op, valid_from, valid_to, from_last = 1 AS is_current FROM h
"""

DAILY_CHANGE_COUNTS_SQL = f"""
WITH {_VALID_CTE}
SELECT CAST(updated_at AS DATE) AS day, count(*) AS n_messages,
       count(*) FILTER (WHERE op = 'upsert') AS n_upserts, count(*) FILTER (WHERE op = 'delete') AS n_deletes,
       count(DISTINCT id) AS n_movies
FROM valid GROUP BY 1
"""

KEY_LAG_SQL = f"""
WITH {_VALID_CTE},
lags AS (SELECT id, floor((epoch_us(delivered_at) - epoch_us(updated_at)) / 1000000) AS lag FROM valid)
SELECT id, count(*) AS n_messages, CAST(min(lag) AS BIGINT) AS min_lag_seconds,
       CAST(avg(lag) AS DOUBLE) AS avg_lag_seconds, CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY id
"""

DELETED_MOVIES_SQL = f"""
WITH {_VALID_CTE},
latest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, feed_offset DESC) AS rn FROM valid)
SELECT id, updated_at AS deleted_at, feed_offset FROM latest
WHERE rn = 1 AND op = 'delete' AND id IN (SELECT id FROM movie_metadata WHERE id IS NOT NULL)
"""

NEW_MOVIES_SQL = f"""
WITH {_VALID_CTE}, {_MERGED_CTE},
first_seen AS (SELECT id, min(updated_at) AS first_seen_at FROM valid WHERE op = 'upsert' GROUP BY id)
SELECT m.id, f.first_seen_at, m.title
FROM merged m LEFT JOIN first_seen f USING (id)
WHERE m.id NOT IN (SELECT id FROM movie_metadata WHERE id IS NOT NULL)
"""
