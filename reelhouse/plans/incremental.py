"""A warehouse that follows the change feed at a cost that depends on the feed, not on the warehouse.

The tables lie in shares of their movie keys.  A refresh reads and rewrites only the shares of movies that the feed names.
Dimensions are kept as counts of their bridge's rows: a refresh adds what it wrote and takes off what it removed, so a
pair leaves its dimension with its last row, and no bridge is read as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.intermediate import maybe_in
from reelhouse.operators.feed import current_rows, export_versions, message_versions, settled_versions, valid_messages
from reelhouse.operators.normalize import BRIDGES, BridgeSpec, build_bridge, build_movies
from reelhouse.plans.feed import affected_keys, read_feed, repeated_export_keys
from reelhouse.scratch import cut_lineage, fresh_location
from reelhouse.sources.shares import SHARE, SLICE, SharedTables
from reelhouse.sources.store import row_counts
from reelhouse.tables import RAW_COLUMNS, WAREHOUSE_TABLES, read_raw_export


def _pair_counts(bridge: DataFrame, spec: BridgeSpec, sign: int = 1) -> DataFrame:
    return bridge.groupBy(spec.code_column, spec.name_column).agg(F.sum(F.lit(sign)).alias("n"))


def _merged_counts(one: DataFrame, other: DataFrame, spec: BridgeSpec) -> DataFrame:
    return one.unionByName(other).groupBy(spec.code_column, spec.name_column).agg(F.sum("n").alias("n"))


def build_shared_warehouse(export: DataFrame, root: str, shares: int = 256) -> SharedTables:
    """First load of the seven tables and of their ``source`` in shares; fails when ``root`` already holds tables.

    ``source`` has one raw row for each id with the message that it comes from, as ``merge_into_source``.
    """
    tables = SharedTables(export.sparkSession, root, shares)
    if tables.state["tables"]:
        raise RuntimeError(f"tables already exist at {root}")
    source = tables.stage("source", current_rows(settled_versions(export_versions(export))), "id")
    # The tables also have the export's other rows of an id, until the first refresh.
    place = F.row_number().over(Window.partitionBy("id").orderBy(*[F.desc_nulls_last(c) for c in RAW_COLUMNS]))
    more = maybe_in(export, cut_lineage(repeated_export_keys(export)), ["id"]).where("id is not null").withColumn("place", place).where("place > 1")
    rows = source.select(*RAW_COLUMNS, SHARE).unionByName(tables.deal(more.select(*RAW_COLUMNS), "id").drop(SLICE))
    tables.write({"source": (source, "id", None), "movies": (build_movies(rows), "tmdb_id", None)}
                 | {s.bridge_table: (_bridge(rows, s), "movie_tmdb_id", None) for s in BRIDGES})
    tables.write({s.dimension_table: (_pair_counts(tables.read(s.bridge_table), s), s.code_column, None) for s in BRIDGES})
    return tables


def _bridge(rows: DataFrame, spec: BridgeSpec) -> DataFrame:
    """A bridge from rows in shares; but for integer keys its rows lie in the same shares."""
    return build_bridge(rows, spec, [] if spec.integer_keys else [SHARE])


def read_shared_warehouse(tables: SharedTables) -> dict[str, DataFrame]:
    """The seven tables with the columns of the plain warehouse."""
    out = {t: tables.read(t) for t in WAREHOUSE_TABLES}
    return out | {s.dimension_table: out[s.dimension_table].drop("n") for s in BRIDGES}


def _rebuilt_source(tables: SharedTables, export: DataFrame, valid: DataFrame, ids: DataFrame, shares: list[int]) -> DataFrame:
    """The new source rows of some shares: of ``ids`` the latest version, of all others the stored row.

    Stored rows and versions meet in the one shuffle that also deals them into shares.  Filters by ``maybe_in`` let some versions
    of other ids pass; these don't count, since only ``ids`` have a row that marks them.
    """
    # Any message beats an export row, so only ids without one need theirs.
    bare = cut_lineage(ids.join(valid.select("id"), "id", "left_anti"))
    stored = tables.read("source", shares)
    versions = message_versions(maybe_in(valid, ids, ["id"])).unionByName(
        export_versions(maybe_in(export, bare, ["id"]), stored.schema["version_at"].dataType.simpleString()))
    order = F.struct(F.col("version_at").isNotNull().alias("message"), "version_at", "version_offset", *RAW_COLUMNS, "op")
    rows = (stored.select("id", F.struct(*stored.columns).alias("old"))
            .unionByName(versions.where(tables.share(F.col("id")).isin(shares)).select("id", order.alias("new")), allowMissingColumns=True)
            .unionByName(ids.select("id", F.lit(True).alias("named")), allowMissingColumns=True))
    each = tables.deal(rows, "id").groupBy(SHARE, SLICE, "id").agg(F.max("old").alias("old"), F.max("new").alias("new"), F.max("named").alias("named"))
    new = F.when(F.col("new.op") != "delete", F.struct(*[F.col(f"new.{c}").alias(c) for c in stored.columns]))
    return each.select(SHARE, F.when(F.col("named"), new).otherwise(F.col("old")).alias("row")).where("row is not null").select("row.*", SHARE)


def counted(tables: SharedTables, feed: DataFrame) -> DataFrame:
    """The feed without the files that were withdrawn."""
    return feed.where(~F.col("feed_file").isin(tables.state["notes"].get("withdrawn", [])))


def refresh_shares(tables: SharedTables, export: DataFrame, feed: DataFrame, changed: DataFrame | None = None) -> None:
    """Bring the tables in line with ``export`` and ``feed``, in one commit.

    ``feed`` holds all messages so far, ``changed`` those that the tables don't have yet; without it all count as new.
    Withdrawn files don't count.
    """
    feed = counted(tables, feed)
    _rebuild(tables, export, feed, feed if changed is None else counted(tables, changed))


def withdraw_feed_files(tables: SharedTables, export: DataFrame, feed: DataFrame, files: Iterable[str]) -> None:
    """Take files back out of the source and the warehouse, as if they had never arrived; later refreshes leave them out too.

    Only movies that these files name are rebuilt, from their other messages and the export.
    """
    files = sorted(set(files))
    withdrawn = sorted({*tables.state["notes"].get("withdrawn", []), *files})
    rest = feed.where(~F.col("feed_file").isin(withdrawn))
    _rebuild(tables, export, rest, feed.where(F.col("feed_file").isin(files)), withdrawn=withdrawn)


def restore_feed_files(tables: SharedTables, export: DataFrame, feed: DataFrame, files: Iterable[str]) -> None:
    """Apply withdrawn files again."""
    files = sorted(set(files))
    withdrawn = sorted(set(tables.state["notes"].get("withdrawn", [])) - set(files))
    rest = feed.where(~F.col("feed_file").isin(withdrawn))
    _rebuild(tables, export, rest, feed.where(F.col("feed_file").isin(files)), withdrawn=withdrawn)


def _rebuild(tables: SharedTables, export: DataFrame, feed: DataFrame, changed: DataFrame, **notes: object) -> None:
    """Rebuild the movies that ``changed`` names from ``export`` and ``feed``.

    The first time also settles the ids that several export rows share, of which the merge keeps one.
    """
    valid = valid_messages(feed)
    touched = valid_messages(changed).select("id")
    if not tables.state["notes"].get("settled"):
        touched = touched.union(repeated_export_keys(export))
    ids, numbers = affected_keys(export, valid, touched)
    by_text, by_number = tables.shares_of(ids), tables.shares_of(numbers)
    if not by_text:
        tables.write({}, settled=True, **notes)
        return
    source = tables.stage("source", _rebuilt_source(tables, export, valid, ids, by_text), "id")
    rows = source.select(*RAW_COLUMNS, SHARE)
    changes = {"source": (source, "id", by_text), "movies": (build_movies(rows), "tmdb_id", by_text)}
    for spec in BRIDGES:
        shares, new = by_number if spec.integer_keys else by_text, _bridge(rows, spec)
        if not shares:
            continue
        old = tables.read(spec.bridge_table, shares)
        if spec.integer_keys:
            known = F.col("movie_tmdb_id") == F.col("number")
            new = old.join(numbers, known, "left_anti").unionByName(new.join(numbers, known, "left_semi"))
        new = tables.stage(spec.bridge_table, new, "movie_tmdb_id")
        steps = cut_lineage(_merged_counts(_pair_counts(old, spec, -1), _pair_counts(new, spec), spec).where("n != 0"))
        codes = tables.shares_of(steps.select(spec.code_column))
        pairs = _merged_counts(tables.read(spec.dimension_table, codes), steps, spec).where("n > 0") if codes else steps
        changes[spec.bridge_table] = (new, "movie_tmdb_id", shares)
        changes[spec.dimension_table] = (pairs, spec.code_column, codes)
    tables.write(changes, settled=True, **notes)


def incremental_refresh_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a warehouse from the folder's export, bring it up to date with the feed, and report its rows."""
    export = read_raw_export(spark, base_dir)
    tables = build_shared_warehouse(export, fresh_location(spark, "warehouse"), shares=32)
    refresh_shares(tables, export, read_feed(spark, base_dir))
    return row_counts(read_shared_warehouse(tables))


def withdraw_feed_files_job(spark: SparkSession, base_dir: str, ending: str = "_07.csv") -> DataFrame:
    """Apply the folder's feed, withdraw the files whose names have an ending, and return the source that is left."""
    export, feed = read_raw_export(spark, base_dir), read_feed(spark, base_dir)
    tables = build_shared_warehouse(export, fresh_location(spark, "warehouse"), shares=32)
    refresh_shares(tables, export, feed)
    # One short name for each delivery hour.
    names = [r[0] for r in feed.where(F.col("feed_file").endswith(ending)).select("feed_file").distinct().collect()]
    withdraw_feed_files(tables, export, feed, names)
    return tables.read("source")
