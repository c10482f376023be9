"""Structured Streaming jobs over the change feed.

The feed arrives as files in a landing folder, in any order.  Messages may be
delivered twice, as identical rows.  Jobs that keep the latest version of each
key need not care; the others compare each micro-batch with the committed
messages of the same arrival times, so a file that arrives late loses nothing.

Jobs whose result is a table (the upserted source, the warehouse, the hourly
counts) apply each micro-batch with ``foreachBatch`` and record it in a
``CommitLog``; Spark's checkpoint records which files were read.  Together
they make a restart resume without losing or repeating a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import epoch_micros, utc_day, utc_hour
from reelhouse.operators.feed import current_rows, export_versions, latest_versions, message_versions, settled_versions, valid_messages
from reelhouse.operators.sequence import prior_max
from reelhouse.plans.feed import WAREHOUSE_ORDER, write_rebuilt
from reelhouse.plans.feed_files import stored_versions
from reelhouse.sources.layers import merge_layers, read_layers, write_layer
from reelhouse.sources.store import read_warehouse, row_counts
from reelhouse.streaming.commits import CommitLog

HOUR_MICROS = 3_600_000_000


def feed_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int = 10) -> DataFrame:
    """The feed files of ``landing`` as a stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)


def unseen(batch: DataFrame, committed: list[str]) -> DataFrame:
    """Each message of a batch once, without those in the ``committed`` tables.

    Copies are identical rows, so only committed rows between the batch's first and last arrival are read.
    """
    batch = batch.dropDuplicates(["feed_offset", "delivered_at"])
    if not committed:
        return batch
    first, last = batch.agg(F.min("delivered_at"), F.max("delivered_at")).first()
    seen = batch.sparkSession.read.parquet(*committed).where(F.col("delivered_at").between(F.lit(first), F.lit(last)))
    return batch.join(seen.select("feed_offset", "delivered_at"), ["feed_offset", "delivered_at"], "left_anti").select(batch.columns)


def _drain(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None]) -> None:
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_dedup_feed(spark: SparkSession, landing: str, root: str, schema: T.StructType,
                   max_files: int = 10) -> DataFrame:
    """Stream the feed into one folder of messages per committed batch, each message once."""
    log = CommitLog(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not log.committed(batch_id):
            path = log.new_folder("messages", batch_id)
            unseen(batch, [c["messages"] for c in log.all()]).write.parquet(path)
            log.commit(batch_id, messages=path)

    _drain(feed_stream(spark, landing, schema, max_files), f"{root}/_checkpoint", apply)
    paths = [c["messages"] for c in log.all()]
    return spark.read.parquet(*paths) if paths else spark.createDataFrame([], schema)


def _batch_versions(batch: DataFrame) -> DataFrame:
    return message_versions(valid_messages(batch))


def run_feed_upsert(spark: SparkSession, export: DataFrame, landing: str, root: str, schema: T.StructType,
                    max_files: int = 10, compact_every: int = 10) -> DataFrame:
    """Keep ``root``'s source table current by upserting each micro-batch of the feed.

    The stored table is a base of versions plus one delta per committed batch
    (only that batch's messages, so a batch writes in proportion to its own
    size); every ``compact_every`` batches the deltas are merged into a new
    base.  Deletes stay as tombstones, so a late older upsert cannot revive a
    deleted key.  Returns the live rows after the last committed batch.
    """
    log = CommitLog(spark, root)
    ts_type = schema["updated_at"].dataType.simpleString()
    if log.latest() is None:
        first = log.new_folder("base", -1)
        latest_versions(export_versions(export, ts_type)).write.parquet(first)
        log.commit(-1, base=first, deltas=[])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        state = log.latest()
        delta = log.new_folder("deltas", batch_id)
        _batch_versions(batch).write.parquet(delta)
        deltas, base = state["deltas"] + [delta], state["base"]
        if len(deltas) >= compact_every:
            base = log.new_folder("base", batch_id)
            stored_versions(spark, state["base"], deltas, ts_type).write.parquet(base)
            deltas = []
        log.commit(batch_id, base=base, deltas=deltas)

    _drain(feed_stream(spark, landing, schema, max_files), f"{root}/_checkpoint", apply)
    last = log.latest()
    return current_rows(stored_versions(spark, last["base"], last["deltas"], ts_type))


def run_refresh_warehouse(spark: SparkSession, export: DataFrame, landing: str, root: str,
                          schema: T.StructType, max_files: int = 10, compact_every: int = 10) -> DataFrame:
    """Keep the seven warehouse tables current from the feed stream.

    The first layer holds the tables built from ``export``, one row for each key.  Each batch commits a layer with the rows of
    the movies that it names, so it writes in proportion to its own size; every ``compact_every`` batches the layers are merged.
    ``streamed_warehouse`` reads the tables after any batch.  Once the stream is drained they are published as plain tables, in
    a folder that ``root``'s log names.  Returns their row counts.
    """
    log, published = CommitLog(spark, f"{root}/batches"), CommitLog(spark, root)
    if log.latest() is None:
        first = log.new_folder("layers", -1)
        write_layer(settled_versions(export_versions(export, schema["updated_at"].dataType.simpleString())), first)
        log.commit(-1, layers=[(-1, first)])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        folder = log.new_folder("layers", batch_id)
        write_layer(settled_versions(_batch_versions(batch)), folder)
        layers = [*log.latest()["layers"], (batch_id, folder)]
        if len(layers) > compact_every:
            merged = log.new_folder("layers", batch_id)
            merge_layers(spark, layers, merged)
            layers = [(batch_id, merged)]
        log.commit(batch_id, layers=layers)

    _drain(feed_stream(spark, landing, schema, max_files), f"{root}/batches/_checkpoint", apply)
    last, before = log.latest(), published.latest() or {"batch_id": -1}
    if before.get("layers") != last["layers"]:
        number = before["batch_id"] + 1
        tables = published.new_folder("warehouse", number)
        write_rebuilt(streamed_warehouse(spark, root), tables)
        published.commit(number, warehouse=tables, layers=last["layers"])
    stored = read_warehouse(spark, published.latest()["warehouse"])
    return row_counts({t: stored[t] for t in WAREHOUSE_ORDER})


def streamed_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven tables that ``run_refresh_warehouse`` keeps under ``root``, as of its last committed batch."""
    return read_layers(spark, CommitLog(spark, f"{root}/batches").latest()["layers"])


def run_hourly_change_counts(spark: SparkSession, landing: str, root: str, schema: T.StructType,
                             max_files: int = 10, lateness_hours: int = 6) -> tuple[DataFrame, DataFrame]:
    """Hourly counts of valid changes by change time, dropping messages that arrive too late.

    A valid message is too late when its ``updated_at`` is more than
    ``lateness_hours`` before the greatest ``updated_at`` among valid messages
    delivered strictly earlier.  That greatest value is carried between
    batches; within a batch it is a running max over arrival time, computed in
    arrival-hour blocks.  An hour window is final once the carried maximum is
    more than ``lateness_hours`` past its end: no message kept later can fall
    into it.  Only open windows are kept as state, so the state is bounded by
    the lateness limit.

    Returns ``(counts, too_late)`` once the stream is drained.
    """
    log = CommitLog(spark, root)
    late_micros = lateness_hours * HOUR_MICROS
    open_schema = "window_start TIMESTAMP_NTZ, id STRING, n BIGINT"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        last = log.latest() or {"max_micros": None, "open": None}
        seen_path = log.new_folder("seen", batch_id)
        new = unseen(batch, [c["seen"] for c in log.all()])
        new.write.parquet(seen_path)
        valid = valid_messages(spark.read.parquet(seen_path)).select("feed_offset", "id", "updated_at", "delivered_at").withColumn(
            "__arrival", epoch_micros("delivered_at")).withColumn("__u", epoch_micros("updated_at"))
        valid = valid.withColumn("__block", F.floor(F.col("__arrival") / HOUR_MICROS))
        scanned = prior_max(valid, [], "__arrival", "__block", F.col("__u"), "__newest_before")
        carried = F.lit(last["max_micros"]).cast("bigint")
        newest = F.greatest(F.col("__newest_before"), carried)
        scanned = scanned.withColumn("__late", F.coalesce(F.col("__u") < newest - late_micros, F.lit(False)))
        scanned = scanned.persist()
        batch_max = scanned.agg(F.max("__u")).first()[0]
        new_max = max([m for m in (last["max_micros"], batch_max) if m is not None], default=None)
        late_path = log.new_folder("too_late", batch_id)
        scanned.where("__late").select("feed_offset", "id", "updated_at", "delivered_at").write.parquet(late_path)
        kept = scanned.where(~F.col("__late")).groupBy(utc_hour("updated_at").alias("window_start"), "id").agg(
            F.count(F.lit(1)).alias("n"))
        previous = spark.read.parquet(last["open"]) if last["open"] else spark.createDataFrame([], open_schema)
        windows = previous.unionByName(kept).groupBy("window_start", "id").agg(F.sum("n").cast("bigint").alias("n"))
        closes = F.lit(new_max).cast("bigint") - late_micros if new_max is not None else F.lit(None).cast("bigint")
        is_final = F.coalesce(epoch_micros("window_start") + HOUR_MICROS <= closes, F.lit(False))
        windows = windows.persist()
        final_path = log.new_folder("final", batch_id)
        open_path = log.new_folder("open", batch_id)
        finalize(windows.where(is_final)).write.parquet(final_path)
        windows.where(~is_final).write.parquet(open_path)
        windows.unpersist()
        scanned.unpersist()
        log.commit(batch_id, max_micros=new_max, open=open_path, final=final_path, too_late=late_path, seen=seen_path)

    _drain(feed_stream(spark, landing, schema, max_files), f"{root}/_checkpoint", apply)
    commits = [c for c in log.all() if c.get("final")]
    if not commits:
        empty_counts = spark.createDataFrame([], "window_start TIMESTAMP_NTZ, n_messages BIGINT, n_movies BIGINT")
        empty_late = spark.createDataFrame([], "feed_offset BIGINT, id STRING, updated_at TIMESTAMP_NTZ, "
                                               "delivered_at TIMESTAMP_NTZ")
        return empty_counts, empty_late
    counts = spark.read.parquet(*[c["final"] for c in commits]).unionByName(
        finalize(spark.read.parquet(commits[-1]["open"])))
    too_late = spark.read.parquet(*[c["too_late"] for c in commits])
    return counts, too_late


def finalize(windows: DataFrame) -> DataFrame:
    """Per hour window: kept messages and distinct keys."""
    return windows.groupBy("window_start").agg(F.sum("n").cast("bigint").alias("n_messages"),
                                               F.count(F.lit(1)).cast("bigint").alias("n_movies"))


def run_edit_bursts(spark: SparkSession, landing: str, root: str, schema: T.StructType, max_files: int = 10,
                    min_changes: int = 5) -> DataFrame:
    """Keys with at least ``min_changes`` valid changes in one UTC day of change time.

    No message is dropped for lateness, so a day never closes: each batch
    commits its per-(key, day) counts, and the result sums them.  The
    committed rows are aggregates, so they grow with the (key, day) pairs a
    batch touches, not with its messages.
    """
    log = CommitLog(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        day = F.to_timestamp(utc_day("updated_at")).cast("timestamp_ntz")
        seen_path = log.new_folder("seen", batch_id)
        unseen(batch, [c["seen"] for c in log.all()]).write.parquet(seen_path)
        counts = valid_messages(spark.read.parquet(seen_path)).groupBy("id", day.alias("window_start")).agg(F.count(F.lit(1)).alias("n"))
        path = log.new_folder("day_counts", batch_id)
        counts.write.parquet(path)
        log.commit(batch_id, counts=path, seen=seen_path)

    _drain(feed_stream(spark, landing, schema, max_files), f"{root}/_checkpoint", apply)
    paths = [c["counts"] for c in log.all()]
    if not paths:
        return spark.createDataFrame([], "id STRING, window_start TIMESTAMP_NTZ, n_messages BIGINT")
    per_day = spark.read.parquet(*paths).groupBy("id", "window_start").agg(
        F.sum("n").cast("bigint").alias("n_messages"))
    return per_day.where(F.col("n_messages") >= min_changes)
