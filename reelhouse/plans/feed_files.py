"""Applying delivered feed files to the stored source in file order, restartably.

The stored source is a base table of versions plus deltas; the merged source as
of any applied file is the latest version per key over the base and the deltas
up to that file.  Each step takes the next files in name order (file names sort
by delivery hour), writes their versions in one job, and then appends one commit
row per file that names the file and its delta.  A stop loses at most the step in
flight: the restarted job reads the commits and resumes at the first file that
none names.  Applying a file twice changes nothing, because the merge keeps the
latest version per key.  Every few steps the deltas are compacted into a new
base, so reads stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.feed import (
    VERSION_COLUMNS,
    current_rows,
    export_versions,
    latest_versions,
    message_versions,
    valid_messages,
)
from reelhouse.scratch import fresh_location
from reelhouse.streaming.commits import CommitLog
from reelhouse.tables import MOVIE_FEED, RAW_COLUMNS, read_raw_export, read_table

VERSION_FIELDS = RAW_COLUMNS + VERSION_COLUMNS + ["op"]


def _versions_schema(ts_type: str) -> str:
    cols = [f"`{c}` STRING" for c in RAW_COLUMNS]
    return ", ".join(cols + ["version_offset BIGINT", f"version_at {ts_type.upper()}", "op STRING"])


def stored_versions(spark: SparkSession, base: str, deltas: list[str], ts_type: str) -> DataFrame:
    """The latest version per key over the folder ``base`` and the ``deltas`` written after it."""
    schema = _versions_schema(ts_type)
    out = spark.read.schema(schema).parquet(base).select(*VERSION_FIELDS)
    for folder in deltas:
        out = out.unionByName(spark.read.schema(schema).parquet(folder).select(*VERSION_FIELDS))
    return latest_versions(out) if deltas else out


def _since_last_base(commits: list[dict]) -> tuple[str, list[str]]:
    """The last committed base and the folders of deltas after it, each once."""
    start = max(i for i, c in enumerate(commits) if "base" in c)
    return commits[start]["base"], list(dict.fromkeys(c["delta"] for c in commits[start + 1:]))


def apply_feed_files(export: DataFrame, feed: DataFrame, root: str, files_per_step: int = 240,
                     compact_every: int = 10, max_files: int | None = None) -> DataFrame:
    """Apply the feed's files to the source stored at ``root``; returns the merged source.

    ``max_files`` bounds how many files this run applies; a later run goes on
    from the first file not yet applied.
    """
    spark = export.sparkSession
    log = CommitLog(spark, root)
    ts_type = feed.schema["updated_at"].dataType.simpleString()
    commits = log.all()
    if not commits:
        base = log.new_folder("base", 0)
        latest_versions(export_versions(export, ts_type)).write.parquet(base)
        log.commit(0, base=base)
        commits = [{"base": base}]
    applied = {c["file"] for c in commits if "file" in c}
    # The delivered file names: one short name per delivery hour.
    names = sorted(r[0] for r in feed.select("feed_file").where("feed_file is not null").distinct().collect())
    todo = [n for n in names if n not in applied][:max_files]
    for i in range(0, len(todo), files_per_step):
        files = todo[i:i + files_per_step]
        folder = log.new_folder("deltas", len(commits))
        # Repeated deliveries stay in: the latest version per key is the same with them.
        batch = valid_messages(feed.where(F.col("feed_file").isin(files)))
        message_versions(batch).write.parquet(folder)
        added = [{"file": name, "delta": folder} for name in files]
        log.commit_all(len(commits), added)
        commits += added
        base, deltas = _since_last_base(commits)
        if len(deltas) >= compact_every:
            new_base = log.new_folder("base", len(commits))
            stored_versions(spark, base, deltas, ts_type).write.parquet(new_base)
            log.commit(len(commits), base=new_base)
            commits.append({"base": new_base})
    return current_rows(stored_versions(spark, *_since_last_base(commits), ts_type)).select(*RAW_COLUMNS, *VERSION_COLUMNS)


def apply_feed_files_restartable_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_feed_files(read_raw_export(spark, base_dir), read_table(spark, base_dir, MOVIE_FEED),
                            fresh_location(spark, "source-by-file"))
