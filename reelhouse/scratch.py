"""Shared scratch locations for lineage cuts and job outputs.

Jobs that write intermediate tables, checkpoints or streaming progress put them
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  Only in local mode, where the driver's disk is the whole
cluster, is a private folder created when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="reelhouse-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    The result is read from the checkpoint files, so a lost executor never
    recomputes the lineage behind it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
