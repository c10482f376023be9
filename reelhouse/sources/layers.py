"""The warehouse in layers: an update appends the rows of the movies it names, and no stored row is rewritten.

A layer holds at most one version of each movie: its rows of the entity table and the bridges, and a short line in ``versions``
that also tells of deletes.  The newest version of a movie over all layers counts, so readers need only the short lines to
know which rows are current.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.feed import VERSION_COLUMNS
from reelhouse.operators.normalize import BRIDGES, build_bridge, build_dimension, build_movies
from reelhouse.scratch import cut_lineage
from reelhouse.sources.store import write_tables
from reelhouse.tables import RAW_COLUMNS

#: The number of a layer and the folder that holds it; numbers grow with time.
Layer = tuple[int, str]
#: The stored tables and the column that holds a movie's exact key; genre rows only have its integer reading otherwise.
KEYS = {"movies": "tmdb_id"} | {s.bridge_table: "id" for s in BRIDGES}


def write_layer(versions: DataFrame, folder: str) -> None:
    """Store ``versions``, one row for each key with deletes among them, as a layer."""
    versions = versions.persist()
    try:
        live = versions.where("op != 'delete'").select(*RAW_COLUMNS)
        write_tables([(build_movies(live), folder, "movies", "errorifexists")])
        write_tables([(versions.select("id", *VERSION_COLUMNS, "op"), folder, "versions", "errorifexists")]
                     + [(build_bridge(live, s, ["id"]), folder, s.bridge_table, "errorifexists") for s in BRIDGES])
    finally:
        versions.unpersist()


def _stacked(spark: SparkSession, layers: Sequence[Layer], table: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{folder}/{table}").withColumn("layer", F.lit(n)) for n, folder in layers])


def _newest(spark: SparkSession, layers: Sequence[Layer]) -> DataFrame:
    """The newest version of each key and its layer; of a message that came again, the last copy."""
    best = _stacked(spark, layers, "versions").groupBy("id").agg(F.max(F.struct(*VERSION_COLUMNS[::-1], "layer", "op")).alias("v"))
    return cut_lineage(best.select("id", "v.*"))


def _current(spark: SparkSession, layers: Sequence[Layer], newest: DataFrame) -> dict[str, DataFrame]:
    """The current rows of the stored tables, with their movies' exact keys."""
    live = newest.where("op != 'delete'").select(F.col("id").alias("__id"), F.col("layer").alias("__layer"))
    return {t: _stacked(spark, layers, t).join(live, (F.col(key) == F.col("__id")) & (F.col("layer") == F.col("__layer")), "left_semi").drop("layer")
            for t, key in KEYS.items()}


def merge_layers(spark: SparkSession, layers: Sequence[Layer], folder: str) -> None:
    """Store what counts of several layers as one."""
    newest = _newest(spark, layers)
    write_tables([(newest.select("id", *VERSION_COLUMNS, "op"), folder, "versions", "errorifexists")]
                 + [(df, folder, t, "errorifexists") for t, df in _current(spark, layers, newest).items()])


def read_layers(spark: SparkSession, layers: Sequence[Layer]) -> dict[str, DataFrame]:
    """The seven warehouse tables as of the last of ``layers``."""
    out = {t: df.drop("id") for t, df in _current(spark, layers, _newest(spark, layers)).items()}
    return out | {s.dimension_table: build_dimension(out[s.bridge_table], s) for s in BRIDGES}
