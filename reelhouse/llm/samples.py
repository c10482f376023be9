"""Bounded labelled samples and the fixed split into learning and held-out rows.

Models in this package learn from at most a stated number of rows for each
label.  Which rows these are depends on their ids only, so a rerun learns from
the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5
SHARES = 32


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def sample_ids(labelled: DataFrame, label: str, most: int) -> DataFrame:
    """``(doc_id, label)`` of at most ``most`` documents for each non-null label, the same ones on every run.

    The result has ``most`` rows for each label at most, so it may be broadcast.
    Ids are ranked within ``SHARES`` hash shares of a label, each of which gives as
    many rows, so a label that most rows have is no hot task.
    """
    share = F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(SHARES))
    order = Window.partitionBy(label, "share").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = (labelled.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .withColumn("share", share).withColumn("place", F.row_number().over(order)))
    return ranked.where(F.col("place") <= max(1, most // SHARES)).groupBy("doc_id").agg(F.min(label).alias(label))


def map_arrow(df: DataFrame, columns: list[str], f: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """Apply ``f`` to every Arrow batch of the named columns; ``f`` yields any number of batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from f(batch)

    return df.select(*columns).mapInArrow(run, schema)
