"""Ordered scans within a key that stay parallel when one key is hot.

A window partitioned by key sends every row of a key to one task.  When one
movie holds a large share of all changes, that task holds that share.  These
helpers split each key's sequence into blocks (for example one day of the
ordering time), run the window per (key, block), and carry what earlier
blocks contribute through a small per-block aggregate, whose size is the
number of blocks, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_max(df: DataFrame, keys: list[str], order: str, block: str, value: Column, out: str) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows of the same key with a smaller ``order``.

    ``order`` is numeric; rows with an equal ``order`` do not see each other.
    ``block`` must be non-decreasing in ``order`` within a key.
    """
    df = df.withColumn("__v", value)
    inner = Window.partitionBy(*keys, block).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__in_block", F.max("__v").over(inner))
    per_block = df.groupBy(*keys, block).agg(F.max("__v").alias("__bmax"))
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(*keys, block, F.max("__bmax").over(before).alias("__before"))
    joined = df.join(per_block, [*keys, block], "left")
    result = F.when(F.col("__in_block").isNull(), F.col("__before")).when(
        F.col("__before").isNull(), F.col("__in_block")).otherwise(F.greatest("__in_block", "__before"))
    return joined.withColumn(out, result).drop("__v", "__in_block", "__before")


def running_total(df: DataFrame, keys: list[str], order: str, block: str, value: Column, out: str,
                  how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add ``out``: the running sum or max of ``value`` within each key, in ``order``.

    ``order`` must be unique within a key.  With ``inclusive=False`` a row sees
    only the rows before it.  Earlier blocks contribute through one aggregate
    row per block.
    """
    agg = F.sum if how == "sum" else F.max
    df = df.withColumn("__v", value)
    end = Window.currentRow if inclusive else -1
    inner = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    df = df.withColumn("__in_block", agg("__v").over(inner))
    per_block = df.groupBy(*keys, block).agg(agg("__v").alias("__bagg"))
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(*keys, block, agg("__bagg").over(before).alias("__before"))
    joined = df.join(per_block, [*keys, block], "left")
    if how == "sum":
        result = F.coalesce("__in_block", F.lit(0)) + F.coalesce("__before", F.lit(0))
    else:
        result = F.when(F.col("__in_block").isNull(), F.col("__before")).when(
            F.col("__before").isNull(), F.col("__in_block")).otherwise(F.greatest("__in_block", "__before"))
    return joined.withColumn(out, result).drop("__v", "__in_block", "__before")


def next_value(df: DataFrame, keys: list[str], order: list[str], block: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order``; null for the last.

    ``block`` must be non-decreasing in ``order`` within a key.  The next row
    of a block's last row is the first row of the key's next block.
    """
    inner = Window.partitionBy(*keys, block).orderBy(*order)
    df = df.withColumn("__next", F.lead(value).over(inner)).withColumn(
        "__last", F.lead(F.lit(1)).over(inner).isNull())
    first = df.groupBy(*keys, block).agg(
        F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("__val"))).alias("__first"))
    nxt = Window.partitionBy(*keys).orderBy(block)
    first = first.select(*keys, block, F.lead(F.col("__first.__val")).over(nxt).alias("__next_block"))
    joined = df.join(first, [*keys, block], "left")
    result = F.when(F.col("__last"), F.col("__next_block")).otherwise(F.col("__next"))
    return joined.withColumn(out, result).drop("__next", "__next_block", "__last")
