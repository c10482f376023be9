"""The movies whose popularity rose most in each week of the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.feed import export_versions, latest_versions, valid_messages
from reelhouse.plans.feed import read_feed
from reelhouse.plans.typed import read_decimal
from reelhouse.tables import read_raw_export


def trending_movies(export: DataFrame, valid: DataFrame, top: int = 20) -> DataFrame:
    """``(week_start, rank, id, title, popularity, rise)``: the ``top`` movies of each week, from Monday to Monday.

    A movie's popularity at the end of a week is that of its latest version by then, whenever that arrived.  It rises
    only in weeks with a version of its own, so each key has one row for such a week and one for the export, and is compared
    with the row before.  A movie that is deleted or has no readable popularity at either end isn't ranked.
    """
    state = lambda there: F.struct(F.when(there, F.col("title")).alias("title"), F.when(there, read_decimal("popularity")).alias("popularity"))
    week = F.to_date(F.date_trunc("week", F.col("updated_at").cast("timestamp_ntz")))
    weeks = valid.groupBy("id", week.alias("week_start")).agg(
        F.max_by(state(F.col("op") != "delete"), F.struct("updated_at", "feed_offset")).alias("now"))
    base = latest_versions(export_versions(export)).select("id", F.lit(None).cast("date").alias("week_start"), state(F.lit(True)).alias("now"))
    before = F.lag("now.popularity").over(Window.partitionBy("id").orderBy("week_start"))
    rises = (weeks.unionByName(base).withColumn("rise", F.col("now.popularity") - before)
             .where("week_start is not null and rise > 0").select("week_start", "id", "now.*", "rise"))
    order = Window.partitionBy("week_start").orderBy(F.desc("rise"), "id")
    return (rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("week_start", "rank", "id", "title", "popularity", "rise"))


def trending_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending_movies(read_raw_export(spark, base_dir), valid_messages(read_feed(spark, base_dir)))
