"""The size of each genre at the end of every day of the change feed.

No day's source is rebuilt.  A movie holds a genre for intervals of days; these become changes of +1 and -1, which
are summed along the calendar.  Only a key's last version of each day can be the current one at a day's end, so a key
has one row a day at most, however often it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import utc_day
from reelhouse.operators.feed import export_versions, latest_versions, valid_messages
from reelhouse.operators.normalize import GENRES, build_bridge
from reelhouse.tables import MOVIE_FEED, read_raw_export, read_table


def day_versions(export: DataFrame, valid: DataFrame) -> DataFrame:
    """``(id, day, until, genres)``: the versions that are current at the end of a day, from ``day`` to before ``until``.

    ``day`` is null for the export's version, ``until`` for a key's last one; ``genres`` is null for a delete.
    """
    order = F.struct("updated_at", "feed_offset")
    genres = F.when(F.col("op") != "delete", F.col("genres"))
    changes = valid.groupBy("id", utc_day("updated_at").alias("day")).agg(F.max_by(F.struct(genres.alias("genres")), order).alias("v"))
    base = latest_versions(export_versions(export)).select("id", F.lit(None).cast("date").alias("day"), "genres")
    return changes.select("id", "day", "v.genres").unionByName(base).withColumn(
        "until", F.lead("day").over(Window.partitionBy("id").orderBy("day")))


def genre_catalog_by_day(export: DataFrame, valid: DataFrame) -> DataFrame:
    """``(day, genre_id, n_movies)`` for all days from the first to the last change, without genres that no movie holds.

    A day's counts are those of the genre bridge over the export with all changes up to that day, whenever they arrived.
    """
    first, last = valid.agg(F.min(utc_day("updated_at")), F.max(utc_day("updated_at"))).first()
    start = F.lit(first).cast("date")
    versions = day_versions(export, valid).where("genres is not null").select(
        "id", "genres", F.coalesce("day", F.date_sub(start, 1)).alias("day"), "until")
    # The bridge reads the id of a row; the interval travels in front of it.
    keyed = versions.select(F.struct("day", "until").alias("span"), "id", "genres")
    held = build_bridge(keyed, GENRES, keep=["span"]).select("span.*", "movie_tmdb_id", "genre_id").distinct()
    ends = F.explode(F.array(F.struct("day", F.lit(1).alias("step")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("step"))))
    # Ids such as "12" and " 12" are one movie here, so it holds a genre while any of them does.
    steps = (held.select("movie_tmdb_id", "genre_id", ends.alias("x")).where("x.day is not null")
             .groupBy("movie_tmdb_id", "genre_id", "x.day").agg(F.sum("x.step").alias("step")))
    order = Window.partitionBy("movie_tmdb_id", "genre_id").orderBy("day")
    now = F.sum("step").over(order)
    changes = (steps.select("genre_id", "day", (now > 0).cast("int").alias("now"), (now - F.col("step") > 0).cast("int").alias("before"))
               .groupBy("genre_id", "day").agg(F.sum(F.col("now") - F.col("before")).alias("step")))
    days = changes.select("genre_id").distinct().select(
        "genre_id", F.explode(F.sequence(F.date_sub(start, 1), F.lit(last).cast("date"))).alias("day"))
    total = F.sum(F.coalesce("step", F.lit(0))).over(Window.partitionBy("genre_id").orderBy("day"))
    return (days.join(changes, ["genre_id", "day"], "left").select("day", "genre_id", total.alias("n_movies"))
            .where((F.col("day") >= start) & (F.col("n_movies") > 0)))


def genre_catalog_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_catalog_by_day(read_raw_export(spark, base_dir), valid_messages(read_table(spark, base_dir, MOVIE_FEED)))
