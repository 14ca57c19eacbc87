"""Connected components, and the clusters of artists values that shared listeners link.

Two artists values are linked when one listener played both on the same UTC day. Emitting
every pair of artists per (listener, day) would be quadratic in a heavy account's day, so
each value is linked with the day's smallest one only, which connects the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions import utc_date
from playmetrics.operators.relational import listings
from playmetrics.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for edges ``a``, ``b``.

    Each round points every node's neighbours to the smallest node among them, first the larger
    ones, then the smaller ones. Long chains shorten by a constant factor a round, so the rounds
    grow with the logarithm of the longest. Every round is written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Edges run from the larger node to the smaller one.
    now = keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct(), "0")
    before, step = None, 0
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, step = state, step + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .where("a != b").distinct())
        larger = keep(larger, f"{step}-larger")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a")
                   .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                           F.col("least").alias("b")).where("a != b").distinct())
        now = keep(smaller, str(step))


def artist_listener_edges(streams: DataFrame, songs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: every artists value played by a known listener, and
    the distinct (artists, user_id, listen_date) edges of plays with a date.

    Plays are not made distinct before the join: few are equal, so each task would hold
    nearly all plays that it reads."""
    plays = (streams.where(F.col("user_id").isNotNull())
             .select("user_id", "track_id", utc_date("listen_time").alias("listen_date")))
    cat = listings(songs, "artists").where(F.col("artists").isNotNull()).distinct()
    played = plays.join(cat, "track_id", "inner")
    nodes = played.select("artists").distinct()
    edges = (played.where(F.col("listen_date").isNotNull())
             .select("artists", "user_id", "listen_date").distinct())
    return nodes, edges


def artist_co_listen_components(streams: DataFrame, songs: DataFrame) -> DataFrame:
    """One row per artists value: its component (smallest member) and component size."""
    nodes, edges = artist_listener_edges(streams, songs)
    smallest = F.min("artists").over(Window.partitionBy("user_id", "listen_date"))
    links = edges.select(F.col("artists").alias("a"), smallest.alias("b"))
    linked = connected_components(links).withColumnRenamed("node", "artists")
    comps = nodes.join(linked, "artists", "left").select(
        "artists", F.coalesce("component", "artists").alias("component"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component", "inner").select("artists", "component", "size")
