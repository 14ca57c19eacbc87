"""Listener segments: groups of listeners who play similar shares of genres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listener_profiles(streams: DataFrame, songs: DataFrame) -> DataFrame:
    """``user_id``, ``plays`` and ``shares``: for each genre that a listener plays its share of their plays.

    A play counts once for every listing of its track that has a genre. Plays are counted per listener
    and track before the catalogue is joined.
    """
    listings = (songs.where("track_id is not null and track_genre is not null")
                .groupBy("track_id", "track_genre").agg(F.count(F.lit(1)).alias("listings")))
    counts = (streams.where("user_id is not null and track_id is not null")
              .groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n")))
    genres = (counts.join(listings, "track_id").groupBy("user_id", "track_genre")
              .agg(F.sum(F.col("n") * F.col("listings")).alias("n")))
    profiles = genres.groupBy("user_id").agg(
        F.sum("n").alias("plays"), F.map_from_entries(F.collect_list(F.struct("track_genre", "n"))).alias("genres"))
    return profiles.select("user_id", "plays",
                           F.transform_values("genres", lambda _, n: n / F.col("plays")).alias("shares"))


def listener_segments(streams: DataFrame, songs: DataFrame, k: int = 8, attempts: int = 10) -> DataFrame:
    """``user_id``, ``plays`` and ``segment``, a number from 0 to ``k - 1``.

    K-means over the different profiles, each weighted by its listeners, so equal profiles share a
    segment; up to ``k`` different ones get a segment each. The start is random; if a segment stays empty,
    another start is tried, up to ``attempts`` times. Of the data only the list of genres reaches the driver.
    """
    profiles = listener_profiles(streams, songs).checkpoint(eager=True)
    genres = [r[0] for r in songs.select("track_genre").where("track_genre is not null").distinct()
              .orderBy("track_genre").collect()]
    shares = F.transform(F.lit(genres).cast("array<string>"),
                         lambda genre: F.coalesce(F.try_element_at("shares", genre), F.lit(0.0)))
    listeners = profiles.select("user_id", "plays", shares.alias("profile"))
    different = (listeners.groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("listeners"))
                 .withColumn("features", array_to_vector("profile")).checkpoint(eager=True))
    if different.count() <= k:
        numbered = different.select("profile", (F.row_number().over(Window.orderBy("profile")) - 1).alias("segment"))
        return listeners.join(numbered, "profile").select("user_id", "plays", "segment")
    for seed in range(attempts):
        model = KMeans(k=k, weightCol="listeners", predictionCol="segment", seed=seed, tol=1e-6,
                       maxIter=100, initMode="random" if seed else "k-means||").fit(different)
        if model.transform(different).select("segment").distinct().count() == k:
            break
    return (model.transform(listeners.withColumn("features", array_to_vector("profile")))
            .select("user_id", "plays", "segment"))
