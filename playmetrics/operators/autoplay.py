"""What listeners play right after a track, for autoplay queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions import epoch_seconds
from playmetrics.operators.sessions import CHUNK_SECONDS, GAP_SECONDS


def track_transitions(streams: DataFrame, gap_seconds: int = GAP_SECONDS,
                      chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``track_id``, ``next_track_id`` and ``transitions``: how often the next track followed.

    A transition is a listener's play and the one right after it, less than ``gap_seconds``
    later and of another track. Plays are ordered by time, then track id; repeated rows count
    once. Each listener's plays are ordered hour by hour; the last play of an hour is then
    paired with the first of the listener's next one, so that no history is sorted whole.
    """
    plays = streams.where("user_id is not null and track_id is not null and listen_time is not null").select(
        "user_id", F.floor(epoch_seconds("listen_time") / chunk_seconds).alias("chunk"),
        F.struct(F.unix_micros("listen_time").alias("us"), "track_id").alias("play"))
    # Repeated rows stand side by side and have the same track: they make no transition.
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("play")
    within = plays.select("play", F.lead("play").over(in_chunk).alias("next"))
    ends = plays.groupBy("user_id", "chunk").agg(F.max("play").alias("play"), F.min("play").alias("first"))
    across = ends.select("play", F.lead("first").over(Window.partitionBy("user_id").orderBy("chunk")).alias("next"))
    close = F.col("next.us") - F.col("play.us") < gap_seconds * 1_000_000
    return (within.unionByName(across).where(close & (F.col("next.track_id") != F.col("play.track_id")))
            .groupBy(F.col("play.track_id").alias("track_id"), F.col("next.track_id").alias("next_track_id"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def next_track_suggestions(streams: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tracks most often played right after each track, with their share of its transitions.

    ``rank`` counts from 1; ties go to the smaller next track id. Tracks that nothing follows are absent.
    """
    counts = track_transitions(streams)
    totals = counts.groupBy("track_id").agg(F.sum("transitions").alias("total"))
    order = Window.partitionBy("track_id").orderBy(F.col("transitions").desc(), "next_track_id")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(totals, "track_id").select(
        "track_id", "next_track_id", "rank", "transitions", (F.col("transitions") / F.col("total")).alias("share"))
