"""Projections, filters and joins between plays, catalogue and listeners.

All joins are equi-joins on the natural keys; null keys never match. No
strategy is forced: Spark broadcasts a side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merges.
Row-level joins of raw plays split hot keys explicitly (``salted_join``),
since one track or account can hold a large share of all plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions import age_band
from playmetrics.operators.skew import hot_keys, salted_join


def drop_null_keys(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows whose ``subset`` columns are all non-null; empty strings stay."""
    cond = None
    for c in subset:
        c_ok = F.col(c).isNotNull()
        cond = c_ok if cond is None else cond & c_ok
    return df.where(cond)


def listings(songs: DataFrame, *cols: str) -> DataFrame:
    """Catalogue rows with a track id, projected to ``track_id`` and ``cols``."""
    return songs.where(F.col("track_id").isNotNull()).select("track_id", *cols)


def plays_left_join(streams: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play paired with each of its listings; unknown tracks stay once."""
    cat = listings(songs, "id", "track_genre", "duration_ms").withColumnRenamed("id", "song_id")
    plays = streams.select("user_id", "track_id", "listen_time", "source_file")
    return (salted_join(plays, cat, "track_id", "left")
            .select("user_id", "track_id", "listen_time", "source_file",
                    "song_id", "track_genre", "duration_ms"))


def plays_star_join(streams: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Plays paired with every matching listing and listener row (inner).

    One pass over the plays finds the hot tracks and the heavy listeners for both joins. Listeners
    add least to a row, so they are joined first: rows with the catalogue's texts never move again.
    """
    cat = listings(songs, "id", "artists", "track_genre").withColumnRenamed("id", "song_id")
    who = users.where(F.col("user_id").isNotNull()).select("user_id", "user_age")
    plays = streams.select("user_id", "track_id", "listen_time")
    hot = hot_keys(plays, "track_id", "user_id")
    with_listener = salted_join(plays, who, "user_id", "inner", hot=hot["user_id"])
    return (salted_join(with_listener, cat, "track_id", "inner", hot=hot["track_id"])
            .select("user_id", "track_id", "listen_time", "song_id", "artists",
                    "track_genre", "user_age"))


def listener_age_bands(users: DataFrame) -> DataFrame:
    """Each listener row with its age band (null outside every band)."""
    return users.select("user_id", "user_age", age_band("user_age").alias("age_group"))


def age_group_lookup(streams: DataFrame, users: DataFrame) -> DataFrame:
    """Each play with the age band of every listener row sharing its user id."""
    bands = listener_age_bands(users.where(F.col("user_id").isNotNull())).drop("user_age")
    plays = streams.select("user_id", "track_id", "listen_time")
    return (salted_join(plays, bands, "user_id", "inner")
            .select("user_id", "track_id", "listen_time", "age_group"))


def key_anti_join(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key does not occur in ``batch`` (``DELETE ... USING``)."""
    return target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
