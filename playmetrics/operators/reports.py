"""Operational reports on the play log: coverage, duplicates, lateness, trends.

Each report pre-aggregates plays on its grouping key before any join, so a hot
track or a heavy account collapses to a few rows per day before data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions import utc_date, utc_hour
from playmetrics.operators.genre_kpis import timed_play_counts
from playmetrics.operators.ranking import rank_within
from playmetrics.operators.relational import listings
from playmetrics.operators.song_kpis import SKETCH_LG_K, estimated_distinct


def play_counts(streams: DataFrame) -> DataFrame:
    """Plays per (UTC day, track); null days and null tracks are their own groups."""
    return (streams.select(utc_date("listen_time").alias("listen_date"), "track_id")
            .groupBy("listen_date", "track_id").agg(F.count(F.lit(1)).alias("plays")))


def daily_active_listeners(streams: DataFrame) -> DataFrame:
    """Exact distinct listeners, plays and plays per listener per day."""
    per_day = (streams.where(F.col("listen_time").isNotNull())
               .select(utc_date("listen_time").alias("listen_date"), "user_id")
               .groupBy("listen_date")
               .agg(F.count(F.lit(1)).alias("plays"),
                    F.count_distinct("user_id").alias("listeners")))
    return per_day.select(
        "listen_date", "plays", "listeners",
        F.when(F.col("listeners") > 0, F.col("plays") / F.col("listeners")).alias("plays_per_listener"))


def approx_hourly_unique_listeners(streams: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact plays and sketch-estimated distinct listeners per hour, in one pass."""
    return (streams.where(F.col("listen_time").isNotNull())
            .select(utc_date("listen_time").alias("listen_date"),
                    utc_hour("listen_time").alias("listen_hour"), "user_id")
            .groupBy("listen_date", "listen_hour")
            .agg(F.count(F.lit(1)).alias("plays"),
                 estimated_distinct("user_id", lg_k).alias("listeners")))


def genre_hour_heatmap(streams: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per genre and hour of day over the whole period, and the hour's share."""
    hours = (streams.where(F.col("listen_time").isNotNull())
             .select(utc_hour("listen_time").alias("listen_hour"), "track_id")
             .groupBy("listen_hour", "track_id").agg(F.count(F.lit(1)).alias("n")))
    cat = listings(songs, "track_genre").where(F.col("track_genre").isNotNull())
    per_cell = (hours.join(cat, "track_id", "inner")
                .groupBy("track_genre", "listen_hour").agg(F.sum("n").alias("plays")))
    # At most 24 rows per genre reach this window.
    genre = Window.partitionBy("track_genre")
    return per_cell.select("track_genre", "listen_hour", "plays",
                           (F.col("plays") / F.sum("plays").over(genre)).alias("share"))


def duplicate_play_report(streams: DataFrame) -> DataFrame:
    """Plays recorded more than once: same user, track and time (null equals null)."""
    groups = streams.groupBy("user_id", "track_id", "listen_time").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
    return groups.where(F.col("copies") > 1)


def orphan_play_report(streams: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per day, plays whose track or listener is missing or unknown.

    Track and listener checks run on plays counted per (day, key), so the
    membership joins see one row per key and day; repeated catalogue or
    listener rows are reduced to one per key first.
    """
    day = utc_date("listen_time").alias("listen_date")
    plays = streams.select(day, "track_id", "user_id")
    known_tracks = listings(songs).distinct().withColumn("_known", F.lit(True))
    known_users = (users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
                   .withColumn("_known", F.lit(True)))

    tracks = (plays.groupBy("listen_date", "track_id").agg(F.count(F.lit(1)).alias("n"))
              .join(known_tracks, "track_id", "left")
              .groupBy("listen_date").agg(
                  F.sum("n").alias("plays"),
                  F.sum(F.when(F.col("track_id").isNull(), F.col("n")).otherwise(0)).alias("null_track"),
                  F.sum(F.when(F.col("track_id").isNotNull() & F.col("_known").isNull(), F.col("n"))
                        .otherwise(0)).alias("unknown_track")))
    listeners = (plays.groupBy("listen_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
                 .join(known_users, "user_id", "left")
                 .groupBy("listen_date").agg(
                     F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(0)).alias("null_user"),
                     F.sum(F.when(F.col("user_id").isNotNull() & F.col("_known").isNull(), F.col("n"))
                           .otherwise(0)).alias("unknown_user"))
                 .withColumnRenamed("listen_date", "_date"))
    joined = tracks.join(listeners, tracks["listen_date"].eqNullSafe(listeners["_date"]), "inner")
    return joined.select("listen_date", "plays", "null_track", "unknown_track",
                         "null_user", "unknown_user")


def catalogue_duplicate_tracks(songs: DataFrame) -> DataFrame:
    """Track ids listed more than once, with their distinct genres."""
    per_track = listings(songs, "track_genre").groupBy("track_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set("track_genre")).alias("genres"))
    return (per_track.where(F.col("listings") > 1)
            .select("track_id", "listings", F.size("genres").cast("long").alias("genre_count"), "genres"))


def late_play_report(streams: DataFrame, files: DataFrame) -> DataFrame:
    """Per uploaded file: plays, plays of a day already past at upload, earliest play.

    Plays are first reduced to one row per (file, day), so the join to the
    file listing carries a few rows per file.
    """
    per_day = (streams.select("source_file", utc_date("listen_time").alias("listen_date"), "listen_time")
               .groupBy("source_file", "listen_date")
               .agg(F.count(F.lit(1)).alias("n"), F.min("listen_time").alias("first_time")))
    listed = files.select(F.col("path").alias("source_file"), "modification_time")
    joined = per_day.join(listed, "source_file", "inner")
    late = F.col("listen_date") < utc_date("modification_time")
    return joined.groupBy("source_file", "modification_time").agg(
        F.sum("n").alias("plays"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_plays"),
        F.min("first_time").alias("earliest_listen_time"),
    ).withColumnRenamed("source_file", "path").select(
        "path", "modification_time", "plays", "late_plays", "earliest_listen_time")


def touched_dates_per_file(streams: DataFrame, files: DataFrame) -> DataFrame:
    """Days each uploaded file's plays fall on, with the file's modification time."""
    per_day = (streams.where(F.col("listen_time").isNotNull())
               .select("source_file", utc_date("listen_time").alias("listen_date"))
               .groupBy("source_file", "listen_date").agg(F.count(F.lit(1)).alias("plays")))
    listed = files.select(F.col("path").alias("source_file"), "modification_time")
    return (per_day.join(listed, "source_file", "left")
            .select("source_file", "listen_date", "modification_time", "plays"))


def artist_daily_top(streams: DataFrame, songs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-played artists values per day, ties kept."""
    counts = timed_play_counts(streams, "track_id")
    cat = listings(songs, "artists").where(F.col("artists").isNotNull())
    per_artist = (counts.join(cat, "track_id", "inner")
                  .groupBy("listen_date", "artists").agg(F.sum("n").alias("plays")))
    return rank_within(per_artist, ["listen_date"], "plays", k, "rank").select(
        "listen_date", "artists", "plays", "rank")


def heavy_hitter_tracks(streams: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tracks taking at least ``min_share`` of a day's plays.

    Counts are exact: a single aggregation with map-side combining already
    reads the plays once and ships at most one partial count per (day,
    track) and task, so no sketch is needed to stay within one pass.
    """
    counts = timed_play_counts(streams, "track_id")
    totals = counts.groupBy("listen_date").agg(F.sum("n").alias("day_total"))
    # Plays without a track count in the total but have no share. Leaving them out before the
    # join would make the two sides differ, and the plays would be read twice.
    share = F.when(F.col("track_id").isNotNull(), F.col("n") / F.col("day_total"))
    shares = (counts.join(totals, "listen_date", "inner")
              .select("listen_date", "track_id", F.col("n").alias("plays"), share.alias("share")))
    return shares.where(F.col("share") >= min_share)


def genre_share_trend(genre_kpis: DataFrame) -> DataFrame:
    """Each genre's share of the day next to its share the calendar day before.

    ``genre_kpis`` are genre KPI rows (``listen_date``, ``track_genre``,
    ``popularity_index``). ``previous_index`` is null when the genre had no
    plays the day before; ``change`` is then null too.
    """
    today = genre_kpis.select("listen_date", "track_genre", "popularity_index")
    before = today.select(F.date_add("listen_date", 1).alias("listen_date"), "track_genre",
                          F.col("popularity_index").alias("previous_index"))
    joined = today.join(before, ["listen_date", "track_genre"], "left")
    return joined.select("listen_date", "track_genre", "popularity_index", "previous_index",
                         (F.col("popularity_index") - F.col("previous_index")).alias("change"))


def listener_retention(streams: DataFrame, days: int = 7) -> DataFrame:
    """Per cohort of listeners by first UTC listening day: how many came back within ``days``.

    A listener is retained when they played on any of the ``days`` days after
    their first day. Plays without a listener or a time are left out. Work is
    two aggregations (first day per listener, active days per listener) and a
    join on the listener, so a heavy account is a few rows.
    """
    active = (streams.where(F.col("user_id").isNotNull() & F.col("listen_time").isNotNull())
              .select("user_id", utc_date("listen_time").alias("day")).distinct())
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort_date"))
    back = F.datediff("day", "cohort_date")
    per_user = (active.join(first, "user_id", "inner")
                .groupBy("user_id", "cohort_date")
                .agg(F.max(((back >= 1) & (back <= days)).cast("int")).alias("retained")))
    cohorts = per_user.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("retained").cast("long").alias("retained_7d"))
    return cohorts.select("cohort_date", "listeners", "retained_7d",
                          (F.col("retained_7d") / F.col("listeners")).alias("retention_7d"))
