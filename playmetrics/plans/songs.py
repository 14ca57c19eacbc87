"""Song-level jobs: daily metrics, the ranked chart and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.operators import relational, reports, song_kpis
from playmetrics.tables import read_table


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that have a track id, all columns unchanged."""
    return relational.drop_null_keys(read_table(spark, data_dir, "streams"), ["track_id"])


def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per day and track, null days and tracks kept as groups."""
    return reports.play_counts(read_table(spark, data_dir, "streams"))


def song_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, estimated listeners and epoch-second sum and mean per track and day."""
    return song_kpis.song_daily_kpis(read_table(spark, data_dir, "streams"))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per track and day (sketch, about 1.6% relative error)."""
    return song_daily_kpis(spark, data_dir).select("track_id", "report_date", "unique_users")


def total_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of whole epoch seconds of the plays per track and day."""
    daily = song_kpis.song_daily_kpis(read_table(spark, data_dir, "streams"), exact=True)
    return daily.select("track_id", "report_date", "total_listening_time")


def avg_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole epoch second of the plays per track and day, per play."""
    daily = song_kpis.song_daily_kpis(read_table(spark, data_dir, "streams"), exact=True)
    return daily.select("track_id", "report_date", "avg_listening_time_per_user")


def song_details_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily song metrics joined to every listing of the track."""
    daily = song_kpis.song_daily_kpis(read_table(spark, data_dir, "streams"), exact=True)
    details = song_kpis.song_details_join(daily, read_table(spark, data_dir, "songs"))
    return details.select("track_id", "report_date", "total_listens", "unique_users",
                          "total_listening_time", "avg_listening_time_per_user",
                          "track_name", "artists", "track_genre")


def _exact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = song_kpis.song_daily_kpis(read_table(spark, data_dir, "streams"), exact=True)
    return song_kpis.song_details_join(daily, read_table(spark, data_dir, "songs"))


def top_songs_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs ranked three or better by plays within each genre and day, ties kept."""
    top = song_kpis.top_songs_per_genre(_exact_details(spark, data_dir))
    return top.select("report_date", "track_genre", "track_id", "track_name", "artists",
                      "total_listens", "unique_users", F.col("rank").cast("int"))


def top_daily_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's five best per-genre winners by plays, ties kept."""
    top = song_kpis.top_daily_entries(song_kpis.top_songs_per_genre(_exact_details(spark, data_dir)))
    return top.select("report_date", "track_genre", "track_id", "total_listens",
                      F.col("rank").cast("int"), F.col("genre_rank").cast("int"))


def song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily chart with estimated distinct listener counts."""
    return song_kpis.song_chart(read_table(spark, data_dir, "streams"),
                                read_table(spark, data_dir, "songs"))


def song_chart_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily chart with exact distinct listener counts."""
    return song_kpis.song_chart(read_table(spark, data_dir, "streams"),
                                read_table(spark, data_dir, "songs"), exact=True)
