"""Operational report jobs over the play log and its upload listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import reports, sessions
from playmetrics.tables import read_table


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct listeners and plays per day."""
    return reports.daily_active_listeners(read_table(spark, data_dir, "streams"))


def duplicate_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays recorded more than once, with copies and distinct files."""
    return reports.duplicate_play_report(read_table(spark, data_dir, "streams"))


def orphan_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, plays with a missing or unknown track or listener."""
    return reports.orphan_play_report(read_table(spark, data_dir, "streams"),
                                      read_table(spark, data_dir, "songs"),
                                      read_table(spark, data_dir, "users"))


def catalogue_duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids listed more than once in the catalogue."""
    return reports.catalogue_duplicate_tracks(read_table(spark, data_dir, "songs"))


def late_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file, plays of a day already past when the file arrived."""
    return reports.late_play_report(read_table(spark, data_dir, "streams"),
                                    read_table(spark, data_dir, "stream_files"))


def touched_dates_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each uploaded file's plays fall on."""
    return reports.touched_dates_per_file(read_table(spark, data_dir, "streams"),
                                          read_table(spark, data_dir, "stream_files"))


def heavy_hitter_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks taking at least one percent of a day's plays."""
    return reports.heavy_hitter_tracks(read_table(spark, data_dir, "streams"))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener sessions separated by 30 minutes of silence."""
    return sessions.listening_sessions(read_table(spark, data_dir, "streams"))


def artist_co_listen_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of artists values linked by listeners who played both on one day."""
    from playmetrics.operators.graph import artist_co_listen_components as components

    return components(read_table(spark, data_dir, "streams"), read_table(spark, data_dir, "songs"))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-listening-day cohort that listens again within 7 days."""
    return reports.listener_retention(read_table(spark, data_dir, "streams"))
