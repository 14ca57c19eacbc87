"""Genre-level jobs: shares of the day, mean track length and top tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import genre_kpis, relational, reports
from playmetrics.schemas import GENRE_KPI_KEY
from playmetrics.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "streams"), read_table(spark, data_dir, "songs")


def genre_level_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share of day, mean duration and top track per genre and day."""
    return genre_kpis.genre_level_kpis(*_inputs(spark, data_dir))


def genre_popularity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of the day's joined play rows."""
    return genre_kpis.genre_popularity_index(*_inputs(spark, data_dir))


def genre_average_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-weighted mean track length in seconds per genre and day."""
    return genre_kpis.genre_average_duration(*_inputs(spark, data_dir))


def most_popular_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-played track per genre and day."""
    return genre_kpis.most_popular_track(*_inputs(spark, data_dir))


def daily_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined play rows, plays and matched plays per day."""
    return genre_kpis.daily_play_totals(*_inputs(spark, data_dir))


def plays_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with each of its listings; unknown tracks kept once."""
    return relational.plays_left_join(*_inputs(spark, data_dir))


def genre_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per genre and hour of day across the whole period."""
    return reports.genre_hour_heatmap(*_inputs(spark, data_dir))


def artist_daily_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most-played artists values per day, ties kept."""
    return reports.artist_daily_top(*_inputs(spark, data_dir))


def key_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored genre KPI rows that a fresh batch over all plays does not replace."""
    batch = genre_level_kpis(spark, data_dir)
    return relational.key_anti_join(read_table(spark, data_dir, "genre_kpi_store"), batch,
                                    GENRE_KPI_KEY)


def genre_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each genre's share of plays."""
    return reports.genre_share_trend(genre_level_kpis(spark, data_dir))
