"""Hourly audience jobs and the listener lookups they rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import hourly_kpis as hk
from playmetrics.operators import relational, reports
from playmetrics.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "streams"), read_table(spark, data_dir, "songs"),
            read_table(spark, data_dir, "users"))


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners, top artist, plays per listener, diversity and top age band per hour."""
    return hk.hourly_kpis(*_inputs(spark, data_dir))


def hourly_unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct listeners per hour among matched plays."""
    return hk.hourly_unique_listeners(*_inputs(spark, data_dir))


def hourly_top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-played artists value per hour with its row count."""
    return hk.hourly_top_artist(*_inputs(spark, data_dir))


def avg_sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows per distinct listener per hour."""
    return hk.avg_sessions_per_user(*_inputs(spark, data_dir))


def track_diversity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks divided by joined rows per hour."""
    return hk.track_diversity_index(*_inputs(spark, data_dir))


def most_engaged_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band with the most joined rows per hour."""
    return hk.most_engaged_age_group(*_inputs(spark, data_dir))


def age_band_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows per age band and hour."""
    return hk.age_band_hourly_plays(*_inputs(spark, data_dir))


def plays_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with every matching listing and listener row."""
    return relational.plays_star_join(*_inputs(spark, data_dir))


def listener_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener row with its age band."""
    return relational.listener_age_bands(read_table(spark, data_dir, "users"))


def age_group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with the age band of each matching listener row."""
    return relational.age_group_lookup(read_table(spark, data_dir, "streams"),
                                       read_table(spark, data_dir, "users"))


def approx_hourly_unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact plays and estimated distinct listeners per hour."""
    return reports.approx_hourly_unique_listeners(read_table(spark, data_dir, "streams"))
