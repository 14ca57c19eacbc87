"""Jobs on how listeners listen: what they play next, and which tastes they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import autoplay, segments
from playmetrics.session import checkpoint_dir
from playmetrics.tables import read_table


def next_track_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each track the ten tracks most often played right after it."""
    return autoplay.next_track_suggestions(read_table(spark, data_dir, "streams"))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's segment of eight by musical taste."""
    checkpoint_dir(spark)
    return segments.listener_segments(read_table(spark, data_dir, "streams"), read_table(spark, data_dir, "songs"))
