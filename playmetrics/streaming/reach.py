"""Plays and listeners of each song per day and week, kept up to date as plays arrive.

Distinct listeners can't be added up, but sketches of them can be merged. The store keeps a
HyperLogLog sketch beside each count; a batch's own counts and sketches are merged into those
of the dates it touches, so earlier plays are never read again. Adding a batch twice would
count it twice: each batch is stored as a numbered run, which happens once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.functions import utc_date
from playmetrics.operators.song_kpis import SKETCH_LG_K
from playmetrics.sinks import stores
from playmetrics.streaming.runs import run_of_batch, run_play_batches

SONG_REACH = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("total_listens", T.LongType()),
    T.StructField("listeners", T.BinaryType()),
    T.StructField("period_start", T.DateType()),
])
KEY = ["track_id", "period", "period_start"]


def merge_reach(*parts: DataFrame) -> DataFrame:
    """Add up the counts and merge the sketches of equal keys."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*KEY).agg(F.sum("total_listens").alias("total_listens"),
                                  F.hll_union_agg("listeners").alias("listeners"))


def song_reach(plays: DataFrame) -> DataFrame:
    """Plays and listener sketch of every track per UTC day and per week from Monday.

    Plays without a track or a time are left out; those without a listener count as plays only.
    """
    timed = plays.where("track_id is not null and listen_time is not null").select(
        "track_id", "user_id", utc_date("listen_time").alias("period_start"))
    days = (timed.groupBy("track_id", "period_start")
            .agg(F.count(F.lit(1)).alias("total_listens"),
                 F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("listeners"))
            .withColumn("period", F.lit("day")))
    monday = F.date_sub("period_start", F.weekday("period_start"))
    weeks = merge_reach(days.withColumns({"period": F.lit("week"), "period_start": monday}))
    return days.unionByName(weeks)


def run_song_reach(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> dict | None:
    """Merge every new Parquet play file under ``source`` into the stored counts and sketches."""

    def add(plays: DataFrame, batch_id: int) -> None:
        stores.upsert(spark, song_reach(plays), store_path, "period_start", SONG_REACH, merge_reach,
                      run_of_batch(spark, checkpoint, batch_id))

    return run_play_batches(spark, source, checkpoint, add, max_files_per_trigger)


def read_song_reach(spark: SparkSession, store_path: str) -> DataFrame:
    """Plays and estimated distinct listeners per track, period and its first date."""
    return stores.read_store(spark, store_path, SONG_REACH).select(
        *KEY, "total_listens", F.hll_sketch_estimate("listeners").alias("unique_users"))
