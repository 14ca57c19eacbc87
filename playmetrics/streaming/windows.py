"""Running play counts per event-time hour, fed by a play stream.

No watermark is set: a late play still updates its hour, as the daily and
hourly KPIs also never drop late plays. State holds one row per hour seen,
which grows with the covered time span, not with the number of plays. The
aggregate runs in update mode, and each batch's changed hours replace their
rows in a keyed table, so the table always holds the running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.functions import utc_date
from playmetrics.schemas import PLAYS
from playmetrics.sinks import stores

HOURLY_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("plays", T.LongType()),
    T.StructField("known_track_plays", T.LongType()),
    T.StructField("window_date", T.DateType()),
])


def hourly_play_counts(plays: DataFrame) -> DataFrame:
    """Plays and plays with a known track per one-hour tumbling window (UTC hours)."""
    windows = (plays.where(F.col("listen_time").isNotNull())
               .groupBy(F.window("listen_time", "1 hour"))
               .agg(F.count(F.lit(1)).alias("plays"), F.count("track_id").alias("known_track_plays")))
    return windows.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "plays", "known_track_plays")


def run_hourly_play_counts(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> dict | None:
    """Fold every new Parquet play file under ``source`` into the hourly counts table."""
    reader = spark.readStream.schema(PLAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = hourly_play_counts(reader.parquet(source))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn("window_date", utc_date("window_start"))
        stores.upsert_replace(spark, rows, store_path, ["window_start"], "window_date", HOURLY_COUNTS)

    query = (counts.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query.lastProgress


def read_hourly_play_counts(spark: SparkSession, store_path: str) -> DataFrame:
    return stores.read_store(spark, store_path, HOURLY_COUNTS).drop("window_date")
