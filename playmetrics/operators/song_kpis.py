"""Daily song metrics and the ranked daily chart.

"Listening time" here is, as the chart has always defined it, the sum and the
mean of the plays' timestamps in whole epoch seconds; track length plays no
part. The names are kept because downstream stores use them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions import epoch_seconds, utc_date
from playmetrics.operators.ranking import rank_within
from playmetrics.operators.relational import listings

# Size of the distinct-listener sketches: 2^12 buckets, a relative standard
# error of about 1.6%. Small groups are kept as exact hash lists inside the
# sketch, so estimates of a few listeners are exact; sketches merge, so
# partial aggregation ships one compact sketch per group and task.
SKETCH_LG_K = 12


def estimated_distinct(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-null values (0 when all are null)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def song_daily_kpis(streams: DataFrame, exact: bool = False, with_timed: bool = False,
                    per: Sequence[str] = ()) -> DataFrame:
    """Plays, distinct listeners and epoch-second sum and mean per track and day.

    Plays without a track id are dropped; plays without a time form the null
    ``report_date`` group. ``unique_users`` is a HyperLogLog sketch estimate
    unless ``exact`` is set. The sum is exact in 64-bit integers and the mean divides
    it once, so the result does not depend on partitioning. ``with_timed``
    adds ``timed_plays``, the plays with a time that the mean divides by. With
    ``per`` the metrics are those of each value of these columns alone.
    """
    plays = (streams.where(F.col("track_id").isNotNull())
             .select(*per, "track_id", "user_id",
                     utc_date("listen_time").alias("report_date"),
                     epoch_seconds("listen_time").alias("epoch_s")))
    users = F.count_distinct("user_id") if exact else estimated_distinct("user_id")
    daily = plays.groupBy(*per, "track_id", "report_date").agg(
        F.count(F.lit(1)).alias("total_listens"),
        users.alias("unique_users"),
        F.sum("epoch_s").alias("total_listening_time"),
        F.count("epoch_s").alias("_timed"),
    )
    out = daily.select(
        *per, "track_id", "report_date", "total_listens", "unique_users", "total_listening_time",
        F.when(F.col("_timed") > 0, F.col("total_listening_time") / F.col("_timed"))
        .alias("avg_listening_time_per_user"),
        F.col("_timed").alias("timed_plays"),
    )
    return out if with_timed else out.drop("timed_plays")


def song_details_join(daily: DataFrame, songs: DataFrame) -> DataFrame:
    """Daily song rows joined to every listing of the track (after aggregation).

    Joining after the aggregate keeps the join at one row per track and day,
    however many plays the track has. Tracks without a listing are dropped; a
    track listed twice appears twice with equal metrics.
    """
    cat = listings(songs, "track_name", "artists", "track_genre")
    return daily.join(cat, "track_id", "inner")


def top_songs_per_genre(details: DataFrame, k: int = 3, per: Sequence[str] = ()) -> DataFrame:
    """Songs ranked ``k`` or better by plays within each day and genre, ties kept."""
    return rank_within(details, [*per, "report_date", "track_genre"], "total_listens", k, "rank")


def top_daily_entries(top_songs: DataFrame, k: int = 5, per: Sequence[str] = ()) -> DataFrame:
    """Re-rank the per-genre winners within the day and keep rank ``k`` or better.

    Rows stay songs: one genre can take several places.
    """
    return rank_within(top_songs, [*per, "report_date"], "total_listens", k, "genre_rank")


CHART_COLUMNS = ["report_date", "track_id", "track_name", "artists", "track_genre",
                 "total_listens", "unique_users", "total_listening_time",
                 "avg_listening_time_per_user"]


def song_chart(streams: DataFrame, songs: DataFrame, per_genre: int = 3, per_day: int = 5,
               exact: bool = False, with_timed: bool = False, per: Sequence[str] = ()) -> DataFrame:
    """The daily chart: top songs per genre and day, then the day's top entries.

    ``with_timed`` keeps ``timed_plays`` for loaders that store the exact mean. With
    ``per``, for instance the source file, each value of these columns gets a chart of its own.
    """
    details = song_details_join(song_daily_kpis(streams, exact, with_timed, per), songs)
    ranked = top_daily_entries(top_songs_per_genre(details, per_genre, per), per_day, per)
    return ranked.select(*per, *CHART_COLUMNS, *(["timed_plays"] if with_timed else []))
