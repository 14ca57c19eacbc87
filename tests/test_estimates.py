"""Estimated distinct counts stay within the promised error of exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmetrics.plans import hourly, songs

TOLERANCE = 0.15


def _within(df, approx_col, exact_col):
    bad = df.where(F.abs(F.col(approx_col) - F.col(exact_col)) > F.col(exact_col) * TOLERANCE)
    return bad.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_song_daily_estimates(spark, test_data_dir, folder):
    d = f"{test_data_dir}/{folder}"
    approx = songs.song_daily_kpis(spark, d)
    exact = songs.song_details_join(spark, d).select(
        "track_id", "report_date", F.col("unique_users").alias("exact"), "total_listens").distinct()
    joined = approx.join(exact.drop("total_listens"), ["track_id", "report_date"], "inner")
    assert _within(joined, "unique_users", "exact") == 0
    # Every group exists in both, with identical exact metrics.
    full = songs.total_listening_time(spark, d)
    assert approx.count() == full.count()


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_chart_matches_exact_chart_but_for_estimates(spark, test_data_dir, folder):
    d = f"{test_data_dir}/{folder}"
    keys = ["report_date", "track_id", "track_genre", "total_listens", "total_listening_time",
            "avg_listening_time_per_user"]
    approx = songs.song_chart(spark, d)
    exact = songs.song_chart_exact(spark, d)
    assert approx.select(*keys).exceptAll(exact.select(*keys)).count() == 0
    assert exact.select(*keys).exceptAll(approx.select(*keys)).count() == 0


def test_hourly_listener_estimates(spark, test_data_dir):
    d = f"{test_data_dir}/sf0.01"
    approx = hourly.approx_hourly_unique_listeners(spark, d)
    from playmetrics.plans import reports
    exact = (reports.read_table(spark, d, "streams").where(F.col("listen_time").isNotNull())
             .selectExpr("user_id", "listen_time"))
    from playmetrics.functions import utc_date, utc_hour
    exact = (exact.groupBy(utc_date("listen_time").alias("listen_date"), utc_hour("listen_time").alias("listen_hour"))
             .agg(F.count_distinct("user_id").alias("exact")))
    joined = approx.join(exact, ["listen_date", "listen_hour"], "inner")
    assert joined.count() == approx.count() == exact.count()
    assert _within(joined, "listeners", "exact") == 0
