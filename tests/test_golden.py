"""A hand-built play log with known KPI values, odd rows included.

The rows are made up for the test: a track listed twice under two genres, a
track without genre, a listing without artists or duration, plays of an
unknown track and with no track, a listener under 18 and one over 100.
"""

from __future__ import annotations

import datetime as dt

import pytest

from playmetrics.functions import age_band
from playmetrics.operators.ranking import rank_within
from playmetrics.operators.song_kpis import song_chart, song_daily_kpis

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def golden(spark):
    songs = spark.createDataFrame([
        ("t1", "One", "Ann", 200000, "pop"),
        ("t2", "Two", "Bob", 100000, "pop"),
        ("t3", "Three", "Ann;Cy", 300000, "rock"),
        ("t3", "Three", "Ann;Cy", 300000, "metal"),
        ("t4", "Four", None, None, "jazz"),
        ("t5", "Five", "Dee", 120000, None),
    ], "track_id string, track_name string, artists string, duration_ms long, track_genre string")
    users = spark.createDataFrame([(1, 25), (2, 26), (3, 17), (4, 101)], "user_id long, user_age int")
    streams = spark.createDataFrame([
        (1, "t1", ts("2024-06-25 10:00:00")),
        (1, "t1", ts("2024-06-25 10:00:00")),
        (2, "t2", ts("2024-06-25 10:15:00")),
        (2, "t2", ts("2024-06-25 10:59:59")),
        (2, "t3", ts("2024-06-25 11:00:00")),
        (2, "t5", ts("2024-06-25 11:10:00")),
        (3, "t3", ts("2024-06-25 11:30:00")),
        (9, "t4", ts("2024-06-25 11:45:00")),
        (1, "t9", ts("2024-06-25 11:50:00")),
        (1, None, ts("2024-06-25 11:55:00")),
        (3, "t4", ts("2024-06-25 12:00:00")),
        (4, "t5", ts("2024-06-26 00:00:00")),
    ], "user_id long, track_id string, listen_time timestamp")
    return streams, songs, users


def test_song_daily_kpis(golden):
    streams, _, _ = golden
    rows = {(r.track_id, str(r.report_date)): tuple(r)[2:] for r in song_daily_kpis(streams, exact=True).collect()}
    assert rows == {
        ("t1", "2024-06-25"): (2, 1, 3438619200, 1719309600.0),
        ("t2", "2024-06-25"): (2, 1, 3438623699, 1719311849.5),
        ("t3", "2024-06-25"): (2, 2, 3438628200, 1719314100.0),
        ("t4", "2024-06-25"): (2, 2, 3438632700, 1719316350.0),
        ("t5", "2024-06-25"): (1, 1, 1719313800, 1719313800.0),
        ("t9", "2024-06-25"): (1, 1, 1719316200, 1719316200.0),
        ("t5", "2024-06-26"): (1, 1, 1719360000, 1719360000.0),
    }


def test_song_chart_keeps_ties_and_double_listings(golden):
    streams, songs, _ = golden
    chart = song_chart(streams, songs, exact=True).collect()
    got = sorted((str(r.report_date), r.track_id, r.track_genre) for r in chart)
    assert got == [
        ("2024-06-25", "t1", "pop"), ("2024-06-25", "t2", "pop"),
        ("2024-06-25", "t3", "metal"), ("2024-06-25", "t3", "rock"),
        ("2024-06-25", "t4", "jazz"), ("2024-06-26", "t5", None),
    ]


def test_age_band_edges(spark):
    ages = [0, 1, 25, 26, 65, 66, 100, 101, None, -1]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r.band for r in df.select(age_band("age").alias("band")).collect()]
    assert got == [None, "18-25", "18-25", "26-35", "56-65", "66+", "66+", None, None, None]


def test_rank_keeps_all_ties(spark):
    df = spark.createDataFrame([("g", c) for c in (5, 4, 3, 3, 2)], "g string, c long")
    kept = sorted(r.c for r in rank_within(df, ["g"], "c", 3).collect())
    assert kept == [3, 3, 4, 5]


def test_first_per_group_and_sort(spark):
    from playmetrics.operators.ranking import first_per_group, sort_rows

    df = spark.createDataFrame([("d", "g", "t2", 3), ("d", "g", "t1", 3), ("d", "g", "t3", 5),
                                ("d", None, "t4", 1)], "day string, genre string, track string, n long")
    top = first_per_group(df, ["day", "genre"], ["n", "track"], [False, True]).collect()
    assert sorted((r.genre or "", r.track) for r in top) == [("", "t4"), ("g", "t3")]
    ordered = [r.track for r in sort_rows(df, ["genre", "n", "track"], [True, False, True]).collect()]
    assert ordered == ["t3", "t1", "t2", "t4"]


def test_parse_listen_time(spark):
    from pyspark.errors import PySparkException

    from playmetrics.functions import parse_listen_time

    df = spark.createDataFrame([("2024-06-25 10:00:00",), ("2024-06-25 10:00:00.5",), (None,), ("bad",)],
                               "t string")
    got = [r.ts for r in df.select(parse_listen_time("t").alias("ts")).collect()]
    assert got[0] == dt.datetime(2024, 6, 25, 10, 0) and got[2] is None and got[3] is None
    assert got[1] == dt.datetime(2024, 6, 25, 10, 0, 0, 500000)
    with pytest.raises(PySparkException):
        df.select(parse_listen_time("t", on_error="raise")).collect()
