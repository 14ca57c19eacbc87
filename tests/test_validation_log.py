"""Validation entries for missing columns, unreadable files and missing uploads (made-up listings)."""

from __future__ import annotations

from playmetrics.operators.quality import validation_log, write_to_log

LISTING = "path string, header string"


def test_every_reason_is_listed_and_logged(spark, caplog):
    files = spark.createDataFrame([
        ("a.csv", "track_id,user_id,listen_time,device"), ("b.csv", "USER_ID,track_id"), ("c.csv", None),
        ("d.csv", ""), ("e.csv.tmp", "x"), ("f.txt", None)], LISTING)
    columns = {"users": ["user_id", "user_name", "User_Age", "user_country", "created_at"]}
    entries = validation_log(spark, files, columns)
    want = [("users", None, "warning", "user_age"), ("streams", "b.csv", "warning", "user_id"),
            ("streams", "b.csv", "warning", "listen_time"), ("streams", "c.csv", "error", None),
            ("streams", "d.csv", "error", None)]
    assert sorted(map(tuple, entries.collect()), key=str) == sorted(want, key=str)
    write_to_log(entries)
    assert len(caplog.records) == len(want) and "users : column user_age is missing" in caplog.messages


def test_no_play_file_is_an_error(spark):
    files = spark.createDataFrame([("f.txt", None)], LISTING)
    assert [tuple(r) for r in validation_log(spark, files, {}).collect()] == [("streams", None, "error", None)]
