"""Shuffle files of the search for repeated passages."""

from __future__ import annotations

import time

from playmetrics.llm.repeated_bytes import remove_repeated_bytes


def shuffle_files(spark) -> int:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return files.mkString("\n").count("/shuffle_")


def test_compared_anchors_leave_no_shuffle_files(spark):
    text = "A sentence made up for this test, long enough to be found in both of the documents."
    docs = spark.createDataFrame([(1, text), (2, f"{text} More.")], "doc_id long, text string")
    before = shuffle_files(spark)
    cut = remove_repeated_bytes(docs)
    until = time.monotonic() + 20  # Spark deletes the files in the background
    while shuffle_files(spark) > before and time.monotonic() < until:
        time.sleep(0.2)
    assert shuffle_files(spark) <= before
    assert {row.doc_id: bytes(row.kept).decode() for row in cut.collect()} == {1: text, 2: " More."}
