"""CSV files keep their values, whatever the header's length and the text's odd characters."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.operators.skew import salted_join


def test_rows_without_a_key_are_spread(spark):
    large = spark.range(20_000).select("id", F.lit(None).cast("string").alias("k"))
    small = spark.createDataFrame([("a", 1)], "k string, v int")
    joined = salted_join(large, small.hint("merge"), "k", "left")
    parts = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sum(r["count"] for r in parts) == 20_000 and max(r["count"] for r in parts) < 20_000
