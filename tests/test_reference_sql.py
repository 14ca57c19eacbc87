"""Every job with reference SQL returns exactly what the SQL states.

Runs on the smallest data folder and on the odd-rows copy, which has nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from playmetrics.plans import genres, hourly, listeners, quality, reports, songs
from playmetrics.plans.sql_text import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

JOB_MODULES = [songs, genres, hourly, reports, quality, listeners]


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, test_data_dir, name, folder):
    data_dir = f"{test_data_dir}/{folder}"
    df = job(name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, f"{name}@{folder}")
