"""Input-check jobs: readiness, required columns, per-file headers and the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import quality
from playmetrics.tables import read_table


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV objects of the play upload listing with size and modification time."""
    files = quality.csv_files(read_table(spark, data_dir, "stream_files"))
    return files.select("path", "size_bytes", "modification_time")


def input_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether songs, users and plays each have a non-empty object."""
    return quality.input_readiness(read_table(spark, data_dir, "stream_files"),
                                   read_table(spark, data_dir, "songs"),
                                   read_table(spark, data_dir, "users"))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns missing from the songs and users datasets."""
    columns = {name: read_table(spark, data_dir, name).columns for name in ("songs", "users")}
    return quality.required_columns_check(spark, columns)


def per_file_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CSV play file's header checked for the required play columns."""
    return quality.per_file_schema_check(read_table(spark, data_dir, "stream_files"))


def validation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing column and unreadable play file, also written to the run's log."""
    columns = {name: read_table(spark, data_dir, name).columns for name in ("songs", "users")}
    entries = quality.validation_log(spark, read_table(spark, data_dir, "stream_files"), columns)
    quality.write_to_log(entries)
    return entries


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: whether every dataset check passed, and which failed."""
    return quality.validation_gate(required_columns_check(spark, data_dir),
                                   per_file_schema_check(spark, data_dir))


def row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported chart rows split into loadable and rejected, with the reason."""
    return quality.row_quarantine(read_table(spark, data_dir, "chart_exports"))
