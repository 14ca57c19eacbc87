"""Input checks that gate the KPI jobs, each returning a report table.

Every check reports all failures instead of stopping at the first, and none
pulls data rows to the driver: schema checks use column names only, file
checks run over the file listing, and readiness is an aggregate.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions import is_decimal_text, is_integer_text
from playmetrics.schemas import REQUIRED_COLUMNS

LOG = logging.getLogger(__name__)
CSV_SUFFIX = ".csv"


def missing_columns(required: Sequence[str], present: Column) -> Column:
    """Sorted required names absent from the array ``present`` (case-sensitive)."""
    req = F.array(*[F.lit(c) for c in required])
    have = F.coalesce(present, F.array().cast("array<string>"))
    return F.array_sort(F.array_except(req, have))


def required_columns_check(spark: SparkSession, columns: Mapping[str, Sequence[str]],
                           required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per dataset: ``ok`` and the sorted required columns it lacks.

    ``columns`` maps a dataset name to its column names (a DataFrame's
    ``columns``); row content is never read.
    """
    rows = [(name, list(present), list(required[name])) for name, present in columns.items()]
    names = spark.createDataFrame(rows, "dataset string, columns array<string>, required array<string>")
    missing = F.array_sort(F.array_except("required", "columns"))
    return names.select("dataset", missing.alias("missing")).select(
        "dataset", (F.size("missing") == 0).alias("ok"), "missing")


def csv_files(manifest: DataFrame) -> DataFrame:
    """Listing rows whose path ends in ``.csv`` (so not ``.csv.tmp`` or ``.txt``)."""
    return manifest.where(F.col("path").endswith(CSV_SUFFIX))


def per_file_schema_check(manifest: DataFrame,
                          required: Sequence[str] = REQUIRED_COLUMNS["streams"]) -> DataFrame:
    """Each CSV file's header checked separately for the required play columns.

    ``manifest`` has ``path`` and ``header`` (the file's first line, null for
    an empty file). Header names are split on commas and compared exactly.
    """
    names = F.split(F.col("header"), ",")
    return (csv_files(manifest)
            .select("path", missing_columns(required, names).alias("missing"))
            .select("path", (F.size("missing") == 0).alias("ok"), "missing"))


def validation_log(spark: SparkSession, manifest: DataFrame, columns: Mapping[str, Sequence[str]],
                   required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One entry for every reason why validation fails; none if it passes.

    ``manifest`` has ``path`` and ``header`` of the play files, ``columns`` the column names of
    the other datasets. Entries have ``dataset``, ``path`` (null for whole datasets), ``level``
    and ``missing_column``: a 'warning' for each required column that is missing, and an
    'error' without a column for a file whose header can't be read or if there is no file.
    """
    names = required_columns_check(spark, columns, required)
    datasets = names.select("dataset", F.lit(None).cast("string").alias("path"), F.lit("warning").alias("level"),
                            F.explode("missing").alias("missing_column"))
    files = csv_files(manifest)
    unreadable = F.coalesce(F.col("header"), F.lit("")) == ""
    missing = missing_columns(required["streams"], F.split("header", ","))
    no_name = F.array(F.lit(None).cast("string"))
    plays = files.select(F.lit("streams").alias("dataset"), "path",
                         F.when(unreadable, "error").otherwise("warning").alias("level"),
                         F.explode(F.when(unreadable, no_name).otherwise(missing)).alias("missing_column"))
    no_files = files.agg(F.count(F.lit(1)).alias("n")).where("n = 0").select(
        F.lit("streams").alias("dataset"), F.lit(None).cast("string").alias("path"), F.lit("error").alias("level"),
        F.lit(None).cast("string").alias("missing_column"))
    return datasets.unionByName(plays).unionByName(no_files)


def write_to_log(entries: DataFrame) -> None:
    """Write validation entries to the run's log, one line each; only some are in memory at a time."""
    for e in entries.toLocalIterator():
        what = f"column {e.missing_column} is missing" if e.missing_column else "no readable play file"
        LOG.log(logging.ERROR if e.level == "error" else logging.WARNING, "%s %s: %s", e.dataset, e.path or "", what)


def input_readiness(manifest: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Whether a run may start: songs, users and plays each need a non-empty object.

    Plays are ready when any listed object has more than zero bytes (a
    header-only file counts); songs and users when their table has a row.
    """
    streams = manifest.agg(
        F.lit("streams").alias("dataset"),
        F.coalesce(F.bool_or(F.col("size_bytes") > 0), F.lit(False)).alias("ready"),
        F.count(F.lit(1)).alias("objects"))

    def has_rows(df: DataFrame, name: str) -> DataFrame:
        return df.limit(1).agg(F.lit(name).alias("dataset"),
                               (F.count(F.lit(1)) > 0).alias("ready"),
                               F.lit(1).cast("long").alias("objects"))

    parts = has_rows(songs, "songs").unionByName(has_rows(users, "users")).unionByName(streams)
    total = parts.agg(F.lit("all").alias("dataset"), F.bool_and("ready").alias("ready"),
                      F.sum("objects").alias("objects"))
    return parts.unionByName(total)


def validation_gate(dataset_checks: DataFrame, file_checks: DataFrame) -> DataFrame:
    """One row: the sorted failing datasets and whether the KPI jobs may run.

    ``dataset_checks`` is a required-columns report for songs and users;
    ``file_checks`` the per-file report for the play files. Plays fail when
    there is no CSV file or any file fails.
    """
    failed_sets = dataset_checks.where(~F.col("ok")).select("dataset")
    files = file_checks.agg(F.count(F.lit(1)).alias("files"),
                            F.coalesce(F.bool_and("ok"), F.lit(True)).alias("all_ok"))
    streams_failed = files.where((F.col("files") == 0) | ~F.col("all_ok")).select(
        F.lit("streams").alias("dataset"))
    failed = failed_sets.unionByName(streams_failed).agg(
        F.array_sort(F.collect_list("dataset")).alias("failed"))
    return failed.select((F.size("failed") == 0).alias("passed"), "failed")


# Export columns whose text must parse before a chart row may load, in check order.
CHART_METRICS = ["total_listens", "unique_users", "total_listening_time",
                 "avg_listening_time_per_user"]


def is_whole_text(text: Column) -> Column:
    """Whether a decimal number's text stands for a whole number, told from its digits and exponent."""
    part = lambda k: F.regexp_extract(text, r"^[+-]?(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$", k)
    digits = F.concat(part(1), part(2))
    significant = F.regexp_replace(digits, "0+$", "")
    places = F.length(part(2)) - F.coalesce(part(3).try_cast("int"), F.lit(0))
    return (significant == "") | (places <= F.length(digits) - F.length(significant))


def parse_chart_metrics(exports: DataFrame) -> DataFrame:
    """Typed metrics, the first failing column (``reason``) and ``accepted``.

    Counts must be an optional sign and digits; the epoch-second sum a finite
    decimal number that is whole; the mean a finite decimal number. Text is
    trimmed of spaces first. Values that parse are typed even on rejected rows.
    """
    t = {c: F.trim(F.col(c)) for c in CHART_METRICS}
    listens = F.when(is_integer_text(t["total_listens"]), t["total_listens"].try_cast("bigint"))
    users = F.when(is_integer_text(t["unique_users"]), t["unique_users"].try_cast("bigint"))
    total = F.when(is_decimal_text(t["total_listening_time"]) & is_whole_text(t["total_listening_time"]),
                   t["total_listening_time"].try_cast("decimal(38,0)"))
    mean = F.when(is_decimal_text(t["avg_listening_time_per_user"]),
                  t["avg_listening_time_per_user"].try_cast("decimal(38,8)"))
    typed = exports.withColumns({
        "_total_listens": listens, "_unique_users": users,
        "_total_listening_time": total, "_avg_listening_time_per_user": mean})
    reason = (F.when(F.col("report_date").isNull(), F.lit("report_date"))
              .when(F.col("_total_listens").isNull(), F.lit("total_listens"))
              .when(F.col("_unique_users").isNull(), F.lit("unique_users"))
              .when(F.col("_total_listening_time").isNull(), F.lit("total_listening_time"))
              .when(F.col("_avg_listening_time_per_user").isNull(),
                    F.lit("avg_listening_time_per_user")))
    return typed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def row_quarantine(exports: DataFrame) -> DataFrame:
    """Every export row with ``accepted``, ``reason`` and the parsed metrics."""
    parsed = parse_chart_metrics(exports)
    return parsed.select("source_file", "line_no", "accepted", "reason",
                         *[F.col(f"_{c}").alias(c) for c in CHART_METRICS])


def accepted_chart_rows(exports: DataFrame) -> DataFrame:
    """Export rows that may load, typed as the song KPI store, with their provenance."""
    parsed = parse_chart_metrics(exports).where(F.col("accepted"))
    keep = [c for c in ("file_modified", "source_file", "line_no") if c in exports.columns]
    return parsed.select("track_id", "report_date",
                         *[F.col(f"_{c}").alias(c) for c in CHART_METRICS], *keep)


def rejected_chart_rows(exports: DataFrame) -> DataFrame:
    """Export rows that may not load, with the reason, kept apart for inspection."""
    return parse_chart_metrics(exports).where(~F.col("accepted")).drop(
        *[f"_{c}" for c in CHART_METRICS])
