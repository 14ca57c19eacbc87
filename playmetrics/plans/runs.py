"""End-to-end scheduled runs over an upload folder.

* ``song_chart_run``: check the inputs are present, read catalogue and play
  files, compute the chart, write it as headered CSV, load its metrics into
  the song store (bad rows quarantined) and archive the consumed play files.
* ``validated_kpi_run``: check every dataset and every play file for required
  columns; only if all pass, upsert genre and hourly KPIs and archive. A
  malformed play time fails this run (the chart run reads it as null).

Only verdicts (one boolean per run) and file paths reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.operators.quality import (CHART_METRICS, input_readiness, missing_columns,
                                           per_file_schema_check, parse_chart_metrics,
                                           validation_log, write_to_log)
from playmetrics.operators.song_kpis import song_chart
from playmetrics.plans import kpi_jobs
from playmetrics.schemas import (REQUIRED_COLUMNS, SONG_CHART, SONG_KPI_KEY, SONG_KPI_STORE,
                                 SONGS, USERS)
from playmetrics.sinks import stores
from playmetrics.sinks.archive import archive_files
from playmetrics.sinks.csv_sink import write_csv_overwrite
from playmetrics.session import checkpoint_dir
from playmetrics.sinks.merge import latest_per_key
from playmetrics.sources.csv_files import list_files, read_csv, read_headers, union_files_by_name

LOG = logging.getLogger(__name__)
TEXT_CHART = T.StructType([T.StructField(f.name, T.StringType()) for f in SONG_CHART.fields])


def _play_files(spark: SparkSession, root: str, landing: str) -> DataFrame:
    return list_files(spark, f"{root}/{landing}").where(F.col("path").endswith(".csv"))


def _plays(spark: SparkSession, root: str, files: DataFrame, time_errors: str = "null") -> DataFrame:
    return union_files_by_name(spark, read_headers(files), strip_prefix=root, time_errors=time_errors)


def song_chart_run(spark: SparkSession, upload_root: str, songs_dir: str, users_dir: str,
                   chart_dir: str, store_path: str, rejected_path: str,
                   landing: str = "landing/streams", archive: str = "archive/streams") -> DataFrame | None:
    """Run the daily chart job; returns the chart as written, or None when not ready."""
    root = upload_root.rstrip("/")
    # The listing is fixed here: files uploaded during the run are neither read nor archived.
    checkpoint_dir(spark)
    listed = list_files(spark, f"{root}/{landing}").checkpoint(eager=True)
    files = listed.where(F.col("path").endswith(".csv"))
    songs = read_csv(spark, songs_dir, SONGS, multiLine="true")
    users = read_csv(spark, users_dir, USERS, multiLine="true")
    verdict = input_readiness(listed, songs, users).where(F.col("dataset") == "all").first()
    if not verdict["ready"]:
        return None

    write_csv_overwrite(song_chart(_plays(spark, root, files), songs), chart_dir)

    # Load what was exported: text metrics that fail to convert are skipped.
    exported = read_csv(spark, chart_dir, TEXT_CHART, multiLine="true")
    parsed = parse_chart_metrics(exported)
    rejected = parsed.where(~F.col("accepted")).drop(*[f"_{c}" for c in CHART_METRICS])
    rejected.withColumn("run_chart_dir", F.lit(chart_dir)).write.mode("append").parquet(rejected_path)
    skipped = rejected.count()
    if skipped:
        LOG.warning("skipped %d chart rows with unconvertible metrics; kept in %s", skipped, rejected_path)
    updates = latest_per_key(
        parsed.where(F.col("accepted")).select(
            "track_id", "report_date", *[F.col(f"_{c}").alias(c) for c in CHART_METRICS]),
        SONG_KPI_KEY, CHART_METRICS, CHART_METRICS)
    stores.upsert_attributes(spark, updates, store_path, SONG_KPI_KEY, CHART_METRICS,
                             "report_date", SONG_KPI_STORE)

    archive_files(files, f"{root}/{landing}", f"{root}/{archive}").agg(F.count(F.lit(1))).collect()
    return read_csv(spark, chart_dir, SONG_CHART, multiLine="true")


def dataset_columns_report(spark: SparkSession, songs_dir: str, users_dir: str,
                           play_files: DataFrame) -> DataFrame:
    """Validation report: one row per dataset with ``ok`` and sorted ``missing`` names.

    Catalogue and listener files are checked by their header lines, so a file
    lacking a column fails even though a declared schema would hide it. Plays
    pass when there is at least one play file and every file has the required
    columns; ``missing`` is the union over files.
    """
    def headers(folder: str, name: str) -> DataFrame:
        files = list_files(spark, folder).where(F.col("path").endswith(".csv"))
        return read_headers(files).select(F.lit(name).alias("dataset"), "path", "header")

    heads = headers(songs_dir, "songs").unionByName(headers(users_dir, "users"))
    per_file = heads.select("dataset", F.when(
        F.col("dataset") == "songs",
        missing_columns(REQUIRED_COLUMNS["songs"], F.split("header", ",")))
        .otherwise(missing_columns(REQUIRED_COLUMNS["users"], F.split("header", ",")))
        .alias("missing"))
    plays = per_file_schema_check(read_headers(play_files)).select(
        F.lit("streams").alias("dataset"), "missing")
    datasets = spark.createDataFrame([("songs",), ("users",), ("streams",)], "dataset string")
    merged = per_file.unionByName(plays).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("missing")))).alias("missing"))
    report = datasets.join(merged, "dataset", "left")
    return report.select(
        "dataset",
        (F.coalesce(F.col("files"), F.lit(0)) > 0) & (F.coalesce(F.size("missing"), F.lit(0)) == 0),
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"),
    ).toDF("dataset", "ok", "missing")


def validated_kpi_run(spark: SparkSession, upload_root: str, songs_dir: str, users_dir: str,
                      genre_store: str, hourly_store: str, landing: str = "landing/streams",
                      archive: str = "archive/streams") -> DataFrame:
    """Validate, then upsert genre and hourly KPIs and archive; returns the report.

    When any dataset fails nothing is written and nothing is archived. Play
    files are archived only after both upserts have been published.
    """
    root = upload_root.rstrip("/")
    checkpoint_dir(spark)
    files = _play_files(spark, root, landing).checkpoint(eager=True)
    report = dataset_columns_report(spark, songs_dir, users_dir, files).checkpoint(eager=True)
    passed = report.agg(F.bool_and("ok").alias("passed")).first()["passed"]
    if passed:
        # A malformed play time fails the run rather than vanish from the KPIs.
        plays = _plays(spark, root, files, time_errors="raise")
        songs = read_csv(spark, songs_dir, SONGS, multiLine="true")
        users = read_csv(spark, users_dir, USERS, multiLine="true")
        kpi_jobs.upsert_genre_kpis(spark, plays, songs, genre_store)
        kpi_jobs.upsert_hourly_kpis(spark, plays, songs, users, hourly_store)
        archive_files(files, f"{root}/{landing}", f"{root}/{archive}").agg(F.count(F.lit(1))).collect()
    else:
        LOG.error("Nothing is computed, as validation failed for: %s",
                  ", ".join(f"{r.dataset} {r.missing}" for r in report.where("not ok").collect()))
        write_to_log(validation_log(spark, read_headers(files), {}))
    return report
