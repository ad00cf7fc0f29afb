"""Writers of a processed run folder: valid tables, quarantine, side outputs and the report.

Layout of a run folder:

    <run>/<dataset>.parquet              valid rows, also when there are none
    <run>/quarantine/<dataset>.parquet   rejected rows with failed_rules, only when some exist
    <run>/side/dropped_points.parquet    geolocation points set aside before curation
    <run>/quality_counts.parquet         per-dataset counts of every rule
    <run>/data_quality_report.json       the quality report document
    <run>/_RUN_COMPLETE                  written last; readers ignore runs without it

Every run writes its own folder, so a clean run never shows an earlier
run's quarantine, and a rerun on the same input writes the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sinks.fs import exists, write_text
from ordermart.sinks.working import COMPRESSION

RUN_MARKER = "_RUN_COMPLETE"
REPORT_FILE = "data_quality_report.json"


def table_path(run: str, dataset: str) -> str:
    return f"{run.rstrip('/')}/{dataset}.parquet"


def quarantine_path(run: str, dataset: str) -> str:
    return f"{run.rstrip('/')}/quarantine/{dataset}.parquet"


def parquet_sink(df: DataFrame, run: str, dataset: str) -> str:
    """Write a dataset's valid rows to the run folder, replacing that run's earlier table.

    An empty result is still written and keeps its schema.
    """
    path = table_path(run, dataset)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return path


def quarantine_sink(df: DataFrame, run: str, dataset: str, invalid_rows: int) -> str | None:
    """Write a dataset's rejected rows with their failed rules, only when there are some."""
    if invalid_rows <= 0:
        return None
    path = quarantine_path(run, dataset)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return path


def report_json_sink(spark: SparkSession, report: DataFrame, run: str) -> str:
    """Store the one-row report document as data_quality_report.json in the run folder."""
    path = f"{run.rstrip('/')}/{REPORT_FILE}"
    write_text(spark, path, report.first()["report"])
    return path


def mark_complete(spark: SparkSession, run: str) -> None:
    write_text(spark, f"{run.rstrip('/')}/{RUN_MARKER}", "")


def is_complete(spark: SparkSession, run: str) -> bool:
    return exists(spark, f"{run.rstrip('/')}/{RUN_MARKER}")
