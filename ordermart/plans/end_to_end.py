"""One application: raw to processed, then optionally load and refresh, then optionally publish."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.journal import StageJournal, fingerprint
from ordermart.plans.processing import raw_to_processed, written_report
from ordermart.plans.warehouse import load_operational, refresh_star_schema
from ordermart.sinks.archive import archive_files
from ordermart.sinks.processed import mark_complete
from ordermart.sources.landing import bundle_row_counts, read_landing
from ordermart.sources.processed import read_processed
from ordermart.specs import DATASETS

log = logging.getLogger(__name__)


def publish_run(spark: SparkSession, run_folder: str, target: str) -> DataFrame:
    """Copy a processed run to target, its completion marker last; the manifest of the copied files."""
    manifest = archive_files(spark, run_folder, target, "*", prefix="processed")
    mark_complete(spark, target)
    return manifest


def run_end_to_end(
    spark: SparkSession,
    landing_root: str,
    run_folder: str,
    warehouse_root: str | None = None,
    publish_root: str | None = None,
    load: bool = False,
    publish: bool = False,
) -> DataFrame:
    """Run the whole chain once.

    Writes the processed run folder; with load, merges it into the
    operational tables under warehouse_root and refreshes the star; with
    publish, then archives the landing files and publishes the run folder
    under publish_root (raw/ and processed/).  Quality status never stops
    the run; a refused load raises after the processed files are written and
    leaves the warehouse as it was.  Returns overall_status and the number
    of datasets per report status.

    A run that was stopped continues when it is called again with the same
    folders and unchanged landing files: finished stages are not repeated.
    """
    if load and warehouse_root is None:
        raise ValueError("load needs a warehouse_root")
    if publish and publish_root is None:
        raise ValueError("publish needs a publish_root")
    bundle = read_landing(spark, landing_root)
    for row in bundle_row_counts(bundle).collect():
        log.info("dataset %s: %d rows received", row["dataset"], row["rows"])
    tables = [f"{DATASETS[dataset].landing_table}.parquet" for dataset in bundle]
    inputs = fingerprint(spark, [f"{landing_root.rstrip('/')}/{table}" for table in tables])
    journal = StageJournal(spark, f"{run_folder.rstrip('/')}/_STAGES.json", inputs)
    journal.run("process", lambda: raw_to_processed(spark, bundle, run_folder))
    if load:
        operational, star = f"{warehouse_root}/operational", f"{warehouse_root}/star"
        journal.run(f"load {operational}", lambda: load_operational(spark, read_processed(spark, run_folder), operational))
        journal.run(f"refresh {star}", lambda: refresh_star_schema(spark, operational, star))
    if publish:
        name = landing_root.rstrip("/").rsplit("/", 1)[-1]
        # Copying leaves out what the target holds already, so these two need no entry in the journal.
        archive_files(spark, landing_root, f"{publish_root}/raw/{name}", prefix=f"raw/{name}", tables=tables)
        publish_run(spark, run_folder, f"{publish_root}/processed")
    journal.finish()
    report = written_report(spark, run_folder)
    return report.agg(
        F.when(F.bool_or(F.col("invalid_rows") > 0), F.lit("WARNING")).otherwise(F.lit("PASS")).alias("overall_status"),
        F.count_if(F.col("status") == "FAIL").alias("datasets_fail"),
        F.count_if(F.col("status") == "WARNING").alias("datasets_warning"),
        F.count_if(F.col("status") == "PASS").alias("datasets_pass"),
    )
