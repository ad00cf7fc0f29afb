"""A run that starts from a folder of CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.processing import raw_to_processed
from ordermart.sinks.processed import quarantine_sink
from ordermart.sinks.working import written
from ordermart.sources.csv import MALFORMED, read_csv_bundle
from ordermart.sources.landing import enforce_column_contract

MALFORMED_ROWS = "malformed_rows"


def csv_to_processed(spark: SparkSession, directory: str, run_folder: str) -> DataFrame:
    """Process a folder of CSV files into a run folder, setting malformed records aside.

    The files are parsed once.  Records with more fields than their header go
    whole to quarantine/<dataset>_malformed.parquet under the rule
    malformed_rows; the others go through raw_to_processed.  A missing
    required dataset or column stops the run before anything is written to
    the run folder.  Returns per dataset the records read, the malformed ones
    among them, and the rows received, valid and invalid.
    """
    found = read_csv_bundle(spark, directory)
    enforce_column_contract(found)
    records = {name: written(df, f"csv-{name}") for name, df in found.items()}
    counts = reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).alias("records_read"), F.count(MALFORMED).alias("malformed_records")).select(
                F.lit(name).alias("dataset"), "*"
            )
            for name, df in records.items()
        ],
    ).collect()  # one row per dataset
    for row in counts:
        name = row["dataset"]
        malformed = records[name].where(F.col(MALFORMED).isNotNull())
        quarantine_sink(
            malformed.select("source_file", "source_line", "landed_at", MALFORMED, F.array(F.lit(MALFORMED_ROWS)).alias("failed_rules")),
            run_folder, f"{name}_malformed", row["malformed_records"],
        )
    sound = {name: df.where(F.col(MALFORMED).isNull()).drop(MALFORMED) for name, df in records.items()}
    report = raw_to_processed(spark, sound, run_folder)
    read = spark.createDataFrame(counts, "dataset string, records_read long, malformed_records long")
    return read.join(report.select("dataset", "rows_received", "valid_rows", "invalid_rows"), "dataset")
