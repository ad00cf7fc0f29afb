"""Reading back the processed layer of a run."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sinks.processed import is_complete, table_path

# Processed datasets that feed the operational tables, with their table names.
PROCESSED_TABLES = {
    "customers": "customers",
    "sellers": "sellers",
    "geolocation": "locations",
    "products": "products",
    "orders": "orders",
    "order_items": "order_items",
    "payments": "payments",
    "reviews": "reviews",
}


def read_processed(spark: SparkSession, run_folder: str) -> dict[str, DataFrame]:
    """The valid tables of a completed run by dataset name.

    Quarantine, the report and the translation table are not read; absent
    optional tables are skipped.  A run without its completion marker is
    refused.
    """
    if not is_complete(spark, run_folder):
        raise FileNotFoundError(f"run folder {run_folder} is not complete")
    tables = {}
    for dataset in PROCESSED_TABLES:
        try:
            tables[dataset] = spark.read.parquet(table_path(run_folder, dataset))
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
                raise
    return tables


def processed_scan(spark: SparkSession, run_folder: str) -> DataFrame:
    """One row per processed table read back: table_name and rows."""
    tables = read_processed(spark, run_folder)
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(PROCESSED_TABLES[name]).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
