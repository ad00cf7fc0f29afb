"""Sources: landing tables, raw CSV files and processed run folders."""

from ordermart.sources.csv import csv_scan, read_csv_bundle
from ordermart.sources.landing import (
    ContractError,
    MissingDatasetError,
    bundle_row_counts,
    column_contract,
    enforce_column_contract,
    read_landing,
)
from ordermart.sources.processed import processed_scan, read_processed

__all__ = [
    "ContractError",
    "MissingDatasetError",
    "bundle_row_counts",
    "column_contract",
    "csv_scan",
    "enforce_column_contract",
    "processed_scan",
    "read_csv_bundle",
    "read_landing",
    "read_processed",
]
