"""Landing tables: one delivery feed per dataset, every payload field as text.

A run reads the datasets it finds under a landing root.  Required datasets
must be present; optional ones may be absent and are then left out of every
later step.  Column presence is checked against each dataset's contract
before any row is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.specs import DATASETS, DatasetSpec


class MissingDatasetError(FileNotFoundError):
    """A required dataset is absent from the landing root."""


class ContractError(ValueError):
    """Supplied datasets lack columns their contract requires."""

    def __init__(self, missing: list[tuple[str, str]]):
        self.missing = missing
        listed = ", ".join(f"{dataset}.{column}" for dataset, column in missing)
        super().__init__(f"missing required columns: {listed}")


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return None
        raise


def read_landing(
    spark: SparkSession,
    root: str,
    specs: Iterable[DatasetSpec] | None = None,
) -> dict[str, DataFrame]:
    """Load the landing tables of one run as a bundle keyed by dataset name.

    Each dataset is read from `<root>/raw_<dataset>.parquet`.  A missing
    required dataset raises MissingDatasetError naming it; a missing optional
    one is left out of the bundle.
    """
    bundle: dict[str, DataFrame] = {}
    for spec in specs or DATASETS.values():
        frame = _try_read(spark, f"{root.rstrip('/')}/{spec.landing_table}.parquet")
        if frame is None:
            if spec.required:
                raise MissingDatasetError(f"required dataset {spec.name} not found under {root}")
            continue
        bundle[spec.name] = frame
    return bundle


def bundle_row_counts(bundle: Mapping[str, DataFrame]) -> DataFrame:
    """One row per loaded dataset with its row count, copies included.

    The counts of all datasets are computed in one job over a union of
    per-dataset counts, each a partial aggregation.
    """
    counts = [
        frame.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        for name, frame in bundle.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def column_contract(spark: SparkSession, bundle: Mapping[str, DataFrame]) -> DataFrame:
    """One row per required column absent from a supplied dataset, sorted by column.

    This looks only at the schemas, so no data is read.
    """
    missing = [
        (name, column)
        for name, frame in bundle.items()
        for column in sorted(set(DATASETS[name].required_columns) - set(frame.columns))
    ]
    schema = T.StructType(
        [T.StructField("dataset", T.StringType(), False), T.StructField("missing_column", T.StringType(), False)]
    )
    return spark.createDataFrame(missing, schema)


def enforce_column_contract(bundle: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stop with ContractError when required columns are absent; else complete the bundle.

    Extra columns pass through.  Payload columns the cleaning reads but the
    contract does not require (customer zip, instalments, the later
    timestamps, the seller of an item) are added as null text when absent.
    """
    missing = [
        (name, column)
        for name, frame in bundle.items()
        for column in sorted(set(DATASETS[name].required_columns) - set(frame.columns))
    ]
    if missing:
        raise ContractError(missing)
    completed = {}
    for name, frame in bundle.items():
        absent = [c for c in DATASETS[name].columns if c not in frame.columns and c != "seller_id"]
        completed[name] = frame.withColumns({c: F.lit(None).cast("string") for c in absent}) if absent else frame
    return completed
