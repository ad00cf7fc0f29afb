"""Raw CSV files: the delivery format of the landing feeds.

Every field is read as text under its header name, so ids such as 007 keep
their zeros.  Quoted line breaks stay inside their field, blank lines are
skipped and the null tokens become nulls.  The delivery columns are derived
from the file: source_file is the file path, landed_at its modification time,
and source_line the record number inside the file.

Any field may hold a line break, so only the start of a file is sure to be
the start of a record: a file is read by one task, and a large delivery
should come as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import null_tokens_to_null
from ordermart.specs import DATASETS

#: Raw text of a record that has more fields than the header; null for every other record.
MALFORMED = "malformed_record"


def _field_count(record: Column) -> Column:
    """Number of fields of a raw CSV record: commas outside quotes, and one."""
    return F.length(F.regexp_replace(F.regexp_replace(record, '"[^"]*"', ""), "[^,]", "")) + 1


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header as text columns plus source_file, source_line, landed_at and malformed_record.

    A record with more fields than the header is kept whole as text in
    malformed_record, so nothing is cut unseen; absent fields are null.

    Record numbers follow the order of records inside each file: a record's
    position less its file's first position.  Only one row per file is
    aggregated and joined back.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    payload = reader.csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in [*payload, MALFORMED])
    raw = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED).schema(schema).csv(path)
    with_meta = raw.select(
        *[null_tokens_to_null(F.col(f"`{c}`")).alias(c) for c in payload],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.when(_field_count(F.col(MALFORMED)) > len(payload), F.col(MALFORMED)).alias(MALFORMED),
        F.monotonically_increasing_id().alias("_position"),
    )
    starts = with_meta.groupBy("source_file").agg(F.min("_position").alias("_start"))
    # One row per file, which Spark cannot know: it would shuffle all records to join them.
    numbered = with_meta.join(F.broadcast(starts), "source_file")
    return numbered.withColumn("source_line", (F.col("_position") - F.col("_start") + 1).cast("long")).select(
        *payload, "source_file", "source_line", "landed_at", MALFORMED
    )


# File names accepted for each dataset, tried in this order: short name first, then the official one.
FILE_ALIASES: dict[str, tuple[str, ...]] = {
    "customers": ("customers.csv", "olist_customers_dataset.csv"),
    "orders": ("orders.csv", "olist_orders_dataset.csv"),
    "order_items": ("order_items.csv", "olist_order_items_dataset.csv"),
    "products": ("products.csv", "olist_products_dataset.csv"),
    "payments": ("payments.csv", "olist_order_payments_dataset.csv"),
    "reviews": ("reviews.csv", "olist_order_reviews_dataset.csv"),
    "sellers": ("sellers.csv", "olist_sellers_dataset.csv"),
    "geolocation": ("geolocation.csv", "olist_geolocation_dataset.csv"),
    "category_translation": ("product_category_name_translation.csv",),
}


def read_csv_bundle(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """Load a folder of raw CSV files as a bundle; the first existing alias of each dataset wins.

    A missing required dataset raises MissingDatasetError; a missing
    optional one is left out.  Every table has malformed_record (see csv_scan).
    """
    from ordermart.sinks.fs import exists
    from ordermart.sources.landing import MissingDatasetError

    bundle = {}
    for name, spec in DATASETS.items():
        found = next((a for a in FILE_ALIASES[name] if exists(spark, f"{directory.rstrip('/')}/{a}")), None)
        if found is None:
            if spec.required:
                raise MissingDatasetError(f"required dataset {name} not found in {directory}")
            continue
        bundle[name] = csv_scan(spark, f"{directory.rstrip('/')}/{found}")
    return bundle
