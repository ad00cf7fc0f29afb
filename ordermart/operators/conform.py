"""Conformance of processed tables to the operational tables' fixed schemas.

The operational model is closed: each table has fixed columns in a fixed
order and fixed types.  Absent columns become typed nulls, extra columns
(such as order_total and delivery_days) are dropped, and values are cast to
the target types: integers from 64-bit integers, whole numbers from doubles
with halves rounded to even, decimals from doubles with halves rounded away
from zero.  A value that does not fit becomes null here and is reported as
an overflow by the constraint audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target columns and types of the eight operational tables, in load order.
OPERATIONAL_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "customers": (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "int"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    "sellers": (
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "int"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    "locations": (
        ("zip_code_prefix", "int"),
        ("latitude", "decimal(10,7)"),
        ("longitude", "decimal(10,7)"),
        ("city", "string"),
        ("state", "string"),
    ),
    "products": (
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
        ("product_name_length", "int"),
        ("product_description_length", "int"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "decimal(12,2)"),
        ("product_length_cm", "decimal(10,2)"),
        ("product_height_cm", "decimal(10,2)"),
        ("product_width_cm", "decimal(10,2)"),
    ),
    "orders": (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_approved_at", "timestamp_ntz"),
        ("order_delivered_carrier_date", "timestamp_ntz"),
        ("order_delivered_customer_date", "timestamp_ntz"),
        ("order_estimated_delivery_date", "timestamp_ntz"),
    ),
    "order_items": (
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "timestamp_ntz"),
        ("price", "decimal(12,2)"),
        ("freight_value", "decimal(12,2)"),
    ),
    "payments": (
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "decimal(12,2)"),
    ),
    "reviews": (
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "int"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "timestamp_ntz"),
        ("review_answer_timestamp", "timestamp_ntz"),
    ),
}

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "locations": ("zip_code_prefix",),
    "products": ("product_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id", "order_id"),
}

LOAD_ORDER: tuple[str, ...] = tuple(OPERATIONAL_SCHEMAS)

# Processed dataset feeding each operational table, where the names differ.
SOURCE_DATASET = {"locations": "geolocation"}

# Column renames from curated geolocation to the locations table.
LOCATION_RENAMES = {
    "geolocation_zip_code_prefix": "zip_code_prefix",
    "geolocation_lat": "latitude",
    "geolocation_lng": "longitude",
    "geolocation_city": "city",
    "geolocation_state": "state",
}


def source_dataset(table: str) -> str:
    return SOURCE_DATASET.get(table, table)


def _convert(c: Column, source_type: str, target: str) -> Column:
    if target == "int" and source_type in ("double", "float"):
        return F.bround(c, 0).try_cast("int")
    if target == "string" or target == source_type:
        return c.cast(target)
    return c.try_cast(target)


def conform_table(table: str, df: DataFrame) -> DataFrame:
    """The processed table with exactly the operational table's columns, order and types."""
    if table == "locations":
        df = df.withColumnsRenamed({k: v for k, v in LOCATION_RENAMES.items() if k in df.columns})
    types = dict(df.dtypes)
    return df.select(
        *[
            (_convert(F.col(name), types[name], target) if name in types else F.lit(None).cast(target)).alias(name)
            for name, target in OPERATIONAL_SCHEMAS[table]
        ]
    )


def overflow_flags(table: str, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The processed table under target column names, and per narrowed column a flag
    that is true where a non-null value does not fit the target type."""
    if table == "locations":
        df = df.withColumnsRenamed({k: v for k, v in LOCATION_RENAMES.items() if k in df.columns})
    types = dict(df.dtypes)
    flags = {}
    for name, target in OPERATIONAL_SCHEMAS[table]:
        if name in types and target not in ("string", types[name]) and not target.startswith("timestamp"):
            converted = _convert(F.col(name), types[name], target)
            flags[name] = F.col(name).isNotNull() & converted.isNull()
    return df, flags
