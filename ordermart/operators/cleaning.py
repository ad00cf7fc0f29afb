"""Cleaning and typing of raw datasets, and the attributes derived from them.

Each cleaner is one projection over its table: every field is normalised
and parsed by the column functions, so the whole cleaning of a table runs in
a single code-generated stage with no shuffle.  Rows are never removed or
rejected here; copies stay separate rows.  The delivery columns are carried
through so later steps can order and trace records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import (
    coerce_integer,
    coerce_numeric,
    coerce_timestamp,
    days_between,
    normalize_text,
    null_tokens_to_null,
)
from ordermart.functions.money import sum_any_order
from ordermart.functions.text import packed_id, unpacked_id
from ordermart.specs import DELIVERY_COLUMNS

ORDER_TIMESTAMPS: tuple[str, ...] = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PRODUCT_MEASURES: tuple[str, ...] = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def _project(df: DataFrame, payload: list[Column]) -> DataFrame:
    front = [c for c in DELIVERY_COLUMNS if c in df.columns and c != "landed_at"]
    back = ["landed_at"] if "landed_at" in df.columns else []
    return df.select(*front, *payload, *back)


def clean_customers(df: DataFrame) -> DataFrame:
    """Ids and city normalised (case kept), state upper-cased, zip prefix as integer."""
    return _project(
        df,
        [
            normalize_text("customer_id").alias("customer_id"),
            normalize_text("customer_unique_id").alias("customer_unique_id"),
            coerce_integer("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
            normalize_text("customer_city").alias("customer_city"),
            F.upper(normalize_text("customer_state")).alias("customer_state"),
        ],
    )


def clean_sellers(df: DataFrame) -> DataFrame:
    """Id and city normalised (case kept), state upper-cased, zip prefix as integer."""
    return _project(
        df,
        [
            normalize_text("seller_id").alias("seller_id"),
            coerce_integer("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
            normalize_text("seller_city").alias("seller_city"),
            F.upper(normalize_text("seller_state")).alias("seller_state"),
        ],
    )


def clean_products(df: DataFrame) -> DataFrame:
    """Id and category normalised (case kept); every measure parsed as a double."""
    return _project(
        df,
        [
            normalize_text("product_id").alias("product_id"),
            normalize_text("product_category_name").alias("product_category_name"),
            *[coerce_numeric(c).alias(c) for c in PRODUCT_MEASURES],
        ],
    )


def clean_translation(df: DataFrame) -> DataFrame:
    """Both category names normalised, case and accents kept."""
    return _project(
        df,
        [
            normalize_text("product_category_name").alias("product_category_name"),
            normalize_text("product_category_name_english").alias("product_category_name_english"),
        ],
    )


def clean_orders(df: DataFrame) -> DataFrame:
    """Ids normalised, status lower-cased, the five timestamps parsed."""
    return _project(
        df,
        [
            normalize_text("order_id").alias("order_id"),
            normalize_text("customer_id").alias("customer_id"),
            F.lower(normalize_text("order_status")).alias("order_status"),
            *[coerce_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
        ],
    )


def clean_order_items(df: DataFrame) -> DataFrame:
    """Ids normalised, item number as integer, price and freight as doubles, shipping limit parsed.

    seller_id is kept only when the feed has that column.
    """
    seller = [normalize_text("seller_id").alias("seller_id")] if "seller_id" in df.columns else []
    return _project(
        df,
        [
            normalize_text("order_id").alias("order_id"),
            coerce_integer("order_item_id").alias("order_item_id"),
            normalize_text("product_id").alias("product_id"),
            *seller,
            coerce_timestamp("shipping_limit_date").alias("shipping_limit_date"),
            coerce_numeric("price").alias("price"),
            coerce_numeric("freight_value").alias("freight_value"),
        ],
    )


def clean_payments(df: DataFrame) -> DataFrame:
    """Order id normalised, type lower-cased, sequence and instalments as integers, value as double."""
    return _project(
        df,
        [
            normalize_text("order_id").alias("order_id"),
            coerce_integer("payment_sequential").alias("payment_sequential"),
            F.lower(normalize_text("payment_type")).alias("payment_type"),
            coerce_integer("payment_installments").alias("payment_installments"),
            coerce_numeric("payment_value").alias("payment_value"),
        ],
    )


def clean_reviews(df: DataFrame) -> DataFrame:
    """Ids normalised, score as integer, dates parsed; comment text kept as received.

    A comment field equal to a null token is null; any other text keeps its
    white space, line breaks and emoji.
    """
    return _project(
        df,
        [
            normalize_text("review_id").alias("review_id"),
            normalize_text("order_id").alias("order_id"),
            coerce_integer("review_score").alias("review_score"),
            null_tokens_to_null("review_comment_title").alias("review_comment_title"),
            null_tokens_to_null("review_comment_message").alias("review_comment_message"),
            coerce_timestamp("review_creation_date").alias("review_creation_date"),
            coerce_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
        ],
    )


def clean_geolocation(df: DataFrame) -> DataFrame:
    """Zip prefix as integer, coordinates as doubles (no range check), city normalised, state upper-cased."""
    return _project(
        df,
        [
            coerce_integer("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
            coerce_numeric("geolocation_lat").alias("geolocation_lat"),
            coerce_numeric("geolocation_lng").alias("geolocation_lng"),
            normalize_text("geolocation_city").alias("geolocation_city"),
            F.upper(normalize_text("geolocation_state")).alias("geolocation_state"),
        ],
    )


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "orders": clean_orders,
    "order_items": clean_order_items,
    "payments": clean_payments,
    "reviews": clean_reviews,
    "sellers": clean_sellers,
    "category_translation": clean_translation,
    "geolocation": clean_geolocation,
}


def clean_bundle(bundle: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply each dataset's cleaner to the datasets present in the bundle."""
    return {name: CLEANERS[name](frame) for name, frame in bundle.items()}


def without_landing_time(df: DataFrame) -> DataFrame:
    """The cleaned table as published: delivery file and record number, payload, no landing time."""
    return df.drop("landed_at")


def line_total(items: DataFrame) -> DataFrame:
    """Adds line_total = price + freight_value; null when either is null, negatives kept."""
    return items.withColumn("line_total", F.col("price") + F.col("freight_value"))


def delivery_days(orders: DataFrame) -> DataFrame:
    """Adds fractional days from purchase to delivery to the customer, for any status.

    Wall-clock difference of the two timestamps; null when either is null;
    negative when the delivery precedes the purchase.
    """
    return orders.withColumn(
        "delivery_days", days_between("order_purchase_timestamp", "order_delivered_customer_date")
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Adds order_total: the sum of line totals of every item row of the order, before validation.

    Copies and rows rejected later count; lines with a null total add
    nothing; an order without lines gets 0.0, and orders with a null id
    receive the lines with a null order id.  The items are pre-aggregated per order before the join.
    """
    totals = line_total(items).groupBy(packed_id("order_id").alias("_total_order_id")).agg(sum_any_order("line_total").alias("_order_total"))
    # Whole orders are shuffled here, so their ids are packed for the way.
    ids = [c for c in ("order_id", "customer_id") if c in orders.columns]
    packed = orders.withColumns({c: packed_id(c) for c in ids})
    joined = packed.join(totals, packed["order_id"] == totals["_total_order_id"], "left")
    return joined.withColumns(
        {c: unpacked_id(c) for c in ids} | {"order_total": F.coalesce("_order_total", F.lit(0.0))}
    ).drop("_order_total", "_total_order_id")
