"""The marketplace datasets, described as data.

Each dataset of a run has a spec: whether it must be supplied, the columns
its contract requires, the payload columns the cleaning reads, the fields
checked for missing ids and the key checked for duplicates.  Operators take
these specs instead of hard-coding table layouts.
"""

from __future__ import annotations

from dataclasses import dataclass

# Columns every landing table carries after its payload: the delivery file,
# the record number inside it (from 1) and the landing time of the file.
DELIVERY_COLUMNS: tuple[str, ...] = ("source_file", "source_line", "landed_at")

# Delivery order of records: landing time, then file, then record number.
DELIVERY_ORDER: tuple[str, ...] = ("landed_at", "source_file", "source_line")


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    required: bool
    required_columns: tuple[str, ...]
    columns: tuple[str, ...]
    id_columns: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def landing_table(self) -> str:
        return f"raw_{self.name}"


CUSTOMERS = DatasetSpec(
    "customers",
    True,
    ("customer_id", "customer_unique_id", "customer_city", "customer_state"),
    ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    ("customer_id",),
    ("customer_id",),
)
ORDERS = DatasetSpec(
    "orders",
    True,
    ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    ("order_id",),
    ("order_id",),
)
ORDER_ITEMS = DatasetSpec(
    "order_items",
    True,
    ("order_id", "order_item_id", "product_id", "price", "freight_value"),
    ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    ("order_id", "order_item_id", "product_id"),
    ("order_id", "order_item_id"),
)
PRODUCTS = DatasetSpec(
    "products",
    True,
    ("product_id", "product_category_name"),
    (
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    ("product_id",),
    ("product_id",),
)
PAYMENTS = DatasetSpec(
    "payments",
    True,
    ("order_id", "payment_sequential", "payment_type", "payment_value"),
    ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    ("order_id", "payment_sequential"),
    ("order_id", "payment_sequential"),
)
REVIEWS = DatasetSpec(
    "reviews",
    True,
    ("review_id", "order_id", "review_score"),
    (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    ("review_id", "order_id"),
    ("review_id", "order_id"),
)
SELLERS = DatasetSpec(
    "sellers",
    False,
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    ("seller_id",),
    ("seller_id",),
)
GEOLOCATION = DatasetSpec(
    "geolocation",
    False,
    (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    ("geolocation_zip_code_prefix",),
    ("geolocation_zip_code_prefix",),
)
CATEGORY_TRANSLATION = DatasetSpec(
    "category_translation",
    False,
    ("product_category_name", "product_category_name_english"),
    ("product_category_name", "product_category_name_english"),
    ("product_category_name",),
    ("product_category_name",),
)

# All datasets of a run, in the order runs report them.
DATASETS: dict[str, DatasetSpec] = {
    spec.name: spec
    for spec in (
        CUSTOMERS,
        PRODUCTS,
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        REVIEWS,
        SELLERS,
        CATEGORY_TRANSLATION,
        GEOLOCATION,
    )
}
