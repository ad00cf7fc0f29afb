"""Star schema: four type-1 entity dimensions, a date dimension and the item-grain fact.

Dimensions are refreshed from the operational tables: attributes are
overwritten (no history), a natural key keeps the surrogate key it was
first given, and keys are only ever added.  The fact holds one row per
operational order item whose order, customer, product and purchase date
resolve, with the keys of the matching dimension rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import flag_matches, sent_if_few
from ordermart.operators.keys import assign_surrogate_keys
from ordermart.operators.merge import upsert_by_key
from ordermart.sinks.working import written


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    source: str
    natural_key: str
    key_col: str


DIMENSIONS: tuple[DimensionSpec, ...] = (
    DimensionSpec("dim_customer", "customers", "customer_id", "customer_key"),
    DimensionSpec("dim_product", "products", "product_id", "product_key"),
    DimensionSpec("dim_seller", "sellers", "seller_id", "seller_key"),
    DimensionSpec("dim_location", "locations", "zip_code_prefix", "location_key"),
)

STAR_TABLES = ("dim_customer", "dim_product", "dim_seller", "dim_location", "dim_date", "fact_order_item")

FACT_KEY = ("order_id", "order_item_id")
PAYMENT_KEY = ("order_id", "payment_sequential")

# The columns of each dimension that decide which keys a fact row gets; other attributes do not touch the facts.
FACT_LOOKUPS = {
    "dim_customer": ("customer_id", "customer_zip_code_prefix"),
    "dim_product": ("product_id",),
    "dim_seller": ("seller_id", "seller_zip_code_prefix"),
    "dim_location": ("zip_code_prefix",),
}


def refresh_dimension(source: DataFrame, previous: DataFrame | None, spec: DimensionSpec) -> DataFrame:
    """Type-1 refresh: one row per natural key of the source, keys stable, attributes overwritten.

    Rows of the previous dimension whose natural key the source lacks are
    kept, so nothing is deleted.
    """
    keyed = assign_surrogate_keys(source, previous, spec.natural_key, spec.key_col)
    if previous is None:
        return keyed
    return upsert_by_key(previous, keyed.select(*previous.columns), [spec.natural_key])


def date_rows(orders: DataFrame) -> DataFrame:
    """One row per distinct purchase date of all orders, any status, with no gaps filled.

    Columns: yyyymmdd key, date, year, month, month name, quarter.
    """
    dates = orders.select(F.to_date("order_purchase_timestamp").alias("date_value")).where(
        F.col("date_value").isNotNull()
    ).distinct()
    return dates.select(
        F.date_format("date_value", "yyyyMMdd").cast("int").alias("date_key"),
        "date_value",
        F.year("date_value").alias("year"),
        F.month("date_value").alias("month"),
        F.date_format("date_value", "MMMM").alias("month_name"),
        F.quarter("date_value").alias("quarter"),
    )


def _purchase_dates(dims: Mapping[str, DataFrame]) -> DataFrame:
    """The keys of the purchase dates: a row per calendar day, so always small enough to send."""
    return F.broadcast(dims["dim_date"].select(F.col("date_value").alias("_purchase_date"), "date_key"))


def sale_lines(operational: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of the fact before the optional lookups of seller and locations.

    Reports that use neither read these, and need no curated locations.

    Orders are first joined to their customer at order grain (the smaller
    side); items then join that on order_id, and their product and date on
    the natural keys.
    """
    orders = operational["orders"].select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("_purchase_date")
    )
    customers = dims["dim_customer"].select("customer_id", "customer_key", "customer_zip_code_prefix")
    order_side = orders.join(customers, "customer_id", "inner")
    items = operational["order_items"].select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )
    fact = items.join(order_side, "order_id", "inner")
    fact = fact.join(sent_if_few(dims["dim_product"].select("product_id", "product_key")), "product_id", "inner")
    return fact.join(_purchase_dates(dims), "_purchase_date", "inner")


def fact_rows(operational: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Item-grain fact rows resolved against the dimensions; seller and location keys may be null.

    The items are shuffled once, to their orders; products, sellers and
    locations are sent to them while they are few enough.
    """
    fact = sale_lines(operational, dims)
    sellers = sent_if_few(dims["dim_seller"].select("seller_id", "seller_key", "seller_zip_code_prefix"))
    fact = fact.join(sellers, "seller_id", "left")
    locations = sent_if_few(dims["dim_location"].select("zip_code_prefix", "location_key"))
    customer_loc = locations.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), F.col("location_key").alias("customer_location_key")
    )
    seller_loc = locations.select(
        F.col("zip_code_prefix").alias("seller_zip_code_prefix"), F.col("location_key").alias("seller_location_key")
    )
    fact = fact.join(customer_loc, "customer_zip_code_prefix", "left").join(seller_loc, "seller_zip_code_prefix", "left")
    return fact.select(
        "order_id",
        "order_item_id",
        "customer_key",
        "product_key",
        "seller_key",
        "date_key",
        "customer_location_key",
        "seller_location_key",
        "price",
        "freight_value",
    )


def payment_rows(operational: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Payment-grain fact rows: every payment whose order, customer and purchase date resolve.

    It shares the customer and date dimensions with the item-grain fact, so
    payments are analysed by both without multiplying item revenue.
    """
    orders = (
        operational["orders"]
        .select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("_purchase_date"))
        .join(dims["dim_customer"].select("customer_id", "customer_key"), "customer_id")
        .join(_purchase_dates(dims), "_purchase_date")
    )
    return operational["payments"].join(orders, "order_id").select(
        "order_id", "payment_sequential", "customer_key", "date_key", "payment_type", "payment_installments", "payment_value"
    )


def _at_new_locations(dimension: DataFrame, zip_column: str, locations: DataFrame) -> DataFrame:
    zips = locations.select(F.col("zip_code_prefix").alias(zip_column))
    return dimension.join(zips, zip_column, "left_semi")


def affected_rows(
    operational: Mapping[str, DataFrame],
    changed: Mapping[str, DataFrame],
    dims: Mapping[str, DataFrame],
    moved: Mapping[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """The operational items and payments whose fact rows may differ from those of the last refresh.

    changed: the operational rows that are new or have changed.  moved: the
    dimension rows that are new or have changed in a column of FACT_LOOKUPS.
    A row is affected if it has changed itself, or its order has, or if its
    order's customer, its seller or its product has moved; a new location moves
    the customers and sellers in it.
    """
    new_locations = moved["dim_location"]
    customers = moved["dim_customer"].select("customer_id").unionByName(
        _at_new_locations(dims["dim_customer"], "customer_zip_code_prefix", new_locations).select("customer_id")
    )
    sellers = moved["dim_seller"].select("seller_id").unionByName(
        _at_new_locations(dims["dim_seller"], "seller_zip_code_prefix", new_locations).select("seller_id")
    )
    orders = changed["orders"].select("order_id").unionByName(
        operational["orders"].join(customers, "customer_id", "left_semi").select("order_id")
    )
    orders = written(orders.distinct(), "affected-orders")

    def affected(name: str, key: Sequence[str], causes: Mapping[str, DataFrame]) -> DataFrame:
        rows = operational[name]
        found = flag_matches(rows, changed[name], [(c, c) for c in key], "_changed", null_safe=True)
        hit = F.col("_changed")
        for column, keys in causes.items():
            found = flag_matches(found, keys.distinct(), [(column, column)], f"_by_{column}")
            hit = hit | F.col(f"_by_{column}")
        return found.where(hit).select(*rows.columns)

    items = affected("order_items", FACT_KEY, {"order_id": orders, "seller_id": sellers, "product_id": moved["dim_product"].select("product_id")})
    return items, affected("payments", PAYMENT_KEY, {"order_id": orders})
