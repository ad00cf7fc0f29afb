"""Analyses across orders: buyer cohorts, product pairs, payment types and shipping lanes.

They read the operational tables and the star schema.  Each one first brings
its rows to the grain it needs, so no join multiplies an amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import round_half_up
from ordermart.functions.temporal import days_between

EARTH_RADIUS_KM = 6371.0


def _order_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("_revenue"))


def customer_cohorts(orders: DataFrame, customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: buyers who came back, and their revenue.

    A buyer is a customer_unique_id; orders whose customer has none are left
    out.  cohort_size is the number of buyers whose first order fell in
    cohort_month.
    """
    person = F.col("customer_unique_id")
    buyers = customers.where(person.isNotNull() & (person != "")).select("customer_id", "customer_unique_id")
    months = (
        orders.select("order_id", "customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("_month"))
        .join(buyers, "customer_id")
        .join(_order_revenue(fact), "order_id", "left")
        .groupBy("customer_unique_id", "_month")
        .agg(F.sum("_revenue").alias("_revenue"))
    )
    # A buyer has one row per month by now, so this window stays small for the busiest buyer too.
    first = F.min("_month").over(Window.partitionBy("customer_unique_id"))
    since = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    cells = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("_revenue").alias("_revenue"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "buyers",
        round_half_up(F.coalesce("_revenue", F.lit(0))).alias("revenue"),
    ).orderBy("cohort_month", "months_since")


def payments_vs_revenue_by_type(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment type: orders with items paid with it, their whole item revenue, and what was paid with it.

    An order paid with two types counts under both, so only paid_value adds
    up over the types.
    """
    paid = payments.groupBy("order_id", "payment_type").agg(F.sum("payment_value").alias("_paid"))
    return (
        paid.join(_order_revenue(fact), "order_id")
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_up(F.coalesce(F.sum("_revenue"), F.lit(0))).alias("item_revenue"),
            round_half_up(F.coalesce(F.sum("_paid"), F.lit(0))).alias("paid_value"),
        )
        .orderBy(F.desc("paid_value"), F.asc_nulls_last("payment_type"))
    )


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Every pair of products that share an order, the orders they share, and the lift over chance.

    fact has order_id and product_id.  The pairs of an order are its result
    rows; they are counted as they arise and never gathered.
    """
    bought = fact.select("order_id", "product_id").distinct()
    orders_of = bought.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("_orders"))
    all_orders = bought.select("order_id").distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    pairs = (
        bought.withColumnRenamed("product_id", "product_a")
        .join(bought.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    a = orders_of.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("_a"))
    b = orders_of.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("_b"))
    lift = F.col("orders") * all_orders / (F.col("_a") * F.col("_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "orders", lift.alias("lift"))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance in km between two points given in degrees, on a sphere."""
    half_lat, half_lng = F.radians(lat_b - lat_a) / 2, F.radians(lng_b - lng_a) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lng), 2)
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def shipping_lanes(fact: DataFrame, dim_location: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller's and customer's state: items, mean freight, mean distance and mean delivery time.

    Only items whose two locations have coordinates count.  The delivery time
    is that of delivered orders, in days, and null where a lane has none.
    """
    located = dim_location.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())

    def place(role: str) -> DataFrame:
        return located.select(
            F.col("location_key").alias(f"{role}_location_key"), F.col("state").alias(f"{role}_state"),
            F.col("latitude").cast("double").alias(f"_{role}_lat"), F.col("longitude").cast("double").alias(f"_{role}_lng"),
        )

    delivered = orders.where("order_status = 'delivered'").select(
        "order_id", days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("_days")
    )
    distance = great_circle_km(*[F.col(f"_{role}_{axis}") for role in ("seller", "customer") for axis in ("lat", "lng")])
    return (
        fact.select("order_id", "seller_location_key", "customer_location_key", "freight_value")
        .join(place("seller"), "seller_location_key")
        .join(place("customer"), "customer_location_key")
        .join(delivered, "order_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("items"),
            (F.sum("freight_value").cast("double") / F.count("freight_value")).alias("average_freight"),
            F.avg(distance).alias("average_distance_km"),
            F.avg("_days").alias("average_delivery_days"),
        )
        .orderBy(F.desc("items"), F.asc_nulls_last("seller_state"), F.asc_nulls_last("customer_state"))
    )
