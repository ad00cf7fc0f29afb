"""Business reports over the operational tables and the star schema.

Revenue of an item is price + freight_value at decimal(12,2).  Sums are
exact decimals; means and shares are rounded half away from zero to two
places from the exact value (functions.money).  Every report aggregates
before it joins wherever grains differ, so no side is multiplied, and
distinct counts over a key use a group-by on that key (partial
aggregation) rather than gathering ids per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import micros_between, round_half_up, round_ratio
from ordermart.functions.money import exact_mean


def _revenue() -> Column:
    return F.col("price") + F.col("freight_value")


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == "delivered")


def monthly_revenue(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct orders and gross merchandise value per purchase month, delivered orders with items."""
    delivered = _delivered(orders).select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month")
    )
    per_order = fact.groupBy("order_id").agg(F.sum(_revenue()).alias("_revenue"))
    joined = per_order.join(delivered, "order_id")
    return (
        joined.groupBy("purchase_month")
        .agg(F.count(F.lit(1)).alias("orders"), round_half_up(F.sum("_revenue")).alias("gross_merchandise_value"))
        .orderBy("purchase_month")
    )


def approx_monthly_orders(orders: DataFrame, fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """monthly_revenue with the distinct order count estimated by HyperLogLog++ (relative sd `rsd`).

    Needs no per-order pre-aggregation: each month keeps a fixed-size sketch.
    """
    delivered = _delivered(orders).select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month")
    )
    joined = fact.select("order_id", "price", "freight_value").join(delivered, "order_id")
    return (
        joined.groupBy("purchase_month")
        .agg(
            F.approx_count_distinct("order_id", rsd).alias("orders_estimate"),
            round_half_up(F.sum(_revenue())).alias("gross_merchandise_value"),
        )
        .orderBy("purchase_month")
    )


def daily_average_ticket(orders: DataFrame, fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, revenue and mean revenue per order per purchase day, for delivered orders with items."""
    per_order = fact.groupBy("order_id", "date_key").agg(F.sum(_revenue()).alias("_revenue"))
    joined = per_order.join(dim_date.select("date_key", "date_value"), "date_key").join(
        _delivered(orders).select("order_id"), "order_id"
    )
    return (
        joined.groupBy(F.col("date_value").alias("purchase_date"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_revenue").alias("_total"))
        .select(
            "purchase_date",
            "orders",
            round_half_up(F.col("_total")).alias("revenue"),
            exact_mean(F.col("_total"), F.col("orders"), total_scale=2).alias("average_ticket"),
        )
        .orderBy("purchase_date")
    )


def payments_vs_revenue(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: orders with items, their item revenue and what was paid for them.

    Each side is summed per order first (J7), then left-joined, so an order
    with several items and several payments counts each amount once.
    """
    sales = fact.groupBy("order_id").agg(F.sum(_revenue()).alias("_items"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    joined = sales.join(paid, "order_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(F.coalesce(F.sum("_items"), F.lit(0))).alias("item_revenue"),
        round_half_up(F.coalesce(F.sum(F.coalesce(F.col("_paid"), F.lit(0))), F.lit(0))).alias("paid_value"),
    )


def category_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Items and revenue per category label: English name, else original name, else 'unknown'.

    The fact is pre-aggregated per product key before the dimension join,
    so the hot product contributes one row to the join.
    """
    per_product = fact.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("_items"), F.sum(_revenue()).alias("_revenue")
    )
    labels = dim_product.select(
        "product_key",
        F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown")).alias("category"),
    )
    return (
        per_product.join(labels, "product_key")
        .groupBy("category")
        .agg(F.sum("_items").alias("items"), round_half_up(F.sum("_revenue")).alias("revenue"))
        .select("category", F.col("items").cast("long"), "revenue")
        .orderBy(F.desc("revenue"), "category")
    )


def status_distribution(orders: DataFrame) -> DataFrame:
    """Count and percentage of orders per status (null is its own group); count descending.

    The share uses a window over the grouped rows, one per status.
    """
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "order_status", "orders", round_ratio(F.col("orders") * 100, total, 2, 5).alias("percentage")
    ).orderBy(F.desc("orders"), F.asc_nulls_last("order_status"))


def average_delivery_time(orders: DataFrame) -> DataFrame:
    """One row: mean days from purchase to delivery, and the count, over delivered orders with a delivery time."""
    delivered = _delivered(orders).where(F.col("order_delivered_customer_date").isNotNull())
    micros = micros_between("order_purchase_timestamp", "order_delivered_customer_date")
    return delivered.agg(
        F.sum(micros.cast("decimal(38,0)")).alias("_micros"), F.count(F.lit(1)).alias("delivered_orders")
    ).select(
        round_ratio(F.col("_micros"), F.col("delivered_orders").cast("decimal(38,0)") * F.lit(86_400_000_000), 2, 10).alias(
            "average_delivery_days"
        ),
        "delivered_orders",
    )


def review_score_by_state(reviews: DataFrame, orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer state: distinct reviewed orders and the mean score over review rows.

    Reviews are first summed per order (score total and review rows), so an
    order reviewed twice weighs twice in the mean and counts once as an order.
    """
    per_order = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_score"), F.count(F.lit(1)).alias("_reviews")
    )
    customer_state = orders.select("order_id", "customer_id").join(
        dim_customer.select("customer_id", "customer_state"), "customer_id"
    )
    joined = per_order.join(customer_state, "order_id")
    return (
        joined.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("reviewed_orders"),
            F.sum("_score").alias("_score"),
            F.sum("_reviews").alias("_reviews"),
        )
        .select(
            "customer_state",
            "reviewed_orders",
            round_ratio(F.col("_score"), F.col("_reviews"), 2, 10).alias("average_review_score"),
        )
        .orderBy(F.desc("reviewed_orders"), F.asc_nulls_last("customer_state"))
    )


def _late_flagged(orders: DataFrame) -> DataFrame:
    return (
        _delivered(orders)
        .where(F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
        .withColumn("_late", F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    )


def late_delivery_by_state(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, those delivered after the estimate, and the late share."""
    joined = _late_flagged(orders).select("customer_id", "_late").join(
        dim_customer.select("customer_id", "customer_state"), "customer_id"
    )
    return (
        joined.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("_late").alias("late_orders"))
        .select(
            "customer_state",
            "delivered_orders",
            "late_orders",
            round_ratio(F.col("late_orders") * 100, F.col("delivered_orders"), 2, 5).alias("late_percentage"),
        )
        .orderBy(F.desc("delivered_orders"), F.asc_nulls_last("customer_state"))
    )


def review_score_by_delivery(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean review score of delivered orders that arrived on time versus late, over review rows."""
    flagged = _late_flagged(orders).select(
        "order_id", F.when(F.col("_late"), F.lit("late")).otherwise(F.lit("on_time")).alias("delivery")
    )
    per_order = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_score"), F.count(F.lit(1)).alias("_reviews")
    )
    return (
        per_order.join(flagged, "order_id")
        .groupBy("delivery")
        .agg(F.sum("_reviews").alias("reviews"), F.sum("_score").alias("_score"))
        .select(
            "delivery",
            F.col("reviews").cast("long"),
            round_ratio(F.col("_score"), F.col("reviews"), 2, 10).alias("average_review_score"),
        )
        .orderBy("delivery")
    )


def seller_revenue(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Items, distinct orders and revenue per seller, with the seller's state.

    One seller holds a large share of all items; the fact is first reduced
    to one row per (seller, order), which the map side combines, and the
    distinct order count is a count of those rows.
    """
    per_order = fact.where(F.col("seller_key").isNotNull()).groupBy("seller_key", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum(_revenue()).alias("_revenue")
    )
    per_seller = per_order.groupBy("seller_key").agg(
        F.sum("_items").alias("items"), F.count(F.lit(1)).alias("orders"), F.sum("_revenue").alias("_revenue")
    )
    return (
        per_seller.join(dim_seller.select("seller_key", "seller_id", "seller_state"), "seller_key")
        .select(
            "seller_id",
            "seller_state",
            F.col("items").cast("long"),
            "orders",
            round_half_up(F.col("_revenue")).alias("revenue"),
        )
        .orderBy(F.desc("revenue"), "seller_id")
    )


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type (null is its own group): payments, distinct orders, amount paid, mean instalments."""
    per_order = payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("_payments"),
        F.sum("payment_value").alias("_paid"),
        F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_inst_rows"),
    )
    return (
        per_order.groupBy("payment_type")
        .agg(
            F.sum("_payments").alias("payments"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("_paid").alias("_paid"),
            F.sum("_inst").alias("_inst"),
            F.sum("_inst_rows").alias("_inst_rows"),
        )
        .select(
            "payment_type",
            F.col("payments").cast("long"),
            "orders",
            round_half_up(F.col("_paid")).alias("paid_value"),
            round_ratio(F.col("_inst"), F.col("_inst_rows"), 2, 10).alias("average_installments"),
        )
        .orderBy(F.desc("payments"), F.asc_nulls_last("payment_type"))
    )


def repeat_buyers(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer state: persons with at least one order, and persons with two or more.

    A person is a non-null customer_unique_id; a person buying in two states
    counts in each.
    """
    person_orders = (
        orders.select("customer_id")
        .join(dim_customer.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_state", "customer_unique_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    return (
        person_orders.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"))
        .orderBy(F.desc("buyers"), F.asc_nulls_last("customer_state"))
    )


def approx_distinct_buyers_by_state(dim_customer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per customer state: HyperLogLog++ estimate of distinct persons (nulls not counted)."""
    return dim_customer.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers_estimate")
    )


def customer_location_revenue(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Items and revenue per state of the customer's location (null when the item has none)."""
    per_location = fact.groupBy("customer_location_key").agg(
        F.count(F.lit(1)).alias("_items"), F.sum(_revenue()).alias("_revenue")
    )
    states = dim_location.select(F.col("location_key").alias("customer_location_key"), F.col("state").alias("location_state"))
    return (
        per_location.join(states, "customer_location_key", "left")
        .groupBy("location_state")
        .agg(F.sum("_items").alias("items"), round_half_up(F.sum("_revenue")).alias("revenue"))
        .select("location_state", F.col("items").cast("long"), "revenue")
        .orderBy(F.desc("revenue"), F.asc_nulls_last("location_state"))
    )
