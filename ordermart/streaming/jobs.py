"""Structured Streaming jobs over the landing feeds.

Each landing table is read as a file stream, so new delivery files are
picked up as they land.  Aggregations keep their state in the checkpoint
and emit changed keys in update mode to a key-merging Parquet sink;
stopping and restarting from the checkpoint loses and repeats nothing.
No watermark is set: rows of any lateness are accepted and counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import coerce_timestamp
from ordermart.operators.cleaning import CLEANERS, ORDER_TIMESTAMPS
from ordermart.operators.quality import missing_ids, negative_or_missing, score_out_of_range
from ordermart.specs import DATASETS, DELIVERY_ORDER
from ordermart.streaming.sinks import merge_into_table, read_table


def read_landing_stream(spark: SparkSession, root: str, dataset: str, files_per_trigger: int = 1000) -> DataFrame:
    """The landing table of a dataset as a file stream (schema taken from the table).

    The table may be one file or a folder of any files.
    """
    path = f"{root.rstrip('/')}/{DATASETS[dataset].landing_table}"
    schema = spark.read.parquet(f"{path}.parquet").schema
    # As a pattern, which matches this name only: a file stream takes no plain path to a single file.
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(f"{path}.{{parquet}}")


def run_available(stream: DataFrame, key: list[str], table_root: str, checkpoint: str) -> None:
    """Process everything available now, merging changed keys into the table; then stop."""
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge_into_table(table_root, key))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


ORDER_COLUMNS = ["order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS]


def order_latest_state(stream: DataFrame) -> DataFrame:
    """Per order_id, the cleaned values of its last row in delivery order (nulls included).

    max_by over the delivery position keeps one small state entry per order.
    """
    cleaned = CLEANERS["orders"](stream).where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    latest = cleaned.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_COLUMNS[1:]), F.struct(*DELIVERY_ORDER)).alias("_row")
    )
    return latest.select("order_id", *[F.col(f"_row.{c}").alias(c) for c in ORDER_COLUMNS[1:]])


def stream_order_latest_state(spark: SparkSession, root: str, job_root: str) -> DataFrame:
    """Run the latest-state stream over raw_orders to completion; the state table."""
    run_available(order_latest_state(read_landing_stream(spark, root, "orders")), ["order_id"], f"{job_root}/table", f"{job_root}/checkpoint")
    empty = spark.createDataFrame([], order_latest_state(spark.read.parquet(f"{root}/raw_orders.parquet")).schema)
    return read_table(spark, f"{job_root}/table", empty)


# Row-local rule of each monitored dataset: (rule flag builder) on cleaned rows.
_LOCAL_RULES = {
    "orders": lambda: F.col("order_purchase_timestamp").isNull(),
    "order_items": lambda: negative_or_missing(["price", "freight_value"]),
    "payments": lambda: negative_or_missing(["payment_value"]),
    "reviews": lambda: score_out_of_range("review_score"),
}

MONITORED = ("orders", "order_items", "payments", "reviews", "customers", "products", "sellers")


def quality_monitor(streams: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and delivery file: rows, rows with missing ids, rows failing the row-local rule."""
    frames = []
    for dataset, stream in streams.items():
        cleaned = CLEANERS[dataset](stream)
        invalid = _LOCAL_RULES.get(dataset, lambda: F.lit(False))()
        frames.append(
            cleaned.select(
                F.lit(dataset).alias("dataset"),
                "source_file",
                "landed_at",
                missing_ids(DATASETS[dataset].id_columns).alias("_missing"),
                invalid.alias("_invalid"),
            )
        )
    union = reduce(DataFrame.unionByName, frames)
    return union.groupBy("dataset", "source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_missing").alias("missing_ids"),
        F.count_if("_invalid").alias("invalid_values"),
    )


def stream_quality_monitor(spark: SparkSession, root: str, job_root: str) -> DataFrame:
    """Run the per-file quality monitor over the seven order-side and catalog feeds."""
    streams = {d: read_landing_stream(spark, root, d) for d in MONITORED}
    run_available(quality_monitor(streams), ["dataset", "source_file"], f"{job_root}/table", f"{job_root}/checkpoint")
    batch = {d: spark.read.parquet(f"{root}/{DATASETS[d].landing_table}.parquet") for d in MONITORED}
    empty = spark.createDataFrame([], quality_monitor(batch).schema)
    return read_table(spark, f"{job_root}/table", empty)


def landing_lag(stream: DataFrame) -> DataFrame:
    """Per landing date: rows, rows landed over 48 hours after purchase, rows without a purchase time."""
    purchase = coerce_timestamp("order_purchase_timestamp")
    rows = stream.select(
        F.to_date("landed_at").alias("landing_date"),
        (F.col("landed_at") > purchase + F.expr("INTERVAL 48 HOURS")).alias("_late"),
        purchase.isNull().alias("_unreadable"),
    )
    return rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce("_late", F.lit(False))).alias("late_rows"),
        F.count_if("_unreadable").alias("unreadable"),
    )


def stream_landing_lag(spark: SparkSession, root: str, job_root: str) -> DataFrame:
    """Run the landing-lag stream over raw_orders to completion."""
    run_available(landing_lag(read_landing_stream(spark, root, "orders")), ["landing_date"], f"{job_root}/table", f"{job_root}/checkpoint")
    empty = spark.createDataFrame([], landing_lag(spark.read.parquet(f"{root}/raw_orders.parquet")).schema)
    return read_table(spark, f"{job_root}/table", empty)
