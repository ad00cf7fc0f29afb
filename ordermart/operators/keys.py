"""Surrogate keys: unique integers for natural keys, stable across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sinks.working import written


def number_in_order(df: DataFrame, order_col: str, key_col: str, start: int, partitions: int | None = None) -> DataFrame:
    """Adds key_col = start + 1, start + 2, ... following the order of order_col (unique values).

    The rows are range-partitioned and sorted by order_col; each partition's
    row count gives its offset (a table with one row per partition, so its
    size is bounded by the partition count and it is broadcast), and a row's
    key is its partition's offset plus its position inside the partition.
    No global window or single task sees all rows.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # Each use of a range partitioning samples its limits anew, so counts and rows must come from one copy.
    ordered = written(ordered, "numbered")
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_first", "_offset")
    keyed = ordered.join(F.broadcast(offsets), "_part")
    return keyed.withColumn(
        key_col, (F.lit(start) + F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)).cast("long")
    ).drop("_part", "_pos", "_first", "_offset")


def assign_surrogate_keys(rows: DataFrame, previous: DataFrame | None, natural_key: str, key_col: str) -> DataFrame:
    """rows (one per natural key) with key_col: the previous key where one exists, else a new one.

    New keys continue after the largest key given so far and follow the
    natural-key order, so a natural key keeps its key on every later load.
    """
    if previous is None:
        return number_in_order(rows, natural_key, key_col, 0).select(key_col, *rows.columns)
    known = previous.select(natural_key, key_col)
    matched = rows.join(known, natural_key, "inner")
    fresh = rows.join(known, natural_key, "left_anti")
    largest = previous.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("m")).first()["m"]
    numbered = number_in_order(fresh, natural_key, key_col, int(largest))
    return matched.select(key_col, *rows.columns).unionByName(numbered.select(key_col, *rows.columns))
