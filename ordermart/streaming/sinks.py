"""Key-merging sink for streaming aggregations: a versioned Parquet table per query.

A streaming aggregation in update mode emits, per micro-batch, the new
value of every key whose aggregate changed.  The sink merges those rows
into the table by key (new rows replace old ones, and only their buckets are
written again) and commits a new table version that records the micro-batch id.  A micro-batch replayed after a
restart is recognised by its id and skipped, and because emitted rows are
whole aggregates the merge is idempotent anyway: nothing is lost or counted
twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.sinks.versions import PendingVersion, commit_record, read_committed
from ordermart.sinks.working import temporary_copies

TABLE = "table"


def last_batch_id(spark: SparkSession, root: str) -> int:
    return int(commit_record(spark, root).get("batch_id", -1))


def merge_into_table(root: str, key: Sequence[str]):
    """A foreachBatch function merging each micro-batch into the table under root."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id <= last_batch_id(spark, root):
            return
        pending = PendingVersion(spark, root)
        with temporary_copies(spark):
            pending.merge(TABLE, batch, key)
        pending.commit({"batch_id": batch_id})

    return merge


def read_table(spark: SparkSession, root: str, empty: DataFrame) -> DataFrame:
    """The table's newest committed version, or `empty` when nothing was committed."""
    table = read_committed(spark, root).get(TABLE)
    return empty if table is None else table
