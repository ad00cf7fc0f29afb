"""Incremental loading by landing day, resumable after a stop.

A batch is every row of every landing table whose landed_at falls on one
calendar date; batches are applied in date order, so corrections and late
rows overwrite older states.  Each batch is validated alone, except that a
parent key also counts as valid when the operational tables already hold it.

Batches are evaluated set-based: a group of consecutive batches is
validated in one job with the batch date as part of every rule (duplicates
within a batch, parents valid in the same or an earlier batch or already
held), and each key takes its row from the latest batch in which it was
valid.  This gives exactly the state that applying the batches one by one
would give, without one Spark job per day.  A group is committed all or
nothing together with the batch dates it covers; a restart resumes after
the last committed batch, and committed batches are never applied again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrent import together
from ordermart.operators.conform import LOAD_ORDER, PRIMARY_KEYS, conform_table, source_dataset
from ordermart.operators.quality import dataset_counts
from ordermart.plans.processing import batch_totals, process_bundle, write_validated
from ordermart.plans.warehouse import empty_table
from ordermart.sinks.versions import PendingVersion, commit_record, read_committed
from ordermart.sinks.working import temporary_copies, written
from ordermart.specs import DATASETS, DELIVERY_COLUMNS

BATCH = "batch_date"

# Parent datasets whose operational keys count as valid for later batches.
HELD_KEYS = {"customers": "customer_id", "products": "product_id", "sellers": "seller_id", "orders": "order_id"}

# Names of the tables kept beside the operational ones, by dataset.
QUARANTINE = "quarantine/{}"
LOADED = "loaded/{}"

# Datasets whose rows can be rejected for a missing parent.
CHILDREN = ("orders", "order_items", "payments", "reviews")


def last_committed_batch(spark: SparkSession, state_root: str) -> str | None:
    return commit_record(spark, state_root).get("last_batch")


def landing_dates(bundle: Mapping[str, DataFrame]) -> list[str]:
    """Distinct landing dates over all tables, ascending (one small row per calendar day)."""
    frames = [df.select(F.to_date("landed_at").alias(BATCH)).distinct() for df in bundle.values()]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return [str(r[BATCH]) for r in union.distinct().orderBy(BATCH).collect()]


def apply_batches(
    spark: SparkSession,
    bundle: Mapping[str, DataFrame],
    state_root: str,
    first: str,
    last: str,
    buckets: int | None = None,
) -> int:
    """Validate and merge the batches landed from `first` to `last` (dates, inclusive) and commit them."""
    # Bounds on landed_at itself, so that Parquet statistics skip other days.
    day_after = F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")
    in_range = (F.col("landed_at") >= F.lit(first).cast("timestamp_ntz")) & (F.col("landed_at") < day_after)
    batch_bundle = {name: df.where(in_range) for name, df in bundle.items()}
    previous = read_committed(spark, state_root)
    held = {name: previous[name].select(key) for name, key in HELD_KEYS.items() if name in previous}
    pending = PendingVersion(spark, state_root, buckets)
    with temporary_copies(spark):
        run = process_bundle(batch_bundle, batch_col=BATCH, held_keys=held)
        validated = run.validated
        # The merge, the quarantine, the counts and the children all read one written copy.
        write_validated(validated)

        def merge(table: str) -> None:
            name = source_dataset(table)
            # A table without valid rows in these batches stays as it is.
            if name in validated.names() and not validated.valid(name).isEmpty():
                latest = validated.latest(name, [BATCH]).drop(*DELIVERY_COLUMNS)
                # A merge into rows that are there already reads its batch several times.
                latest = written(latest, f"latest-{name}") if table in previous else latest
                pending.merge(table, conform_table(table, latest), PRIMARY_KEYS[table])
                if name in CHILDREN:
                    pending.merge(LOADED.format(name), latest.select(*DATASETS[name].key, BATCH), DATASETS[name].key)
            elif table not in previous:
                pending.merge(table, empty_table(spark, table), PRIMARY_KEYS[table])
                if name in CHILDREN:
                    keys = validated.valid(name).select(*DATASETS[name].key, BATCH).limit(0)
                    pending.merge(LOADED.format(name), keys, DATASETS[name].key)

        # Quarantine and quality counts keep the batch date as a column, sorted,
        # so Parquet statistics prune a batch's rows without a folder per day.
        def set_aside(name: str) -> None:
            quarantine, rejected = QUARANTINE.format(name), validated.invalid(name)
            if quarantine not in previous or not rejected.isEmpty():
                if name == "orders":
                    rejected = batch_totals(rejected, run.cleaned["order_items"], BATCH)
                pending.append(quarantine, rejected.sortWithinPartitions(BATCH))

        together(
            {table: partial(merge, table) for table in LOAD_ORDER}
            | {QUARANTINE.format(name): partial(set_aside, name) for name in validated.names()}
        )
        pending.append("quality", dataset_counts(validated, BATCH).coalesce(1).sortWithinPartitions(BATCH, "dataset"))
        return pending.commit({"first_batch": first, "last_batch": last})


def incremental_load_by_delivery(
    spark: SparkSession,
    bundle: Mapping[str, DataFrame],
    state_root: str,
    batches_per_commit: int | None = None,
    max_commits: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Apply every landing day not yet committed, in date order; return the operational orders.

    batches_per_commit: landing days per commit (all pending days when None).
    max_commits: stop after this many commits (None runs to the end); a
    later call resumes after the last committed day.
    buckets: see PendingVersion; a day that replaces few rows writes few buckets again.
    """
    done = last_committed_batch(spark, state_root)
    pending = [d for d in landing_dates(bundle) if done is None or d > done]
    size = batches_per_commit or max(len(pending), 1)
    groups = [pending[i : i + size] for i in range(0, len(pending), size)]
    for group in groups[: max_commits if max_commits is not None else len(groups)]:
        apply_batches(spark, bundle, state_root, group[0], group[-1], buckets)
    state = read_committed(spark, state_root)
    if "orders" not in state:
        return empty_table(spark, "orders")
    return state["orders"]
