"""Second try for quarantined rows whose parents arrived after them.

The incremental load rejects an order, item, payment or review whose parent
is not there yet.  The replay looks at the rows that were rejected for that
reason alone and merges those whose parents have arrived since, unless the
same key has a newer row.  The merged tables and the shrunken quarantine are
published together; what a stopped replay had written is never read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrent import together
from ordermart.operators.conform import PRIMARY_KEYS, conform_table
from ordermart.operators.joins import flag_matches
from ordermart.operators.quality import REFERENTIAL, SELLER_INTEGRITY
from ordermart.plans.incremental import BATCH, CHILDREN, LOADED, QUARANTINE, last_committed_batch
from ordermart.sinks.versions import PendingVersion, read_committed
from ordermart.sinks.working import temporary_copies, written
from ordermart.specs import DATASETS

# Per dataset, the tables that must hold its parents, by the key column that both share.
PARENTS: dict[str, dict[str, str]] = {
    "orders": {"customer_id": "customers"},
    "order_items": {"order_id": "orders", "product_id": "products", "seller_id": "sellers"},
    "payments": {"order_id": "orders"},
    "reviews": {"order_id": "orders"},
}

OUTCOMES = ("recovered", "superseded", "waiting")


def newest_batches(rows: DataFrame, key: Sequence[str], known: DataFrame) -> DataFrame:
    """The newest batch of every key over rows and the batches known before."""
    return rows.select(*key, BATCH).unionByName(known).groupBy(*key).agg(F.max(BATCH).alias(BATCH))


def judge(
    rows: DataFrame, key: Sequence[str], parents: Mapping[str, DataFrame], loaded: DataFrame
) -> DataFrame:
    """Adds outcome: waiting for a parent, superseded by a newer row of the same key, or recovered.

    parents: per foreign key column of rows, a table holding each parent key
    once.  loaded: the batch from which each key's current row came.
    """
    ready = F.lit(True)
    for column, parent in parents.items():
        rows = flag_matches(rows, parent, [(column, column)], f"_has_{column}")
        ready = ready & F.col(f"_has_{column}")
    rows = rows.withColumn("_ready", ready).drop(*[f"_has_{column}" for column in parents])
    newest = newest_batches(rows.where("_ready"), key, loaded).withColumnRenamed(BATCH, "_newest")
    outcome = F.when(~F.col("_ready"), "waiting").when(F.col("_newest") > F.col(BATCH), "superseded").otherwise("recovered")
    return rows.join(newest, list(key), "left").withColumn("outcome", outcome).drop("_ready", "_newest")


def replay_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    """Replay the quarantine of an incremental load; rows per dataset and outcome.

    Orders come first, so that their items, payments and reviews find those
    recovered here.  Rows that wait or were superseded stay in the quarantine;
    a second replay without new deliveries recovers nothing and publishes
    nothing.  Returns dataset, candidates, recovered, superseded and waiting.
    """
    tables = read_committed(spark, state_root)
    pending = PendingVersion(spark, state_root)
    with temporary_copies(spark):

        def replay(name: str) -> tuple[str, int, int, int, int]:
            quarantine, loaded = QUARANTINE.format(name), LOADED.format(name)
            if quarantine not in tables:
                return name, 0, 0, 0, 0
            key = DATASETS[name].key
            orphaned = F.forall("failed_rules", lambda rule: rule.isin(REFERENTIAL, SELLER_INTEGRITY))
            parents = {column: tables[table] for column, table in PARENTS[name].items()}
            judged = written(judge(tables[quarantine].where(orphaned), key, parents, tables[loaded]), f"replayed-{name}")
            rows = {r["outcome"]: r["count"] for r in judged.groupBy("outcome").count().collect()}
            counts = name, sum(rows.values()), *[rows.get(outcome, 0) for outcome in OUTCOMES]
            if "recovered" not in rows:
                return counts
            recovered = judged.where("outcome = 'recovered'")
            kept = tables[quarantine].where(~orphaned).unionByName(judged.where("outcome <> 'recovered'").drop("outcome"))
            pending.merge(name, conform_table(name, recovered), PRIMARY_KEYS[name])
            pending.merge(loaded, recovered.select(*key, BATCH), key)
            tables[name] = pending.read(name)
            pending.write(quarantine, kept.sortWithinPartitions(BATCH))
            return counts

        first, *others = CHILDREN
        report = [replay(first), *together({name: partial(replay, name) for name in others}).values()]
        if any(recovered for _, _, recovered, _, _ in report):
            pending.commit({"last_batch": last_committed_batch(spark, state_root)})
    return spark.createDataFrame(report, "dataset string, candidates long, recovered long, superseded long, waiting long")
