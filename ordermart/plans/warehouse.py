"""The warehouse: operational tables merged by key, and the star schema refreshed from them.

Two ways to build it:

* `build_warehouse` composes the whole chain as lazy plans, from landing
  tables to star, for reports over one run of the whole input without the
  constraint gate;
* `load_operational` and `refresh_star_schema` are the production jobs:
  they merge a processed run into the current committed state, audit it and
  publish a new version of all tables together.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.concurrent import together
from ordermart.lazy import LazyMap
from ordermart.operators.audit import constraint_gate
from ordermart.operators.conform import LOAD_ORDER, OPERATIONAL_SCHEMAS, PRIMARY_KEYS, conform_table, source_dataset
from ordermart.operators.joins import null_safe_join
from ordermart.operators.keys import assign_surrogate_keys
from ordermart.operators.star import (
    DIMENSIONS,
    FACT_KEY,
    FACT_LOOKUPS,
    PAYMENT_KEY,
    STAR_TABLES,
    DimensionSpec,
    affected_rows,
    date_rows,
    fact_rows,
    payment_rows,
    refresh_dimension,
    sale_lines,
)
from ordermart.plans.processing import ProcessedRun, process_bundle, validate_together
from ordermart.sinks.versions import PendingVersion, changed_since, commit_record, committed_version, read_committed
from ordermart.sinks.working import temporary_copies, written
from ordermart.sources.landing import read_landing

log = logging.getLogger(__name__)


class LoadRefused(RuntimeError):
    """The merged state breaks constraints; nothing was published."""

    def __init__(self, violations: list[tuple[str, str, int]]):
        self.violations = violations
        super().__init__(f"load refused: {len(violations)} constraints violated")


def operational_schema(table: str) -> T.StructType:
    return T.StructType(
        [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in OPERATIONAL_SCHEMAS[table]]
    )


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], operational_schema(table))


def conformed_batch(valid: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Valid processed tables conformed to their operational tables (absent datasets left out)."""
    return {table: conform_table(table, valid[source_dataset(table)]) for table in LOAD_ORDER if source_dataset(table) in valid}


@dataclass
class Warehouse:
    run: ProcessedRun
    operational: Mapping[str, DataFrame]
    star: Mapping[str, DataFrame]


def build_warehouse(spark: SparkSession, landing_root: str) -> Warehouse:
    """The warehouse built from the valid rows of one run over the whole input, table by table as they are read.

    Every validated dataset is written once, when something first asks for
    it, and everything after it reads that copy: the tables that refer to it,
    the dimensions, the fact and the reports.  The operational state starts
    empty, so merging equals taking the conformed valid rows; the constraint
    gate is not applied.
    """
    run = process_bundle(read_landing(spark, landing_root))
    validated = run.validated
    validated.flagged.transform(lambda name, df: written(df, f"validated-{name}"))

    def table(name: str) -> DataFrame:
        source = source_dataset(name)
        return conform_table(name, validated.valid(source)) if source in validated.flagged else empty_table(spark, name)

    operational = LazyMap({name: (lambda n=name: table(n)) for name in LOAD_ORDER})
    star: LazyMap[DataFrame] = LazyMap()
    for spec in DIMENSIONS:
        star.define(spec.table, lambda s=spec: refresh_dimension(operational[s.source], None, s))
    star.define("dim_date", lambda: date_rows(operational["orders"]))
    star.define("sale_lines", lambda: sale_lines(operational, star))

    def fact() -> DataFrame:
        validate_together(validated, [*(source_dataset(s.source) for s in DIMENSIONS), "orders", "order_items"])
        together({spec.table: partial(star.__getitem__, spec.table) for spec in DIMENSIONS})
        return written(fact_rows(operational, star), "fact")

    star.define("fact_order_item", fact)
    star.define("fact_payment", lambda: payment_rows(operational, star))
    return Warehouse(run, operational, star)


def load_operational(
    spark: SparkSession,
    valid: Mapping[str, DataFrame],
    operational_root: str,
    enforce_constraints: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Merge validated tables into the operational tables by key, all or nothing.

    valid: the valid processed tables by dataset name (see read_processed).
    Tables are merged in load order; a table without valid rows is skipped.
    Only the buckets in which rows are replaced are written again (buckets:
    see PendingVersion).  The constraint gate audits the merged state; only a
    clean audit commits it (or any audit, when enforce_constraints is False).
    Raises LoadRefused after a refused audit, leaving the previous version
    readable.  Loading the same input twice leaves the same state as loading it
    once.  Returns table_name and rows_submitted per merged table.
    """
    batch = conformed_batch(valid)
    submitted = together({table: df.count for table, df in batch.items()})
    batch = {table: df for table, df in batch.items() if submitted[table] > 0}
    pending = PendingVersion(spark, operational_root, buckets)
    with temporary_copies(spark):
        added = together(
            {
                table: partial(pending.merge, table, batch.get(table, empty_table(spark, table)), PRIMARY_KEYS[table])
                for table in LOAD_ORDER
                if table in batch or table not in pending.tables
            }
        )
        if commit_record(spark, operational_root).get("violations", 0):
            audited = {table: pending.read(table) for table in LOAD_ORDER}
        else:
            audited = added

        def audit(table: str) -> list[Row]:
            incoming = {source_dataset(table): valid[source_dataset(table)]} if table in batch else {}
            return constraint_gate({table: audited[table]}, incoming, pending.near).collect()

        found = together({table: partial(audit, table) for table in audited})
        violations = [(r["table_name"], r["constraint_name"], r["violations"]) for rows in found.values() for r in rows]
    if violations and enforce_constraints:
        for table, constraint, count in violations:
            log.warning("constraint %s on %s: %d violations", constraint, table, count)
        raise LoadRefused(violations)
    pending.commit({"rows_submitted": {t: submitted[t] for t in batch}, "violations": len(violations)})
    schema = "table_name string, rows_submitted bigint"
    return spark.createDataFrame([(t, submitted[t]) for t in LOAD_ORDER if t in batch], schema)


def refresh_star_schema(
    spark: SparkSession, operational_root: str, star_root: str, buckets: int | None = None
) -> DataFrame:
    """Build or refresh the five dimensions and both facts from the committed operational tables.

    Surrogate keys are assigned to new natural keys only and attributes are
    overwritten; all tables are published together.  After the first refresh
    only the operational rows that have changed since the last one are looked
    up again, with the fact rows that depend on them.  Returns the row counts
    of the dimensions and the item-grain fact.
    """
    operational = read_committed(spark, operational_root)
    if not operational:
        operational = {t: empty_table(spark, t) for t in LOAD_ORDER}
    version = committed_version(spark, operational_root)
    previous = read_committed(spark, star_root)
    last = commit_record(spark, star_root)
    seen = last.get("operational_version") if last.get("operational_root") == operational_root else None
    pending = PendingVersion(spark, star_root, buckets)
    with temporary_copies(spark):
        changed = {table: changed_since(spark, operational_root, seen, table) for table in LOAD_ORDER}
        if any(rows is None for rows in changed.values()):
            changed = None
        else:
            # A row that changed twice counts once, as it is now.
            now = {table: null_safe_join(operational[table], rows, PRIMARY_KEYS[table], "left_semi") for table, rows in changed.items()}
            changed = together({table: partial(written, rows, f"changed-{table}") for table, rows in now.items()})
        source = operational if changed is None else changed

        def refresh(spec: DimensionSpec) -> DataFrame:
            keyed = assign_surrogate_keys(source[spec.source], previous.get(spec.table), spec.natural_key, spec.key_col)
            return pending.merge(spec.table, keyed, [spec.natural_key])

        added = together(
            {spec.table: partial(refresh, spec) for spec in DIMENSIONS}
            | {"dim_date": partial(pending.merge, "dim_date", date_rows(source["orders"]), ["date_key"])}
        )
        dims = {name: pending.read(name) for name in STAR_TABLES if name.startswith("dim_")}
        items, payments = operational["order_items"], operational["payments"]
        if changed is not None:
            moved = {table: null_safe_join(added[table], previous[table], columns, "left_anti") for table, columns in FACT_LOOKUPS.items()}
            items, payments = affected_rows(operational, changed, dims, moved)
        facts = {
            "fact_order_item": (fact_rows({**operational, "order_items": items}, dims), FACT_KEY),
            "fact_payment": (payment_rows({**operational, "payments": payments}, dims), PAYMENT_KEY),
        }

        def merge_fact(name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
            return pending.merge(name, written(rows, name) if name in previous else rows, key)

        together({name: partial(merge_fact, name, rows, key) for name, (rows, key) in facts.items()})
    pending.commit({"operational_root": operational_root, "operational_version": version})
    counts = [
        pending.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)
