"""Audits of the operational state: the constraint gate and revenue reconciliation.

Parquet tables cannot declare keys or checks, so the constraints of the
operational model are audited as a job: every constraint is a count of the
rows breaking it, computed with flag aggregates (one pass per table), a
key-count group-by for primary keys and anti-joins for foreign keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import packed_id
from ordermart.operators.conform import PRIMARY_KEYS, overflow_flags, source_dataset

NOT_NULL: dict[str, tuple[str, ...]] = {
    "customers": ("customer_unique_id", "customer_city", "customer_state"),
    "sellers": ("seller_city", "seller_state"),
    "locations": ("latitude", "longitude"),
    "orders": ("customer_id", "order_status", "order_purchase_timestamp"),
    "order_items": ("price", "freight_value"),
    "payments": ("payment_type", "payment_installments", "payment_value"),
    "reviews": ("review_score",),
}

# (child table, column, parent table, parent column); null values pass.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("reviews", "order_id", "orders", "order_id"),
)

# Check constraints as SQL conditions that mark a violating row; null passes.
CHECKS: dict[str, dict[str, str]] = {
    "order_items": {"price": "price < 0", "freight_value": "freight_value < 0"},
    "payments": {"payment_value": "payment_value < 0", "payment_installments": "payment_installments < 0"},
    "reviews": {"review_score": "NOT review_score BETWEEN 1 AND 5"},
}

STATE_COLUMNS = {"customers": "customer_state", "sellers": "seller_state", "locations": "state"}


def _violation_rows(table: str, flags: Mapping[str, Column], df: DataFrame) -> DataFrame | None:
    if not flags:
        return None
    counted = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in flags.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in flags)
    return counted.selectExpr(f"stack({len(flags)}, {stack}) as (constraint_name, violations)").select(
        F.lit(table).alias("table_name"), "constraint_name", "violations"
    )


def constraint_gate(
    tables: Mapping[str, DataFrame],
    incoming: Mapping[str, DataFrame] | None = None,
    parent_rows: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per table and constraint with violations: table_name, constraint_name, violations.

    tables: the merged operational state (conformed types).  After a merge into
    a state without violations it is enough to pass the rows that the merge
    added or replaced: nothing is deleted, so all others still hold.  Their
    parents then come from parent_rows, called with a table and the keys that
    are looked for; it may leave out rows with other keys.
    incoming: the processed tables that were conformed into it, by dataset
    name; non-null values that did not fit their target type are counted
    as `overflow:<column>`.  A load must not be published when any row is
    returned.
    """
    incoming = incoming or {}
    parts: list[DataFrame] = []
    for table, df in tables.items():
        flags: dict[str, Column] = {}
        for column in NOT_NULL.get(table, ()):
            flags[f"not_null:{column}"] = F.col(column).isNull()
        for column, broken in CHECKS.get(table, {}).items():
            flags[f"check:{column}"] = F.expr(broken)
        if table in STATE_COLUMNS:
            column = STATE_COLUMNS[table]
            flags[f"length:{column}"] = F.length(column) > 2
        row_flags = _violation_rows(table, flags, df)
        if row_flags is not None:
            parts.append(row_flags)

        key = list(PRIMARY_KEYS[table])
        null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
        texts = {name for name, kind in df.dtypes if kind == "string"}
        repeated = (
            df.where(~null_key).groupBy(*[packed_id(c) if c in texts else c for c in key]).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_repeated"))
        )
        nulls = df.agg(F.count_if(null_key).alias("_nulls"))
        pk = repeated.unionByName(nulls.withColumnRenamed("_nulls", "_repeated")).agg(
            F.sum("_repeated").cast("long").alias("violations")
        )
        parts.append(pk.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"), "violations"))

        source = incoming.get(source_dataset(table))
        if source is not None:
            renamed, over = overflow_flags(table, source)
            overflow = _violation_rows(table, {f"overflow:{c}": f for c, f in over.items()}, renamed)
            if overflow is not None:
                parts.append(overflow)

    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child not in tables or (parent_rows is None and parent not in tables):
            continue
        values = tables[child].where(F.col(column).isNotNull()).select(F.col(column).alias("_fk"))
        parents = parent_rows(parent, values.withColumnRenamed("_fk", parent_column)) if parent_rows else tables[parent]
        keys = parents.select(packed_id(parent_column).alias("_key"))
        rows_per_key = values.groupBy(packed_id("_fk").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        missing = rows_per_key.join(keys, "_key", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
        parts.append(
            missing.select(F.lit(child).alias("table_name"), F.lit(f"foreign_key:{column}").alias("constraint_name"), "violations")
        )
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


def reconcile_revenue(order_items: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing item count and revenue of the operational items with the fact.

    Both sides are reduced in one ungrouped aggregation over their union,
    so no join is needed.
    """
    revenue = (F.col("price") + F.col("freight_value"))
    both = order_items.select(F.lit(True).alias("_op"), revenue.alias("_rev")).unionByName(
        fact.select(F.lit(False).alias("_op"), revenue.alias("_rev"))
    )
    totals = both.agg(
        F.count_if(F.col("_op")).alias("operational_items"),
        F.count_if(~F.col("_op")).alias("fact_items"),
        F.round(F.sum(F.when(F.col("_op"), F.col("_rev"))), 2).cast("decimal(38,2)").alias("operational_revenue"),
        F.round(F.sum(F.when(~F.col("_op"), F.col("_rev"))), 2).cast("decimal(38,2)").alias("fact_revenue"),
    )
    return totals.withColumn(
        "matches",
        (F.col("operational_items") == F.col("fact_items"))
        & F.col("operational_revenue").eqNullSafe(F.col("fact_revenue")),
    )
