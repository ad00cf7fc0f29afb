"""State history: every state that a key has had, with the times between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.specs import DELIVERY_COLUMNS, DELIVERY_ORDER


def state_history(rows: DataFrame, key: str) -> DataFrame:
    """One row per state of each key, in delivery order.

    Neighbouring rows with equal values (null equals null) are one state; a
    value that returns later is a new one.  Returns key, state_number (from
    1), the other columns, valid_from (landing time of the state's first row)
    and valid_to (valid_from of the next state, null for the last).  Rows
    whose key is null or empty are dropped.
    """
    values = [c for c in rows.columns if c != key and c not in DELIVERY_COLUMNS]
    delivery = Window.partitionBy(key).orderBy(*DELIVERY_ORDER)
    state = F.struct(*values)
    return (
        rows.where(F.col(key).isNotNull() & (F.col(key) != ""))
        .withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(delivery)))
        .where("_changed")
        .select(
            key,
            F.row_number().over(delivery).cast("long").alias("state_number"),
            *values,
            F.col("landed_at").alias("valid_from"),
            F.lead("landed_at").over(delivery).alias("valid_to"),
        )
    )
