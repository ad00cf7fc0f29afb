"""Comparison of two versions of a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: keys added, removed, changed (any other column differs) and unchanged.

    Both tables have the same columns, and keys are unique and not null in
    each.  Null equals null.
    """
    values = [c for c in new.columns if c not in keys]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(F.lit(True).alias("_there"), *values).alias(name))

    both = side(old, "_old").join(side(new, "_new"), list(keys), "full")
    there = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    same = F.col("_old").eqNullSafe(F.col("_new"))
    return both.agg(
        F.count_if(F.col("_old").isNull()).alias("added"),
        F.count_if(F.col("_new").isNull()).alias("removed"),
        F.count_if(there & ~same).alias("changed"),
        F.count_if(there & same).alias("unchanged"),
    )
