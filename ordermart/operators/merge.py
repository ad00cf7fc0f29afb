"""Key-based merges of a batch into a table: the upsert of the operational and star tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.specs import DELIVERY_ORDER


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """One row per key: the row that comes last in `order` (delivery order by default).

    Uses max_by over a struct of the row, a partial aggregation, so a key
    with very many rows is combined on the map side instead of in one task.
    Rows with equal order values are exact copies by the landing promise.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def upsert_by_key(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge a batch into a target by key.

    New keys are inserted; a matched key takes the batch's row, every
    non-key column replaced, nulls included; target rows whose key the batch
    lacks stay as they are.  Nothing is deleted.  The batch must hold each
    key at most once (see latest_per_key).  Merging the same batch again
    changes nothing; merging an empty batch returns the target.
    """
    key = list(key)
    kept = target.join(batch.select(*key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
