"""Join helpers: null-safe key joins and membership flags."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.sinks.working import written

#: Lookups with no more rows than this are sent to every executor: a few hundred MB at most.
MOST_SENT = 2_000_000


def sent_if_few(lookup: DataFrame) -> DataFrame:
    """A lookup of a few columns, sent to the rows that are joined with it unless it has more than MOST_SENT rows.

    The rows then need no shuffle, and a value that many of them share does
    not gather them in one task.  Larger lookups are joined as Spark sees fit.
    """
    return F.broadcast(lookup) if lookup.count() <= MOST_SENT else lookup


def exceptions(keys: DataFrame, purpose: str) -> DataFrame:
    """The keys of the rows that break a rule, ready to be looked up from a table of any size.

    They are few where the data is sound.
    """
    return sent_if_few(written(keys, purpose))


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Equality of each (left column, right column) pair where null equals null.

    Spark still plans this as an equi-join on the keys.
    """
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def null_safe_join(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """A left_semi or left_anti join on columns of the same names, where null equals null."""
    other = right.select(*[F.col(c).alias(f"_right_{i}") for i, c in enumerate(columns)])
    return left.join(other, null_safe_condition(left, other, [(c, f"_right_{i}") for i, c in enumerate(columns)]), how)


def flag_matches(
    df: DataFrame,
    keys: DataFrame,
    pairs: Sequence[tuple[str, str]],
    flag: str,
    null_safe: bool = False,
) -> DataFrame:
    """Adds a non-null boolean `flag`: true when the row's key occurs among `keys`.

    `keys` must hold each key at most once (it is a key set, so the join
    cannot multiply rows).  Its key columns are renamed apart before the
    join, so any column names can be matched.
    """
    renamed = keys.select(*[F.col(rc).alias(f"_key_{i}") for i, (_, rc) in enumerate(pairs)]).withColumn(
        "_key_hit", F.lit(True)
    )
    inner_pairs = [(lc, f"_key_{i}") for i, (lc, _) in enumerate(pairs)]
    if null_safe:
        condition = null_safe_condition(df, renamed, inner_pairs)
    else:
        condition = reduce(lambda a, b: a & b, [df[lc] == renamed[rc] for lc, rc in inner_pairs])
    joined = df.join(renamed, condition, "left")
    return joined.withColumn(flag, F.coalesce(F.col("_key_hit"), F.lit(False))).drop(
        "_key_hit", *[rc for _, rc in inner_pairs]
    )
