"""Exact money arithmetic and rounding, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import _col


def money(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """A double amount as decimal(precision, scale), rounded half away from zero.

    The conversion starts from the shortest decimal text of the double, so
    149.9 becomes 149.90 exactly; a value that does not fit is null.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def round_half_up(c: Column | str, scale: int = 2, precision: int = 38) -> Column:
    """Round an exact decimal half away from zero and fix its type."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def round_ratio(numerator: Column, denominator: Column, scale: int = 2, precision: int = 38) -> Column:
    """numerator / denominator rounded half away from zero to `scale` places, exactly.

    Both arguments are whole numbers (longs or scale-0 decimals) and the
    denominator is positive; the result is null when it is 0 or null.  The
    rounding is done in integer arithmetic, so no intermediate rounding of
    the quotient can move a value across a half.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    unit = 10**scale
    twice = F.abs(n) * F.lit(2 * unit) + d
    step = d * F.lit(2)
    units = ((twice - F.pmod(twice, step)) / step).cast("decimal(38,0)")
    signed = F.when(n < 0, -units).otherwise(units)
    value = (signed / F.lit(unit)).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value)


def exact_mean(total: Column, count: Column, total_scale: int = 0, scale: int = 2, precision: int = 38) -> Column:
    """total / count rounded half away from zero, from the exact values.

    total is an exact sum with `total_scale` decimal places (0 for integer
    sums, 2 for money) and count a row count; null when count is 0.
    """
    whole = (total * F.lit(10**total_scale)).cast("decimal(38,0)")
    return round_ratio(whole, count.cast("decimal(38,0)") * F.lit(10**total_scale), scale, precision)


def sum_any_order(c: Column | str) -> Column:
    """The sum of doubles as a double, the same in whatever order Spark adds them up.

    Amounts below 10^15 are added as exact decimals; sums of larger ones are
    added to that at the end, and may differ in the last digits.
    """
    c = _col(c)
    exact = F.when(F.abs(c) < 1e15, c.cast("decimal(38,12)"))
    large = F.sum(F.when(exact.isNull(), c))
    small = F.sum(exact).cast("double")
    return F.when(large.isNull(), small).otherwise(F.coalesce(small, F.lit(0.0)) + large)
