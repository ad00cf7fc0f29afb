"""Parsing of numeric text into doubles and 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import WHITESPACE, _col, trimmed_match

# A plain decimal number: optional sign, digits with an optional fractional
# part (a leading or trailing point is allowed), optional exponent.
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_INFINITE = float("inf")


def coerce_numeric(c: Column | str) -> Column:
    """The double nearest to a plain decimal, else null.

    The field is normalised first.  Anything that is not a plain decimal is
    null: null tokens, '', inf, NaN, 1d, 12,50, thousands separators.  A
    decimal too large for a double is null as well.
    """
    parsed = trimmed_match(c, PLAIN_DECIMAL).try_cast("double")
    return F.nullif(F.nullif(parsed, F.lit(_INFINITE)), F.lit(-_INFINITE))


def _other_whole_number(c: Column | str) -> Column:
    """The integer written with an exponent or without digits before the point, if its value is whole.

    Each part is taken from the field itself: few fields get here, but the
    expression is part of the code generated for every integer column, and the
    JVM only interprets methods that grow too long.
    """
    c = _col(c).cast("string")
    zero = F.regexp_extract(c, rf"^[{WHITESPACE}]*[+-]?(0+\.?0*|\.0+)(?:[eE][+-]?[0-9]+)?[{WHITESPACE}]*$", 1) != ""
    decimals = F.length(F.regexp_extract(c, r"\.([0-9]*[1-9])", 1))
    zeros = F.length(F.regexp_extract(c, r"^[^0-9.]*[0-9]*?[1-9](0*)(?:\.0*)?(?:[^0-9.]|$)", 1))
    exponent = F.regexp_extract(F.concat(c, F.lit("e0")), r"[eE]([+-]?[0-9]+)", 1).try_cast("int")
    text = F.regexp_extract(c, rf"^[{WHITESPACE}]*({PLAIN_DECIMAL})[{WHITESPACE}]*$", 1)
    whole = text.try_cast("decimal(38,0)").try_cast("long")
    return F.when(zero, F.lit(0).cast("long")).when(decimals - zeros <= exponent, whole)


def coerce_integer(c: Column | str) -> Column:
    """A 64-bit integer when the field is a plain decimal with a whole value, else null.

    1.0 is 1, ' 7 ' is 7, 01310 is 1310, 1e2 is 100; 1.5, 1e-20, x, inf and ''
    are null, as is a whole value outside the 64-bit range.  The decision is
    made on the digits, not on a rounded number.
    """
    digits = trimmed_match(c, r"[+-]?[0-9]+", r"\.?0*")
    return F.coalesce(digits.try_cast("long"), _other_whole_number(c))
