"""Timestamp parsing and wall-clock durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import _col, trimmed_match

# ISO date, optionally followed by one space or T and a time of day with an
# optional fraction of one to six digits.
ISO_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?"

MICROS_PER_DAY = 86_400_000_000


def coerce_timestamp(c: Column | str) -> Column:
    """Wall-clock timestamp without time zone, parsed row by row; else null.

    Accepts YYYY-MM-DD with an optional ' HH:MM:SS' or 'THH:MM:SS' and an
    optional fraction of up to six digits; a date alone means midnight.
    Impossible dates or times (30 February, hour 25), day-first forms, tokens
    and blanks are null.
    """
    return trimmed_match(c, ISO_TIMESTAMP).try_cast("timestamp_ntz")


def _micros_of_day(c: Column) -> Column:
    """Microseconds since midnight by the clock."""
    seconds = F.hour(c) * 3600 + F.minute(c) * 60
    return seconds.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from start to end as a long; negative when end is earlier."""
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * MICROS_PER_DAY + _micros_of_day(end) - _micros_of_day(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from start to end (wall clock, no zone or daylight saving)."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))
