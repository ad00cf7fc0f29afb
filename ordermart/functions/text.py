"""Text normalisation for raw delivery fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "no value" in the landing feeds, compared exactly
# and before any trimming.
NULL_TOKENS: tuple[str, ...] = ("NA", "N/A", "NULL", "null", "NaN", "None", "")

# Every Unicode white-space character (the characters for which Python's
# str.isspace() is true): tab, line feed, vertical tab, form feed, carriage
# return, the four information separators, space, next line, no-break space,
# ogham space mark, en quad through hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str) -> Column:
    """Null when the field is exactly one of NULL_TOKENS, else the field unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def normalize_text(c: Column | str) -> Column:
    """Null tokens become null; leading and trailing Unicode white space is removed.

    Case and inner characters are kept, so a field of only white space becomes
    ''.  Normalising twice equals normalising once, except for fields that
    trim to a null token (' NA ', '  '), which a second pass turns into null.
    """
    c = _col(c).cast("string")
    return F.when(~c.isin(*NULL_TOKENS), F.btrim(c, F.lit(WHITESPACE)))


def trimmed_match(c: Column | str, pattern: str, ending: str = "") -> Column:
    """The part of a field that matches the pattern, where nothing but white space and the ending is around it, else ''.

    For fields whose pattern excludes the null tokens: one pass over the text,
    where normalising first and testing afterwards would take several.  Most
    fields are the bare pattern, which is faster to test than to extract.
    """
    c = _col(c).cast("string")
    extracted = F.regexp_extract(c, f"^[{WHITESPACE}]*({pattern}){ending}[{WHITESPACE}]*$", 1)
    return F.when(c.rlike(rf"^(?:{pattern})\z"), c).otherwise(extracted)


# Longer than a packed id, so that no other text can be taken for one.
_UNPACKED = b"\0" * 17


def packed_id(c: Column | str) -> Column:
    """A text as bytes that differ where texts differ, in half the room for an id of 32 hex digits.

    For keys that are shuffled by the million.  A null becomes no bytes at all,
    so packed ids compare like null-safe keys.
    """
    c = _col(c)
    hex_digits = c.rlike(r"^[0-9a-f]{32}\z")
    return F.coalesce(F.when(hex_digits, F.unhex(c)), F.concat(F.lit(_UNPACKED), c.cast("binary")), F.lit(b""))


def unpacked_id(c: Column | str) -> Column:
    """The text that packed_id() was given."""
    c = _col(c)
    text = F.substring(c, len(_UNPACKED) + 1, 2**31 - 1).cast("string")
    return F.when(F.octet_length(c) == 16, F.lower(F.hex(c))).when(F.octet_length(c) > 0, text)
