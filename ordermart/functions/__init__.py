"""Column-level functions: text normalisation, numeric and timestamp parsing, money."""

from ordermart.functions.money import exact_mean, money, round_half_up, round_ratio
from ordermart.functions.numeric import coerce_integer, coerce_numeric
from ordermart.functions.temporal import coerce_timestamp, days_between, micros_between
from ordermart.functions.text import NULL_TOKENS, WHITESPACE, null_tokens_to_null, normalize_text

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "coerce_integer",
    "coerce_numeric",
    "coerce_timestamp",
    "days_between",
    "exact_mean",
    "micros_between",
    "money",
    "normalize_text",
    "null_tokens_to_null",
    "round_half_up",
    "round_ratio",
]
