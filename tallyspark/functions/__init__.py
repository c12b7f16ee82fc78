"""Column expressions shared by all jobs (tokens, labels, numbers, dates)."""

from tallyspark.functions.dates import month_start, next_month_start_utc, parse_date_label
from tallyspark.functions.labels import (
    COUNTRY_PATTERN,
    canonical_label,
    is_country_label,
    mentions_market,
    split_label,
)
from tallyspark.functions.numbers import euro_text, is_decimal_text, parse_decimal
from tallyspark.functions.tokens import NULL_TOKENS, null_if_token

__all__ = [
    "COUNTRY_PATTERN",
    "NULL_TOKENS",
    "canonical_label",
    "euro_text",
    "is_country_label",
    "is_decimal_text",
    "mentions_market",
    "month_start",
    "next_month_start_utc",
    "null_if_token",
    "parse_date_label",
    "parse_decimal",
    "split_label",
]
