"""Column expressions shared by the operators.  All run inside the JVM."""

from tidemark.functions.addresses import (
    canonical_address,
    canonical_address_arg,
    is_valid_address,
)
from tidemark.functions.amounts import exact_decimal, plain_decimal_text, scale_raw
from tidemark.functions.buckets import utc_day, utc_week, with_buckets
from tidemark.functions.metrics import apy, change_percent, daily_avg_change, rfc3339_utc

__all__ = [
    "apy",
    "canonical_address",
    "canonical_address_arg",
    "change_percent",
    "daily_avg_change",
    "exact_decimal",
    "is_valid_address",
    "plain_decimal_text",
    "rfc3339_utc",
    "scale_raw",
    "utc_day",
    "utc_week",
    "with_buckets",
]
