"""UTC day and week buckets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_week(day: Column) -> Column:
    """Monday on or before a date (weeks start Monday)."""
    return F.trunc(day, "week")


def with_buckets(df: DataFrame, ts: str = "queried_at") -> DataFrame:
    """Add ``day_bucket`` (UTC date) and ``week_bucket`` (its Monday)."""
    return df.withColumn("day_bucket", utc_day(F.col(ts))).withColumn(
        "week_bucket", utc_week(F.col("day_bucket"))
    )
