"""Argument checks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.addresses import canonical_address_arg


def check_range(name: str, value, low: int, high: int) -> int:
    """Reject a count outside ``low..high`` (or not an integer) with ValueError."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if not low <= value <= high:
        raise ValueError(f"{name} must be between {low} and {high}, got {value}")
    return value


def filter_wallet(df: DataFrame, wallet: str | None) -> DataFrame:
    """Keep one wallet's rows (any case and spacing); None or blank keeps all."""
    w = canonical_address_arg(wallet)
    return df if w is None else df.filter(F.col("wallet") == F.lit(w))


def filter_token(df: DataFrame, token_address: str | None) -> DataFrame:
    t = canonical_address_arg(token_address)
    return df if t is None else df.filter(F.col("token_address") == F.lit(t))


def utc(moment):
    """A timezone-aware UTC datetime; naive input is taken as UTC."""
    from datetime import datetime, timezone

    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def time_range(df: DataFrame, low=None, high=None, low_inclusive=True,
               high_inclusive=True) -> DataFrame:
    """Filter ``queried_at`` to a range, with a matching ``day_bucket`` bound.

    The bucket bound lets a table partitioned by ``day_bucket`` skip whole
    partitions; the ``queried_at`` bound is pushed into the Parquet scan.
    """
    ts = F.col("queried_at")
    out = df
    if low is not None:
        lo = utc(low)
        out = out.filter(ts >= F.lit(lo) if low_inclusive else ts > F.lit(lo))
        if "day_bucket" in df.columns:
            out = out.filter(F.col("day_bucket") >= F.lit(lo.date()))
    if high is not None:
        hi = utc(high)
        out = out.filter(ts <= F.lit(hi) if high_inclusive else ts < F.lit(hi))
        if "day_bucket" in df.columns:
            out = out.filter(F.col("day_bucket") <= F.lit(hi.date()))
    return out
