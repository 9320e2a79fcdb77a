"""Table maintenance: upgrading legacy history and retention.

Without a transactional table format nothing is rewritten in place: each job
writes its result to a new location, which the caller then adopts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.amounts import exact_decimal, scale_raw
from tidemark.functions.buckets import with_buckets
from tidemark.operators._args import time_range, utc
from tidemark.operators.history import downsample_history
from tidemark.schema import BALANCE, SNAPSHOT_COLUMNS
from tidemark.sources.writers import write_new


def scale_balances(df: DataFrame) -> DataFrame:
    """``raw_balance / 10^decimals`` exactly; null (``ok`` false) when it cannot be.

    ``raw_balance`` must be base-10 digits; results needing more than 19
    integer digits or 18 decimal places are null and the raw text is kept.
    """
    balance = scale_raw(F.col("raw_balance"), F.col("decimals"))
    return df.select("id", "raw_balance", "decimals", balance.alias("balance")).withColumn(
        "ok", F.col("balance").isNotNull()
    )


def upgrade_legacy(legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split legacy rows into upgraded snapshots and rejects.

    The balance text becomes ``decimal(37,18)`` only when it converts
    exactly; wallets are trimmed and lower-cased, token addresses
    lower-cased, and both UTC buckets are added.  Rejects keep every raw
    column plus a reason.  Repeated rows stay repeated.
    """
    parsed = legacy.withColumn("_balance", exact_decimal(F.col("balance")))
    good = with_buckets(
        parsed.filter(F.col("_balance").isNotNull()).select(
            "id", "queried_at",
            F.lower(F.btrim(F.col("wallet"), F.lit(" \t\r\n"))).alias("wallet"),
            F.lower(F.col("token_address")).alias("token_address"),
            "symbol", "decimals", "raw_balance",
            F.col("_balance").cast(BALANCE).alias("balance"),
        )
    ).select(*SNAPSHOT_COLUMNS)
    rejected = parsed.filter(F.col("_balance").isNull()).drop("_balance").withColumn(
        "reason", F.lit("balance_not_castable")
    )
    return good, rejected


def upgrade_legacy_table(legacy: DataFrame, out_path: str, rejects_path: str) -> None:
    """Write upgraded legacy rows (by ``day_bucket``) and rejects to new locations.

    Each of the two writes reads the legacy table once.
    """
    good, rejected = upgrade_legacy(legacy)
    write_new(good, out_path, partition_by=["day_bucket"])
    write_new(rejected, rejects_path)


def retention_purge(df: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows at or after ``as_of - days``; newer rows, even after ``as_of``, stay.

    The cutoff is also applied to ``day_bucket``, so a table partitioned by
    day reads only the partitions at or after the cutoff day.
    """
    cutoff = utc(as_of) - timedelta(days=days)
    return time_range(df, cutoff, None)


def retention_purge_table(df: DataFrame, as_of, out_path: str, days: int = 30) -> None:
    """Write the retained rows to a new location, partitioned by day."""
    write_new(retention_purge(df, as_of, days), out_path, partition_by=["day_bucket"])


def downsample_history_table(df: DataFrame, as_of, out_path: str, days: int = 30) -> None:
    """Write :func:`downsample_history` to a new location, partitioned by day."""
    write_new(downsample_history(df, as_of, days), out_path, partition_by=["day_bucket"])
