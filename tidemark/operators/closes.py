"""Newest-row selection: latest balances and daily / weekly closes.

"Newest" is the greatest ``queried_at``, then the greatest ``id``.  It is
computed as a grouped ``max`` over a struct whose first fields are that
ordering key: Spark aggregates partially before the shuffle, so a series
however hot sends at most one row per input partition across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators._args import filter_wallet

GRAINS = {"day": "day_bucket", "week": "week_bucket"}


def newest_per_key(df: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """One row per ``keys``: the carried columns of its newest row."""
    order = ["queried_at", "id"]
    payload = [c for c in carry if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in order + payload]
    )


def closes(df: DataFrame, grain: str = "day", wallet: str | None = None) -> DataFrame:
    """Last row of each (wallet, symbol, bucket); the bucket is named ``bucket``.

    Symbols are case-sensitive and two contracts with one symbol form one
    series.  Buckets without rows get no row.
    """
    bucket = GRAINS[grain]
    src = filter_wallet(df, wallet)
    out = newest_per_key(
        src.withColumnRenamed(bucket, "bucket"),
        ["wallet", "symbol", "bucket"],
        ["token_address", "decimals", "balance"],
    )
    return out


def daily_balances(df: DataFrame, wallet: str | None = None) -> DataFrame:
    """Daily close of every wallet and symbol (UTC days)."""
    return closes(df, "day", wallet).select(
        F.col("bucket").alias("day"),
        "wallet", "token_address", "symbol", "decimals", "balance", "queried_at",
    )


def weekly_balances(df: DataFrame, wallet: str | None = None) -> DataFrame:
    """Weekly close of every wallet and symbol (UTC weeks starting Monday)."""
    return closes(df, "week", wallet).select(
        F.col("bucket").alias("week"),
        "wallet", "token_address", "symbol", "decimals", "balance", "queried_at",
    )


def keep_recent_buckets(closes_df: DataFrame, n: int, bucket: str = "bucket") -> DataFrame:
    """Keep each wallet's ``n`` newest non-empty buckets, across all its symbols.

    The count is per wallet, not per symbol and not a calendar range: a
    symbol that stopped reporting can drop out entirely, and the current,
    unfinished bucket counts.  Only the distinct (wallet, bucket) pairs are
    ranked, so the per-wallet window holds at most one row per bucket of the
    time span however many symbols a wallet has; the closes are then kept by
    a semi join on (wallet, bucket), which adaptive execution turns into a
    broadcast when the kept list is small.
    """
    buckets = closes_df.select("wallet", bucket).distinct()
    rank = F.dense_rank().over(Window.partitionBy("wallet").orderBy(F.desc(bucket)))
    kept = buckets.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")
    return closes_df.join(kept, ["wallet", bucket], "left_semi")


def recent_buckets(df: DataFrame, n: int = 7, wallet: str | None = None) -> DataFrame:
    """Daily closes restricted to each wallet's ``n`` newest non-empty days."""
    kept = keep_recent_buckets(closes(df, "day", wallet), n)
    return kept.select(
        F.col("bucket").alias("day"),
        "wallet", "token_address", "symbol", "decimals", "balance", "queried_at",
    )
