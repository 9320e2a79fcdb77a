"""Lookups and summaries over the snapshot table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators._args import filter_token, filter_wallet, time_range, utc
from tidemark.operators.closes import newest_per_key


def balance_history(df: DataFrame, wallet: str | None = None, symbol: str | None = None,
                    limit: int = 100) -> DataFrame:
    """Newest rows under optional exact filters, at most ``limit`` of them.

    The wallet matches in any case; the symbol exactly.  None or an empty
    string means no filter.  Ordered by ``queried_at`` then ``id``, both
    descending, which Spark runs as a per-partition top-k
    (TakeOrderedAndProject) rather than a full sort.
    """
    if isinstance(limit, bool) or not isinstance(limit, int) or limit <= 0:
        raise ValueError(f"limit must be a positive integer, got {limit!r}")
    out = filter_wallet(df, wallet)
    if symbol:
        out = out.filter(F.col("symbol") == F.lit(symbol))
    return (
        out.select("id", "queried_at", "wallet", "token_address", "symbol", "decimals", "balance")
        .orderBy(F.desc("queried_at"), F.desc("id"))
        .limit(limit)
    )


def latest_balance(df: DataFrame, wallet: str, token_address: str) -> DataFrame:
    """The single newest row of one wallet and token contract (or none)."""
    out = filter_token(filter_wallet(df, wallet), token_address)
    return (
        out.orderBy(F.desc("queried_at"), F.desc("id"))
        .limit(1)
        .select("queried_at", "balance", "symbol")
    )


def token_history(df: DataFrame, as_of, days: int = 7, wallet: str | None = None,
                  token_address: str | None = None, ordered: bool = True) -> DataFrame:
    """Every row in ``[as_of - days, as_of]``; newest first if ``ordered`` (a global sort)."""
    end = utc(as_of)
    out = time_range(filter_token(filter_wallet(df, wallet), token_address),
                     end - timedelta(days=days), end)
    out = out.select("id", "queried_at", "wallet", "token_address", "symbol", "balance")
    return out.orderBy(F.desc("queried_at"), F.desc("id")) if ordered else out


def wallet_slice(df: DataFrame, start, end, wallet: str | None = None, ordered: bool = True) -> DataFrame:
    """Every row in ``[start, end)``, not reduced to one per token; by symbol if ``ordered``."""
    out = time_range(filter_wallet(df, wallet), start, end, high_inclusive=False)
    out = out.select("id", "wallet", "symbol", "balance", "queried_at")
    return out.orderBy("symbol", "queried_at", "id") if ordered else out


def recent_records(df: DataFrame, as_of, lookback: timedelta = timedelta(hours=1),
                   ordered: bool = True) -> DataFrame:
    """All wallets' rows in ``[as_of - lookback, as_of]``; newest first if ``ordered``."""
    end = utc(as_of)
    out = time_range(df, end - lookback, end)
    out = out.select("id", "queried_at", "wallet", "symbol", "balance")
    return out.orderBy(F.desc("queried_at"), F.desc("id")) if ordered else out


def latest_balances(df: DataFrame, wallet: str | None = None, as_of=None) -> DataFrame:
    """Newest row of every (wallet, symbol) series.

    Over the whole table by default; with ``as_of``, the newest row at or
    before that instant (the balances as they stood then).
    """
    rows = time_range(filter_wallet(df, wallet), None, as_of)
    return newest_per_key(rows, ["wallet", "symbol"], ["token_address", "balance"]).select(
        "wallet", "symbol", "token_address", "balance", "queried_at")


def latest_by_token(df: DataFrame, wallet: str | None = None, as_of=None) -> DataFrame:
    """Newest row of every (wallet, token contract), optionally as of an instant."""
    rows = time_range(filter_wallet(df, wallet), None, as_of)
    return newest_per_key(rows, ["wallet", "token_address"], ["symbol", "balance"]).select(
        "wallet", "token_address", "symbol", "balance", "queried_at")


def list_wallets(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Distinct stored wallets, sorted unless ``ordered`` is false."""
    wallets = df.select("wallet").distinct()
    return wallets.orderBy("wallet") if ordered else wallets


def wallet_activity(df: DataFrame) -> DataFrame:
    """Per wallet: row count (repeats included), first and last poll time."""
    return df.groupBy("wallet").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("queried_at").alias("first_query"),
        F.max("queried_at").alias("last_query"),
    )


def _volume_rows(df: DataFrame, as_of, days: int) -> DataFrame:
    end = utc(as_of)
    return time_range(df, end - timedelta(days=days), end)


def daily_volume(df: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per UTC day in the window: rows and exact distinct wallets, newest first."""
    return (
        _volume_rows(df, as_of, days)
        .groupBy(F.col("day_bucket").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("wallet").alias("unique_wallets"),
        )
        .orderBy(F.desc("date"))
    )


def approx_daily_volume(df: DataFrame, as_of, days: int = 30, rsd: float = 0.02) -> DataFrame:
    """Like :func:`daily_volume`, with a HyperLogLog++ distinct-wallet estimate.

    The sketch is merged across partitions, so no day's wallets ever meet in
    one task; ``rsd`` is the relative standard error.
    """
    return (
        _volume_rows(df, as_of, days)
        .groupBy(F.col("day_bucket").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("wallet", rsd).alias("unique_wallets_approx"),
        )
        .orderBy(F.desc("date"))
    )
