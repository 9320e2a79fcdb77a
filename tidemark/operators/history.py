"""Jobs over the whole snapshot history: movements, positions, quality, coverage."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.amounts import scale_raw
from tidemark.functions.buckets import utc_day, utc_week
from tidemark.operators._args import time_range, utc
from tidemark.operators.closes import daily_balances, newest_per_key
from tidemark.operators.watchlist import poll_plan
from tidemark.schema import BALANCE, SNAPSHOT_COLUMNS

SERIES = ["wallet", "token_address"]


def balance_changes(df: DataFrame) -> DataFrame:
    """Every snapshot whose balance differs from the one before in its series.

    A series is a wallet and token contract; of rows with one ``queried_at``, the
    greatest ``id`` counts. Rows are compared within a day, and a day's first row with
    the close before that day, so that a long series is spread over tasks.
    """
    rows = df.select(*SERIES, "symbol", "id", "queried_at", "balance",
                     utc_day(F.col("queried_at")).alias("day"))
    in_day = Window.partitionBy(*SERIES, "day").orderBy("queried_at", "id")
    days = Window.partitionBy(*SERIES).orderBy("day")
    opening = (newest_per_key(rows, [*SERIES, "day"], ["balance"])
               .select(*SERIES, "day", F.lag(F.struct("queried_at", "balance")).over(days).alias("opening")))
    polls = (rows.withColumn("next_at", F.lead("queried_at").over(in_day))
             .where("next_at is null or next_at != queried_at")
             .withColumn("before", F.lag(F.struct("queried_at", "balance")).over(in_day))
             .join(opening, [*SERIES, "day"])
             .withColumn("before", F.coalesce("before", "opening")))
    return polls.where("balance != before.balance").select(
        *SERIES, "symbol", F.col("before.queried_at").alias("previous_at"), F.col("queried_at").alias("changed_at"),
        F.col("before.balance").alias("previous_balance"), "balance",
        (F.col("balance") - F.col("before.balance")).alias("change"))


class Market(NamedTuple):
    """A lending market and the symbols of its supply and debt tokens (None: it has no such token)."""

    name: str
    supplied: str | None
    borrowed: str | None


def net_positions(df: DataFrame, markets: Iterable[Market]) -> DataFrame:
    """What each wallet supplied to each market minus what it borrowed, per day.

    There is a row for each UTC day with a snapshot of either symbol. The other
    symbol counts with its last close, however old, or 0 before its first.
    """
    sides = [(m.name, side, symbol) for m in markets
             for side, symbol in (("supplied", m.supplied), ("borrowed", m.borrowed)) if symbol]
    listed = df.sparkSession.createDataFrame(sides, "market string, side string, symbol string")
    closes = daily_balances(df.where(F.col("symbol").isin([s for _, _, s in sides])))
    until = Window.partitionBy("wallet", "market").orderBy("day")

    def known(side):
        return F.coalesce(F.last(side, ignorenulls=True).over(until), F.lit(0)).cast(BALANCE).alias(side)

    return (closes.join(F.broadcast(listed), "symbol").groupBy("wallet", "market", "day")
            .agg(*[F.max(F.when(F.col("side") == side, F.col("balance"))).alias(side) for side in ("supplied", "borrowed")])
            .select("wallet", "market", "day", known("supplied"), known("borrowed"))
            .withColumn("net", F.col("supplied") - F.col("borrowed")))


def downsample_history(df: DataFrame, as_of, days: int = 30) -> DataFrame:
    """All rows of the last ``days`` days and later; of older ones only each day's close.

    A close is the newest row of its wallet, contract, symbol and day, so reports on
    closes and latest balances stay the same.
    """
    cutoff = utc(as_of) - timedelta(days=days)
    group = [*SERIES, "symbol", "day_bucket"]
    closes = newest_per_key(df.where(F.col("day_bucket") <= F.lit(cutoff.date())), group, SNAPSHOT_COLUMNS)
    return time_range(df, cutoff).select(*SNAPSHOT_COLUMNS).unionByName(
        closes.where(F.col("queried_at") < F.lit(cutoff)).select(*SNAPSHOT_COLUMNS))


def watchlist_coverage(df: DataFrame, wallets: DataFrame, tokens: DataFrame, as_of) -> DataFrame:
    """Configured and stored pairs, with the last snapshot of each up to ``as_of``.

    A listed pair without ``last_seen`` was never stored; a pair that is not
    listed is stored but no longer polled.
    """
    seen = time_range(df, high=as_of).groupBy(*SERIES).agg(F.max("queried_at").alias("last_seen"))
    planned = poll_plan(wallets, tokens).select(*SERIES, F.lit(True).alias("listed"))
    return planned.join(seen, SERIES, "full").select(
        *SERIES, F.coalesce("listed", F.lit(False)).alias("listed"), "last_seen")


def audit_snapshots(df: DataFrame) -> DataFrame:
    """(id, problem) for each rule that a stored snapshot breaks.

    ``bad_wallet``, ``bad_balance``, ``bad_day`` and ``bad_week`` concern the row alone.
    A ``repeat`` has the wallet, contract, time and balance of a row with a smaller
    id; rows in ``conflict`` differ in balance only. ``df`` is the table as stored.
    """
    exact = F.col("decimals").between(0, 255) & (
        scale_raw(F.col("raw_balance"), F.col("decimals")) == F.col("balance"))
    day = utc_day(F.col("queried_at"))
    alone = df.select("id", F.explode(F.array_compact(F.array(
        F.when(~F.col("wallet").rlike(r"\A0x[0-9a-f]{40}\z"), "bad_wallet"),
        F.when(~F.coalesce(exact, F.lit(False)), "bad_balance"),
        F.when(F.col("day_bucket") != day, "bad_day"),
        F.when(F.col("week_bucket") != utc_week(day), "bad_week")))).alias("problem"))

    # A sample has few rows, so windows over one stay small whatever the size of a wallet: one shuffle.
    sample = Window.partitionBy("wallet", "token_address", "queried_at")
    rows = df.select("id", F.lower("wallet").alias("wallet"), F.lower("token_address").alias("token_address"),
                     "queried_at", "balance")
    first = F.min("id").over(Window.partitionBy("wallet", "token_address", "queried_at", "balance"))
    among = (rows.withColumn("differ", F.min("balance").over(sample) != F.max("balance").over(sample))
             .withColumn("first", first).select("id", F.explode(F.array_compact(F.array(
                 F.when(F.col("id") > F.col("first"), "repeat"), F.when(F.col("differ"), "conflict")))).alias("problem")))
    return alone.unionByName(among)
