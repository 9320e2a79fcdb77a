"""Change, yield and APY reports over daily and weekly closes.

All reports share one shape: closes -> keep each wallet's newest N buckets
-> compare within each (wallet, symbol) series.  Closes are bounded by the
time span (one row per series and bucket), so the per-wallet window after
the first aggregation is cheap even for a wallet holding a large share of
the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.metrics import apy, change_percent, daily_avg_change
from tidemark.operators._args import check_range
from tidemark.operators.closes import closes, keep_recent_buckets
from tidemark.schema import BALANCE, CHANGE


def _ends(kept: DataFrame) -> DataFrame:
    """Oldest and newest kept close of every (wallet, symbol), with a count."""
    return kept.groupBy("wallet", "symbol").agg(
        F.min(F.struct("bucket", "balance")).alias("first"),
        F.max(F.struct("bucket", "balance", "token_address")).alias("last"),
        F.count(F.lit(1)).alias("closes"),
    )


def _closes(df: DataFrame | None, grain: str, wallet: str | None,
            given: DataFrame | None) -> DataFrame:
    """Closes with a ``bucket`` column: computed from ``df`` unless given."""
    if given is not None:
        return given
    return closes(df, grain, wallet)


def daily_report(df: DataFrame | None, days: int = 31, wallet: str | None = None,
                 day_closes: DataFrame | None = None) -> DataFrame:
    """Each daily close against the series' previous kept close.

    Buckets are trimmed first (each wallet's ``days`` newest non-empty days),
    then every close is paired with the previous kept close of its series,
    however many days earlier.  The APY exponent is always 365: gaps are
    ignored, as the daily rate is taken per close.
    """
    check_range("days", days, 2, 365)
    kept = keep_recent_buckets(_closes(df, "day", wallet, day_closes), days)
    series = Window.partitionBy("wallet", "symbol").orderBy("bucket")
    paired = kept.withColumn("_prev", F.lag(F.struct("balance")).over(series)).filter(
        F.col("_prev").isNotNull()
    )
    cur = F.col("balance")
    prev = F.col("_prev.balance")
    change = (cur - prev).cast(CHANGE)
    return paired.select(
        "wallet",
        "symbol",
        "token_address",
        F.col("bucket").alias("day"),
        cur.cast(BALANCE).alias("current_balance"),
        prev.cast(BALANCE).alias("previous_balance"),
        change.alias("change"),
        change_percent(change, prev).alias("change_percent"),
        apy(change, prev, 1.0).alias("apy"),
    )


def weekly_report(df: DataFrame | None, weeks: int = 2, wallet: str | None = None,
                  week_closes: DataFrame | None = None) -> DataFrame:
    """Newest against oldest weekly close within each wallet's last ``weeks``.

    Weeks in between are ignored.  The daily average and APY use the actual
    days between the two bucket starts.  A series with one kept close gets a
    row whose previous balance, change and rates are all 0.
    """
    check_range("weeks", weeks, 2, 52)
    ends = _ends(keep_recent_buckets(_closes(df, "week", wallet, week_closes), weeks))
    single = F.col("closes") == 1
    cur = F.col("last.balance")
    prev = F.when(single, F.lit(0).cast(BALANCE)).otherwise(F.col("first.balance"))
    change = F.when(single, F.lit(0).cast(CHANGE)).otherwise((cur - prev).cast(CHANGE))
    span = F.datediff(F.col("last.bucket"), F.col("first.bucket"))
    return ends.select(
        "wallet",
        "symbol",
        F.col("last.token_address").alias("token_address"),
        F.col("first.bucket").alias("week_start"),
        F.date_add(F.col("last.bucket"), 7).alias("week_end"),
        cur.cast(BALANCE).alias("current_balance"),
        prev.cast(BALANCE).alias("previous_balance"),
        change.alias("change"),
        change_percent(change, prev).alias("change_percent"),
        daily_avg_change(change, span).alias("daily_avg_change"),
        apy(change, prev, span).alias("apy"),
    )


def weekly_report_history(df: DataFrame | None, weeks: int = 8, wallet: str | None = None,
                          week_closes: DataFrame | None = None) -> DataFrame:
    """Each weekly close against the series' previous kept weekly close.

    The week-over-week twin of :func:`daily_report`: buckets are trimmed to
    each wallet's ``weeks`` newest non-empty weeks first, then closes are
    paired.  The APY exponent uses the actual days between the two bucket
    starts, so a skipped week counts as 14 days.
    """
    check_range("weeks", weeks, 2, 52)
    kept = keep_recent_buckets(_closes(df, "week", wallet, week_closes), weeks)
    series = Window.partitionBy("wallet", "symbol").orderBy("bucket")
    paired = kept.withColumn(
        "_prev", F.lag(F.struct("bucket", "balance")).over(series)
    ).filter(F.col("_prev").isNotNull())
    cur = F.col("balance")
    prev = F.col("_prev.balance")
    change = (cur - prev).cast(CHANGE)
    span = F.datediff(F.col("bucket"), F.col("_prev.bucket"))
    return paired.select(
        "wallet",
        "symbol",
        "token_address",
        F.col("bucket").alias("week"),
        F.col("_prev.bucket").alias("previous_week"),
        cur.cast(BALANCE).alias("current_balance"),
        prev.cast(BALANCE).alias("previous_balance"),
        change.alias("change"),
        change_percent(change, prev).alias("change_percent"),
        daily_avg_change(change, span).alias("daily_avg_change"),
        apy(change, prev, span).alias("apy"),
    )


def _period_yield(df: DataFrame | None, grain: str, n: int, wallet: str | None,
                  given: DataFrame | None = None) -> DataFrame:
    ends = _ends(keep_recent_buckets(_closes(df, grain, wallet, given), n)).filter(
        F.col("closes") >= 2
    )
    start = F.col("first.balance")
    end = F.col("last.balance")
    change = (end - start).cast(CHANGE)
    to_date = F.col("last.bucket")
    if grain == "week":
        to_date = F.date_add(to_date, 7)
    return ends.select(
        "wallet",
        "symbol",
        F.col("last.token_address").alias("token_address"),
        F.col("first.bucket").alias("from_date"),
        to_date.alias("to_date"),
        start.cast(BALANCE).alias("start_balance"),
        end.cast(BALANCE).alias("end_balance"),
        change.alias("change"),
        change_percent(change, start).alias("change_percent"),
    )


def daily_yield(df: DataFrame | None, days: int = 31, wallet: str | None = None,
                day_closes: DataFrame | None = None) -> DataFrame:
    """Balance change between the oldest and newest kept daily close.

    Yield is raw balance change, so transfers in and out count.  Series with
    fewer than two kept closes get no row.
    """
    check_range("days", days, 2, 365)
    return _period_yield(df, "day", days, wallet, day_closes)


def weekly_yield(df: DataFrame | None, weeks: int = 8, wallet: str | None = None,
                 week_closes: DataFrame | None = None) -> DataFrame:
    """The same over weekly closes; ``to_date`` is the newest week's end."""
    check_range("weeks", weeks, 2, 52)
    return _period_yield(df, "week", weeks, wallet, week_closes)


def report_yield(report: DataFrame, date_col: str) -> DataFrame:
    """Roll a daily or weekly report up to one period yield per series.

    Start is the previous balance of the oldest report row, end the current
    balance of the newest; the dates are those rows' ``date_col``.  For a
    daily report this starts one close later than :func:`daily_yield`; for a
    weekly report both dates are its ``week_start`` and a one-close series
    starts from 0.
    """
    agg = report.groupBy("wallet", "symbol").agg(
        F.min(F.struct(F.col(date_col).alias("d"), F.col("previous_balance").alias("b"))).alias("o"),
        F.max(F.struct(F.col(date_col).alias("d"), F.col("current_balance").alias("b"))).alias("n"),
    )
    start = F.col("o.b")
    end = F.col("n.b")
    change = (end - start).cast(CHANGE)
    return agg.select(
        "wallet",
        "symbol",
        F.col("o.d").alias("from_date"),
        F.col("n.d").alias("to_date"),
        start.cast(BALANCE).alias("start_balance"),
        end.cast(BALANCE).alias("end_balance"),
        change.alias("change"),
        change_percent(change, start).alias("change_percent"),
    )


def balance_series(closes_df: DataFrame, date_col: str) -> DataFrame:
    """Chart points: per series, ascending ``(x = bucket, y = balance)`` pairs.

    One point per close, so a series holds at most one point per bucket of
    the time span, whatever the raw row count.
    """
    point = F.struct(
        F.col(date_col).alias("x"), F.col("balance").cast("double").alias("y")
    )
    return closes_df.groupBy("wallet", "symbol").agg(
        F.array_sort(F.collect_list(point)).alias("points")
    )
