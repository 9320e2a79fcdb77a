"""The whole wallet page for every wallet in one run.

Daily closes are computed once and checkpointed into the shared checkpoint
folder (so a lost executor does not lose them and no cache is left behind in
a long-running session); weekly closes and latest
balances are derived from them (the newest row of a week or of all time is
the close of its newest day), so the raw table is scanned and shuffled once.
Every later step works on per-series data bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.buckets import utc_week
from tidemark.operators.closes import closes, newest_per_key
from tidemark.operators.reports import (
    balance_series,
    daily_report,
    daily_yield,
    report_yield,
    weekly_report,
    weekly_yield,
)

_CARRY = ["token_address", "decimals", "balance"]


def wallet_overview(df: DataFrame, days: int = 31, report_weeks: int = 2,
                    yield_weeks: int = 8, wallet: str | None = None) -> DataFrame:
    """One row per (wallet, symbol) with everything the wallet page shows.

    Columns: the latest balance (``token_address``, ``balance``,
    ``queried_at``), chart series of daily and weekly closes, the daily
    report rows (newest first), the weekly report, daily and weekly period
    yields and both report roll-ups.  Missing parts are null.
    """
    day = closes(df, "day", wallet).checkpoint(eager=True)
    week = newest_per_key(
        day.withColumn("bucket", utc_week(F.col("bucket"))),
        ["wallet", "symbol", "bucket"], _CARRY,
    )
    latest = newest_per_key(day, ["wallet", "symbol"], _CARRY).select(
        "wallet", "symbol", "token_address", "balance", "queried_at"
    )

    def packed(frame: DataFrame, name: str) -> DataFrame:
        rest = [c for c in frame.columns if c not in ("wallet", "symbol")]
        return frame.select("wallet", "symbol", F.struct(*rest).alias(name))

    d_report = daily_report(None, days, day_closes=day)
    d_rows = d_report.groupBy("wallet", "symbol").agg(
        F.sort_array(F.collect_list(F.struct(
            "day", "current_balance", "previous_balance", "change",
            "change_percent", "apy", "token_address")), asc=False).alias("daily_report")
    )
    w_report = weekly_report(None, report_weeks, week_closes=week)
    parts = [
        balance_series(day, "bucket").withColumnRenamed("points", "daily_points"),
        balance_series(week, "bucket").withColumnRenamed("points", "weekly_points"),
        d_rows,
        packed(w_report, "weekly_report"),
        packed(daily_yield(None, days, day_closes=day), "daily_yield"),
        packed(weekly_yield(None, yield_weeks, week_closes=week), "weekly_yield"),
        packed(report_yield(d_report, "day"), "daily_report_yield"),
        packed(report_yield(w_report, "week_start"), "weekly_report_yield"),
    ]
    out = latest
    for part in parts:
        out = out.join(part, ["wallet", "symbol"], "left")
    return out
