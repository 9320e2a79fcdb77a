"""Balances at many past instants at once: an as-of join with a table of times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.buckets import utc_day
from tidemark.operators.closes import newest_per_key
from tidemark.schema import CHANGE

SERIES = ["wallet", "token_address"]


def balances_at(df: DataFrame, asked: DataFrame, at: str = "at") -> DataFrame:
    """``asked`` with ``found``: the newest snapshot of its pair at or before its time.

    ``asked`` has ``wallet`` and ``token_address`` as stored, the time in the column
    ``at`` and any others; every row of it is returned. ``found`` is a struct of
    ``queried_at``, ``id``, ``symbol`` and ``balance``, however old, and null where the pair
    has no such snapshot or the time is null. Newest is the greatest ``queried_at``,
    then the greatest ``id``.

    Times are merged with the snapshots of their day, and a day's early times with the
    last close before it, so that a long series is spread over tasks.
    """
    row = F.struct("queried_at", "id", "symbol", "balance")
    rows = df.select(*SERIES, utc_day(F.col("queried_at")).alias("_day"), F.col("queried_at").alias("_time"),
                     F.col("id").alias("_id"), row.alias("_row"))
    times = asked.select(*SERIES, utc_day(F.col(at)).alias("_day"), F.col(at).alias("_time"),
                         F.struct(*asked.columns).alias("_asked"))
    merged = rows.unionByName(times, allowMissingColumns=True)
    # A time comes after all snapshots of the same instant.
    until = (Window.partitionBy(*SERIES, "_day").orderBy("_time", F.col("_asked").isNotNull(), "_id")
             .rowsBetween(Window.unboundedPreceding, 0))
    in_day = merged.withColumn("_found", F.last("_row", ignorenulls=True).over(until)).where("_asked is not null")

    closes = newest_per_key(df.withColumn("_day", utc_day(F.col("queried_at"))), [*SERIES, "_day"], ["symbol", "balance"])
    before = Window.partitionBy(*SERIES).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (times.select(*SERIES, "_day").distinct()
               .join(closes.select(*SERIES, "_day", row.alias("_close")), [*SERIES, "_day"], "full")
               .select(*SERIES, "_day", F.last("_close", ignorenulls=True).over(before).alias("_carried"))
               .where("_carried is not null"))
    return in_day.join(carried, [*SERIES, "_day"], "left").select(
        "_asked.*", F.when(F.col("_time").isNotNull(), F.coalesce("_found", "_carried")).alias("found"))


def rolling_change(df: DataFrame, lag: timedelta = timedelta(hours=24)) -> DataFrame:
    """How far the balance of every snapshot moved from the one ``lag`` before.

    The earlier one is the newest of the pair at or before that time, however old;
    snapshots without one give no row.
    """
    asked = df.select("id", *SERIES, "symbol", "queried_at", "balance", (F.col("queried_at") - lag).alias("at"))
    return balances_at(df, asked).where("found is not null").select(
        "id", *SERIES, "symbol", "queried_at", "balance", F.col("found.queried_at").alias("previous_at"),
        F.col("found.balance").alias("previous_balance"),
        (F.col("balance") - F.col("found.balance")).cast(CHANGE).alias("change"))
