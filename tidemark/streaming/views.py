"""Live views over a snapshot stream: latest balances, closes, daily volume."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.buckets import utc_day
from tidemark.operators.closes import newest_per_key
from tidemark.streaming.changelog import changelog_writer, current_view, fold_changelog, read_changelog

LATEST_DDL = ("wallet string, symbol string, token_address string, "
              "balance decimal(37,18), queried_at timestamp, id bigint")
CLOSE_DDL = ("wallet string, symbol string, bucket date, token_address string, "
             "decimals smallint, balance decimal(37,18), queried_at timestamp, id bigint")
VOLUME_DDL = "date date, wallet string, records bigint"

LATEST_KEYS = ["wallet", "symbol"]
CLOSE_KEYS = ["wallet", "symbol", "bucket"]
VOLUME_KEYS = ["date", "wallet"]


def _lower(stream: DataFrame) -> DataFrame:
    return stream.withColumn("wallet", F.lower("wallet")).withColumn(
        "token_address", F.lower("token_address")
    )


def _start(updates: DataFrame, out_path: str, checkpoint: str, name: str,
           interval: str | None, schema_ddl: str, newest: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    def fold(spark: SparkSession, before: int) -> None:
        fold_changelog(spark, out_path, schema_ddl, newest, before)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(out_path, fold))
        .queryName(name)
    )
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def stream_latest(stream: DataFrame, out_path: str, checkpoint: str,
                  interval: str | None = None) -> StreamingQuery:
    """Keep every (wallet, symbol)'s newest balance current.

    The state per series is the max of (queried_at, id, ...), so an older
    sample arriving late never replaces a newer one.  Only changed series are
    written per micro-batch.
    """
    best = F.max(F.struct("queried_at", "id", "token_address", "balance")).alias("b")
    updates = _lower(stream).groupBy("wallet", "symbol").agg(best).select(
        "wallet", "symbol", F.col("b.token_address").alias("token_address"),
        F.col("b.balance").alias("balance"), F.col("b.queried_at").alias("queried_at"),
        F.col("b.id").alias("id"),
    )
    return _start(updates, out_path, checkpoint, "latest_balances", interval, LATEST_DDL,
                  lambda changes: newest_change(changes, LATEST_KEYS))


def newest_change(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the emitted row with the greatest (queried_at, id).

    Spark may still aggregate a row behind the watermark after it dropped
    that window's state; such a row is then emitted alone.  Taking the
    newest sample over all emitted changes (rather than the latest batch)
    keeps an older late row from replacing a newer close.
    """
    carry = [c for c in changes.columns if c not in keys and c != "batch_id"]
    return newest_per_key(changes, keys, carry)


def latest_view(spark: SparkSession, out_path: str) -> DataFrame:
    """Current state of :func:`stream_latest`."""
    changes = read_changelog(spark, out_path, LATEST_DDL)
    return newest_change(changes, LATEST_KEYS).select(
        "wallet", "symbol", "token_address", "balance", "queried_at")


def stream_closes(stream: DataFrame, out_path: str, checkpoint: str, grain: str = "day",
                  lateness: timedelta = timedelta(days=30),
                  interval: str | None = None) -> StreamingQuery:
    """Keep daily or weekly closes current with event-time windows.

    Days are 1-day windows from the epoch (UTC midnights); weeks are 7-day
    windows shifted by 4 days, so they start on Monday (the epoch was a
    Thursday).  The watermark lets Spark drop a window's state once it is
    ``lateness`` behind the newest event; rows later than that are left to
    the batch job.
    """
    if grain == "day":
        win = F.window("queried_at", "1 day")
    elif grain == "week":
        win = F.window("queried_at", "7 days", "7 days", "4 days")
    else:
        raise ValueError(f"grain must be 'day' or 'week', got {grain!r}")
    delay = f"{int(lateness.total_seconds())} seconds"
    best = F.max(F.struct("queried_at", "id", "token_address", "decimals", "balance")).alias("b")
    updates = (
        _lower(stream).withWatermark("queried_at", delay)
        .groupBy("wallet", "symbol", win)
        .agg(best)
        .select(
            "wallet", "symbol", utc_day(F.col("window.start")).alias("bucket"),
            F.col("b.token_address").alias("token_address"),
            F.col("b.decimals").alias("decimals"), F.col("b.balance").alias("balance"),
            F.col("b.queried_at").alias("queried_at"), F.col("b.id").alias("id"),
        )
    )
    return _start(updates, out_path, checkpoint, f"{grain}_closes", interval, CLOSE_DDL,
                  lambda changes: newest_change(changes, CLOSE_KEYS))


def closes_view(spark: SparkSession, out_path: str, grain: str = "day") -> DataFrame:
    """Current closes of :func:`stream_closes`, named like the batch views."""
    changes = read_changelog(spark, out_path, CLOSE_DDL)
    return newest_change(changes, CLOSE_KEYS).select(
        F.col("bucket").alias(grain), "wallet", "token_address", "symbol", "decimals",
        "balance", "queried_at")


def stream_daily_volume(stream: DataFrame, out_path: str, checkpoint: str,
                        interval: str | None = None) -> StreamingQuery:
    """Live rows per (UTC day, wallet); no time bound, no row dropped.

    Distinct counts cannot be kept incrementally by a streaming aggregate,
    so the state is one running count per (day, wallet); the per-day view
    sums them and counts their wallets.
    """
    updates = (
        _lower(stream).groupBy(utc_day(F.col("queried_at")).alias("date"), "wallet")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return _start(updates, out_path, checkpoint, "daily_volume", interval, VOLUME_DDL,
                  lambda changes: current_view(changes, VOLUME_KEYS))


def daily_volume_view(spark: SparkSession, out_path: str) -> DataFrame:
    changes = read_changelog(spark, out_path, VOLUME_DDL)
    return current_view(changes, VOLUME_KEYS).groupBy("date").agg(
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("unique_wallets"),
    )
