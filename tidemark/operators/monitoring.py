"""Run status, dashboard figures and feed freshness.

The one-row answers (last run, dashboard) are single global aggregates;
where a per-series table needs the last run, it is attached as a scalar
subquery, so nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators._args import time_range, utc

_MICROS = 1_000_000


def _run_key(priority: int, at: Column, run_id: Column, failed: Column) -> Column:
    return F.struct(
        F.lit(priority).alias("priority"),
        at.alias("at"),
        run_id.cast("long").alias("run_id"),
        failed.alias("failed"),
    )


def last_run(runs: DataFrame | None, df: DataFrame, as_of) -> DataFrame:
    """Time and outcome of the last ingest run at or before ``as_of``.

    The last run is the run row with the greatest ``last_run_at`` (ties: the
    greatest ``run_id``, then a failure wins).  With no run recorded, the
    newest snapshot at or before ``as_of`` stands in as a successful run; with
    neither, the answer is null and false.  One row.
    """
    end = F.lit(utc(as_of))
    if runs is not None:
        recorded = runs.filter(F.col("last_run_at") <= end)
        if not recorded.isEmpty():  # the snapshots are then not read at all
            best = recorded.agg(F.max(_run_key(1, F.col("last_run_at"), F.col("run_id"), ~F.col("succeeded"))).alias("k"))
            return _outcome(best)
    snap = (
        df.filter(F.col("queried_at") <= end)
        .agg(F.max("queried_at").alias("t"))
        .filter(F.col("t").isNotNull())
        .select(_run_key(0, F.col("t"), F.lit(None), F.lit(False)).alias("k"))
    )
    return _outcome(snap.agg(F.max("k").alias("k")))


def _outcome(best: DataFrame) -> DataFrame:
    return best.select(
        F.col("k.at").alias("last_run_at"),
        F.coalesce(~F.col("k.failed"), F.lit(False)).alias("last_run_ok"),
    )


def _status(last_at: Column, last_ok: Column, as_of, interval: timedelta) -> Column:
    stale = (F.unix_micros(F.lit(utc(as_of))) - F.unix_micros(last_at)) > F.lit(
        int(2 * interval.total_seconds() * _MICROS)
    )
    return F.when(last_at.isNotNull() & (~last_ok | stale), "degraded").otherwise("ok")


def dashboard_summary(df: DataFrame, runs: DataFrame | None, as_of,
                      interval: timedelta = timedelta(hours=1)) -> DataFrame:
    """Exact distinct wallets and symbols, last run, and overall status.

    The last run is as in :func:`last_run`.  Status is ``degraded`` when a
    last run exists and it failed or is older than two poll intervals; never
    having run is ``ok``.  One row.  The counts and the fallback time (the
    newest snapshot) come from one pass over the snapshots; the newest
    recorded run is attached as one scalar subquery.
    """
    counts = time_range(df, None, as_of).agg(
        F.countDistinct("wallet").alias("wallet_count"),
        F.countDistinct("symbol").alias("token_count"),
        F.max("queried_at").alias("_newest"),
    )
    if runs is not None:
        recorded = runs.filter(F.col("last_run_at") <= F.lit(utc(as_of))).agg(
            F.max(F.struct("last_run_at", "run_id", (~F.col("succeeded")).alias("failed")))
        ).scalar()
    else:
        recorded = F.lit(None).cast("struct<last_run_at:timestamp,run_id:bigint,failed:boolean>")
    last_at = F.coalesce(recorded["last_run_at"], F.col("_newest"))
    last_ok = (
        F.when(recorded.isNotNull(), ~recorded["failed"])
        .when(F.col("_newest").isNotNull(), F.lit(True))
        .otherwise(F.lit(False))
    )
    return counts.select(
        _status(last_at, last_ok, as_of, interval).alias("status"),
        last_at.alias("last_run_at"),
        last_ok.alias("last_run_ok"),
        "wallet_count",
        "token_count",
    )


def approx_dashboard_counts(df: DataFrame, as_of, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct wallets and symbols (one row)."""
    return time_range(df, None, as_of).agg(
        F.approx_count_distinct("wallet", rsd).alias("wallet_count_approx"),
        F.approx_count_distinct("symbol", rsd).alias("token_count_approx"),
    )


def feed_status(df: DataFrame, runs: DataFrame | None, as_of,
                interval: timedelta = timedelta(hours=1)) -> DataFrame:
    """Freshness of every (wallet, symbol) series at ``as_of``.

    ``degraded`` when the last run failed or the series has been silent for
    more than two poll intervals, else ``ok``.  The last run is as in
    :func:`last_run`; since every reported series has a snapshot, a missing
    run record stands in as a success, so only the run log is consulted
    (one scalar subquery) besides the one grouped pass over the snapshots.
    """
    series = time_range(df, None, as_of).groupBy("wallet", "symbol").agg(
        F.max("queried_at").alias("last_seen")
    )
    if runs is not None:
        failed = runs.filter(F.col("last_run_at") <= F.lit(utc(as_of))).agg(
            F.max(F.struct("last_run_at", "run_id", (~F.col("succeeded")).alias("failed")))
        ).scalar()["failed"]
        run_failed = F.coalesce(failed, F.lit(False))
    else:
        run_failed = F.lit(False)
    silent = (F.unix_micros(F.lit(utc(as_of))) - F.unix_micros(F.col("last_seen"))) > F.lit(
        int(2 * interval.total_seconds() * _MICROS)
    )
    return series.select(
        "wallet", "symbol", "last_seen",
        F.when(run_failed | silent, "degraded").otherwise("ok").alias("status"),
    )


def check_interval(interval: timedelta) -> int:
    """Seconds of a poll interval that divides a minute, an hour or a day."""
    seconds = interval.total_seconds()
    if seconds <= 0 or seconds != int(seconds):
        raise ValueError(f"interval must be a whole number of seconds, got {interval}")
    s = int(seconds)
    if s < 60:
        ok = 60 % s == 0
    elif s < 3600:
        ok = s % 60 == 0 and 3600 % s == 0
    else:
        ok = s % 3600 == 0 and 86400 % s == 0
    if not ok:
        raise ValueError(f"interval {interval} does not divide a minute, an hour or a day")
    return s


def missed_polls(df: DataFrame, as_of, interval: timedelta = timedelta(hours=1),
                 grace: timedelta = timedelta(minutes=2)) -> DataFrame:
    """Runs of empty clock-aligned poll slots per (wallet, symbol).

    Slots are ``[k * interval, (k + 1) * interval)`` from the epoch.  A slot is
    missed when it is empty, lies after the series' first filled slot, and
    its start plus ``grace`` is before ``as_of``.  Each maximal run of missed
    slots is one row.  Work is per filled slot: distinct slots, then the next
    filled slot of the same series by ``lead``; the gaps are arithmetic.
    """
    step = check_interval(interval) * _MICROS
    end = utc(as_of)
    end_us = int(end.timestamp()) * _MICROS + end.microsecond
    grace_us = int(grace.total_seconds() * _MICROS)
    # Greatest slot k with k * step + grace < as_of.
    last_eligible = -((-(end_us - grace_us)) // step) - 1
    slots = (
        time_range(df, None, end)
        .select("wallet", "symbol",
                F.floor(F.unix_micros("queried_at") / F.lit(step)).cast("long").alias("slot"))
        .distinct()
    )
    from pyspark.sql import Window

    nxt = F.lead("slot").over(Window.partitionBy("wallet", "symbol").orderBy("slot"))
    gaps = slots.withColumn("next_slot", F.coalesce(nxt, F.lit(last_eligible + 1)))
    first = F.col("slot") + 1
    last = F.least(F.col("next_slot") - 1, F.lit(last_eligible))
    runs = gaps.select("wallet", "symbol", first.alias("f"), last.alias("l")).filter(
        F.col("l") >= F.col("f")
    )
    return runs.select(
        "wallet",
        "symbol",
        F.timestamp_micros(F.col("f") * F.lit(step)).alias("first_missed"),
        F.timestamp_micros(F.col("l") * F.lit(step)).alias("last_missed"),
        (F.col("l") - F.col("f") + 1).cast("long").alias("missed_count"),
    )


def ingest_run_summary(runs: DataFrame) -> DataFrame:
    """Per UTC day of the run log: runs, failed runs and pair counts.

    Exact repeats of a run row count once.  Pair counts sum the recorded
    ``rows_ok`` / ``rows_failed``; backfilled status rows without counts add
    nothing to them but still count as runs.  ``last_run_ok`` is the outcome
    of the day's newest run (a failure wins a tie).
    """
    from tidemark.functions.buckets import utc_day

    distinct_runs = runs.dropDuplicates()
    return (
        distinct_runs.groupBy(utc_day(F.col("last_run_at")).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count(F.when(~F.col("succeeded"), 1)).alias("failed_runs"),
            F.coalesce(F.sum("rows_ok"), F.lit(0)).cast("long").alias("rows_ok"),
            F.coalesce(F.sum("rows_failed"), F.lit(0)).cast("long").alias("rows_failed"),
            F.max(F.struct("last_run_at", "run_id", (~F.col("succeeded")).alias("failed"))).alias("_n"),
        )
        .select("date", "runs", "failed_runs", "rows_ok", "rows_failed",
                F.col("_n.last_run_at").alias("last_run_at"),
                (~F.col("_n.failed")).alias("last_run_ok"))
    )
