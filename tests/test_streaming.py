"""Streams agree with their batch twins, across restarts, replays and disorder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.operators import closes, lookups
from tidemark.plans import catalog
from tidemark.plans.ingest import IngestTargets
from tidemark.streaming.changelog import read_changelog
from tidemark.streaming.feed import EVENT_DDL, stream_feed_status
from tidemark.streaming.ingest import ingested_rows, stream_ingest
from tidemark.streaming.views import (
    closes_view,
    daily_volume_view,
    latest_view,
    stream_closes,
    stream_daily_volume,
    stream_latest,
)

from tests.helpers import TOKEN_A, WALLET_1, WALLET_2, forget_last_commit, snapshots, ts


def _files_stream(spark, folder, declared):
    return (spark.readStream.schema(declared).option("maxFilesPerTrigger", 1)
            .parquet(folder))


def _write_part(df, folder, name):
    """Add one file to the stream's input folder (``name`` only documents it)."""
    df.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_survives_restart_and_disorder(spark, data_dir, scratch):
    table = catalog.balances(spark, f"{data_dir}/odd")
    src = f"{scratch}/src"
    # Newest rows first, then older ones: an older sample must never win.
    _write_part(table.filter(F.col("id") % 3 == 0).orderBy(F.desc("queried_at")), src, "p0")
    _write_part(table.filter(F.col("id") % 3 == 1), src, "p1")
    q = stream_latest(_files_stream(spark, src, S.SNAPSHOTS), f"{scratch}/out", f"{scratch}/cp")
    q.awaitTermination()
    _write_part(table.filter(F.col("id") % 3 == 2), src, "p2")
    q = stream_latest(_files_stream(spark, src, S.SNAPSHOTS), f"{scratch}/out", f"{scratch}/cp")
    q.awaitTermination()
    _same(latest_view(spark, f"{scratch}/out"), lookups.latest_balances(table))


def test_closes_and_volume_match_batch(spark, data_dir, scratch):
    table = catalog.balances(spark, f"{data_dir}/odd")
    src = f"{scratch}/src"
    _write_part(table.filter(F.col("id") % 2 == 0), src, "p0")
    _write_part(table.filter(F.col("id") % 2 == 1), src, "p1")
    for grain, batch in (("day", closes.daily_balances(table)),
                         ("week", closes.weekly_balances(table))):
        out, cp = f"{scratch}/{grain}", f"{scratch}/{grain}-cp"
        stream_closes(_files_stream(spark, src, S.SNAPSHOTS), out, cp, grain,
                      timedelta(days=400)).awaitTermination()
        _same(closes_view(spark, out, grain), batch)
    stream_daily_volume(_files_stream(spark, src, S.SNAPSHOTS), f"{scratch}/vol",
                        f"{scratch}/vol-cp").awaitTermination()
    expected = table.groupBy(F.col("day_bucket").alias("date")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("wallet").alias("unique_wallets"))
    _same(daily_volume_view(spark, f"{scratch}/vol"), expected)


def test_late_older_row_never_replaces_a_close(spark, scratch):
    """A row far behind the watermark may be ignored, but never wins if older."""
    rows = [(1, ts(2026, 1, 1, 10), WALLET_1, TOKEN_A, "X", 1), (2, ts(2026, 3, 1, 9), WALLET_1, TOKEN_A, "X", 2),
            (3, ts(2026, 1, 1, 9), WALLET_1, TOKEN_A, "X", 3)]
    src = f"{scratch}/src"
    for i, r in enumerate(rows):
        _write_part(snapshots(spark, [r]), src, f"p{i}")
    out = f"{scratch}/out"
    stream_closes(_files_stream(spark, src, S.SNAPSHOTS), out, f"{scratch}/cp", "day",
                  timedelta(days=30)).awaitTermination()
    got = {str(r.day): r.balance for r in closes_view(spark, out, "day").collect()}
    batch = {str(r.day): r.balance for r in closes.daily_balances(snapshots(spark, rows)).collect()}
    assert got == batch == {"2026-01-01": 1, "2026-03-01": 2}


def test_stream_ingest_restart_and_replay(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    calls = spark.read.parquet(f"{root}/call_results.parquet")
    run_ids = sorted(r[0] for r in calls.select("run_id").distinct().collect())
    src = f"{scratch}/src"
    tokens = spark.read.parquet(f"{root}/watch_tokens.parquet")
    base = catalog.balances(spark, root)
    targets = IngestTargets.under(f"{scratch}/tables")
    cp = f"{scratch}/cp"

    def run():
        stream_ingest(_files_stream(spark, src, S.CALL_RESULTS), tokens, base, targets,
                      cp).awaitTermination()

    half = len(run_ids) // 2
    for rid in run_ids[:half]:
        _write_part(calls.filter(F.col("run_id") == rid), src, f"run{rid}")
    run()
    for rid in run_ids[half:]:
        _write_part(calls.filter(F.col("run_id") == rid), src, f"run{rid}")
    run()
    forget_last_commit(cp)
    run()

    added = ingested_rows(spark, targets)
    expected = catalog.run_assemble_snapshots(spark, root)
    cols = ["wallet", "token_address", "queried_at", "symbol", "decimals", "raw_balance", "balance"]
    _same(added.select(*cols), expected.select(*cols))
    assert added.select("id").distinct().count() == added.count()
    assert added.agg(F.min("id")).first()[0] > base.agg(F.max("id")).first()[0]
    runs = spark.read.parquet(targets.runs)
    assert runs.count() == len(run_ids) == runs.select("run_id").distinct().count()


def test_feed_status_events(spark, scratch):
    hourly = [(i, ts(2026, 1, 1, h), WALLET_1, TOKEN_A, "X", 1) for i, h in enumerate(range(6, 11))]
    other = [(100, ts(2026, 1, 1, 15), WALLET_2, TOKEN_A, "X", 1)]
    resumed = [(200, ts(2026, 1, 1, 16), WALLET_1, TOKEN_A, "X", 1), (201, ts(2026, 1, 1, 17), WALLET_2, TOKEN_A, "X", 1)]
    src = f"{scratch}/src"
    for i, part in enumerate((hourly, other, resumed)):
        _write_part(snapshots(spark, part), src, f"p{i}")
    out = f"{scratch}/out"
    stream_feed_status(_files_stream(spark, src, S.SNAPSHOTS), out, f"{scratch}/cp",
                       timedelta(hours=1), timedelta(minutes=0)).awaitTermination()
    events = read_changelog(spark, out, EVENT_DDL).filter(F.col("wallet") == WALLET_1)
    got = [(r.status, str(r.last_seen)) for r in events.orderBy("event_time").collect()]
    assert got == [("degraded", "2026-01-01 10:00:00"), ("ok", "2026-01-01 16:00:00")]


def test_feed_events_reconcile_with_gaps(spark, data_dir, scratch):
    """Every silence longer than two intervals is one degraded/ok pair; series
    still silent when the watermark passes get one more degraded event."""
    table = catalog.balances(spark, f"{data_dir}/odd")
    src = f"{scratch}/src"
    _write_part(table, src, "all")
    stream_feed_status(_files_stream(spark, src, S.SNAPSHOTS), f"{scratch}/out", f"{scratch}/cp",
                       timedelta(hours=1), timedelta(minutes=10)).awaitTermination()
    events = read_changelog(spark, f"{scratch}/out", EVENT_DDL)
    series: dict = {}
    for r in table.select("wallet", "symbol", "queried_at").distinct().collect():
        series.setdefault((r.wallet, r.symbol), []).append(r.queried_at)
    gaps = sum(1 for times in series.values()
               for a, b in zip(sorted(times), sorted(times)[1:]) if b - a > timedelta(hours=2))
    newest = max(max(t) for t in series.values())
    still_silent = sum(1 for t in series.values()
                       if max(t) + timedelta(hours=2) < newest - timedelta(minutes=10))
    counts = {r.status: r["count"] for r in events.groupBy("status").count().collect()}
    assert counts.get("ok", 0) == gaps
    assert counts.get("degraded", 0) == gaps + still_silent
