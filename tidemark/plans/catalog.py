"""Ready-to-run jobs over a folder of tables.

Each ``run_*`` function takes a SparkSession and the folder holding the
tables (``<root>/<table>.parquet``) and returns the job's result as a lazy
DataFrame.  Jobs that write (ingest, maintenance, streams) write into a new
folder under the session's shared checkpoint folder.  Reporting jobs take an
``as_of`` instant; the default is the reporting instant of the packaged
example history.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.buckets import with_buckets
from tidemark.operators import calls as calls_ops
from tidemark.operators import closes as closes_ops
from tidemark.operators import active_wallets as active
from tidemark.operators import (
    comparisons, history, instants, interest, lookups, monitoring, reports, watchlist,
)
from tidemark.plans import maintenance, overview, repair, status, stored_closes
from tidemark.plans.history_table import build_history
from tidemark.plans.ingest import IngestTargets, concurrent_ingest, ingest_run
from tidemark.session import scratch_path
from tidemark.sources import tables
from tidemark.sources.writers import append_balances, export_json, max_id, write_new

#: Reporting instant of the packaged example history (2026-03-01 12:00 UTC).
DEFAULT_AS_OF = datetime(2026, 3, 1, 12, 0, 0, tzinfo=timezone.utc)
#: Range of the example wallet-slice job: one hour on 2026-01-28 (UTC).
SLICE_START = datetime(2026, 1, 28, 14, 0, 0, tzinfo=timezone.utc)
SLICE_END = datetime(2026, 1, 28, 15, 0, 0, tzinfo=timezone.utc)
#: Instant of the example report dated in the past.
PAST_INSTANT = datetime(2026, 1, 1, tzinfo=timezone.utc)
POLL_INTERVAL = timedelta(hours=1)
#: Lending markets of the example history.
MARKETS = (history.Market("GLDN", "aGLDN", "dGLDN"), history.Market("MOSS", "aMOSS", "dMOSS"),
           history.Market("KRILL", "aKRILL", None))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def balances(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_balances(spark, table_path(root, "token_balances"), lower_wallets=True)


def _calls(spark, root):
    return tables.read_call_results(spark, table_path(root, "call_results"))


def _tokens(spark, root):
    return tables.read_watch_tokens(spark, table_path(root, "watch_tokens"))


def _wallets(spark, root):
    return tables.read_watch_wallets(spark, table_path(root, "watch_wallets"))


def _runs(spark, root):
    return tables.read_runs(spark, table_path(root, "ingest_runs"))


def _legacy(spark, root):
    return tables.read_legacy_balances(spark, table_path(root, "legacy_balances"))


# Scans and buckets --------------------------------------------------------

def run_read_balances(spark: SparkSession, root: str) -> DataFrame:
    return balances(spark, root)


def run_with_buckets(spark: SparkSession, root: str) -> DataFrame:
    return with_buckets(_legacy(spark, root).select("id", "queried_at"))


def run_scale_balances(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.scale_balances(_legacy(spark, root))


# Closes and reports -------------------------------------------------------

def run_daily_balances(spark, root):
    return closes_ops.daily_balances(balances(spark, root))


def run_weekly_balances(spark, root):
    return closes_ops.weekly_balances(balances(spark, root))


def run_recent_buckets(spark, root):
    return closes_ops.recent_buckets(balances(spark, root), 7)


def run_daily_report(spark, root):
    return reports.daily_report(balances(spark, root), 31)


def run_weekly_report(spark, root):
    return reports.weekly_report(balances(spark, root), 2)


def run_weekly_report_history(spark, root):
    return reports.weekly_report_history(balances(spark, root), 8)


def run_ingest_run_summary(spark, root):
    return monitoring.ingest_run_summary(_runs(spark, root))


def run_daily_yield(spark, root):
    return reports.daily_yield(balances(spark, root), 31)


def run_weekly_yield(spark, root):
    return reports.weekly_yield(balances(spark, root), 8)


def run_report_yield_daily(spark, root):
    return reports.report_yield(reports.daily_report(balances(spark, root), 31), "day")


def run_report_yield_weekly(spark, root):
    return reports.report_yield(reports.weekly_report(balances(spark, root), 2), "week_start")


def run_balance_series_daily(spark, root):
    return reports.balance_series(closes_ops.daily_balances(balances(spark, root)), "day")


def run_balance_series_weekly(spark, root):
    return reports.balance_series(closes_ops.weekly_balances(balances(spark, root)), "week")


def run_wallet_overview(spark, root):
    return overview.wallet_overview(balances(spark, root))


# Lookups and summaries ----------------------------------------------------

def run_balance_history(spark, root):
    return lookups.balance_history(balances(spark, root), limit=100)


def run_latest_balance(spark, root):
    """Newest row of the series of the most recently stored row (greatest id)."""
    df = balances(spark, root)
    pair = df.agg(F.max_by(F.struct("wallet", "token_address"), "id").alias("p")).first()["p"]
    if pair is None:
        return df.select("queried_at", "balance", "symbol").limit(0)
    return lookups.latest_balance(df, pair["wallet"], pair["token_address"])


def run_token_history(spark, root):
    return lookups.token_history(balances(spark, root), DEFAULT_AS_OF, 7, ordered=False)


def run_wallet_slice(spark, root):
    return lookups.wallet_slice(balances(spark, root), SLICE_START, SLICE_END, ordered=False)


def run_recent_records(spark, root):
    return lookups.recent_records(balances(spark, root), DEFAULT_AS_OF, ordered=False)


def run_latest_balances(spark, root):
    return lookups.latest_balances(balances(spark, root))


def run_balances_as_of(spark, root):
    return lookups.latest_balances(balances(spark, root), as_of=PAST_INSTANT)


def run_latest_by_token(spark, root):
    return lookups.latest_by_token(balances(spark, root))


def run_list_wallets(spark, root):
    return lookups.list_wallets(balances(spark, root), ordered=False)


def run_wallet_activity(spark, root):
    return lookups.wallet_activity(balances(spark, root))


def run_daily_volume(spark, root):
    return lookups.daily_volume(balances(spark, root), DEFAULT_AS_OF, 30)


def run_approx_daily_volume(spark, root):
    return lookups.approx_daily_volume(balances(spark, root), DEFAULT_AS_OF, 30)


# Comparisons --------------------------------------------------------------

def run_compare_as_of(spark, root):
    return comparisons.compare_as_of(balances(spark, root), DEFAULT_AS_OF)


def run_significant_moves(spark, root):
    return comparisons.significant_moves(balances(spark, root), DEFAULT_AS_OF, Decimal("0.1"), ordered=False)


def run_token_totals(spark, root):
    return comparisons.token_totals(balances(spark, root), DEFAULT_AS_OF)


def run_token_totals_latest(spark, root):
    return comparisons.token_totals(balances(spark, root), DEFAULT_AS_OF, latest_only=True)


# Whole history ------------------------------------------------------------

def run_balance_changes(spark, root):
    return history.balance_changes(balances(spark, root))


def run_net_positions(spark, root):
    return history.net_positions(balances(spark, root), MARKETS)


def run_watchlist_coverage(spark, root):
    return history.watchlist_coverage(
        balances(spark, root), _wallets(spark, root), _tokens(spark, root), DEFAULT_AS_OF)


def run_audit_snapshots(spark, root):
    """Problems of the table as stored, so addresses are not brought to lower case first."""
    return history.audit_snapshots(tables.read_table(spark, S.SNAPSHOTS, table_path(root, "token_balances")))


def run_rolling_day_change(spark, root):
    return instants.rolling_change(balances(spark, root))


def run_interest_report(spark, root):
    return interest.interest_report(balances(spark, root))


def run_active_wallets(spark, root):
    """Counts from daily summaries, which are stored first."""
    path = scratch_path(spark, "wallet-sketches")
    active.wallet_sketches(balances(spark, root)).write.parquet(path)
    return active.active_wallets(spark.read.parquet(path))


def run_refresh_closes(spark, root):
    """Stored closes after all snapshots arrived in three batches, by id."""
    path, df = scratch_path(spark, "stored-closes"), balances(spark, root)
    low, high = df.agg(F.min("id"), F.max("id")).first()
    third = 1 if low is None else (high - low) // 3 + 1
    for k in range(3):
        begin = (low or 0) + k * third
        stored_closes.refresh_closes(df.where(F.col("id").between(begin, begin + third - 1)), path)
    day, week = (stored_closes.read_closes(spark, path, g).withColumn("grain", F.lit(g)) for g in ("day", "week"))
    return day.unionByName(week).select(
        "grain", "bucket", "wallet", "symbol", "token_address", "decimals", "balance", "queried_at")


def run_build_history(spark, root):
    base = scratch_path(spark, "history")
    targets = IngestTargets.under(base)
    build_history(balances(spark, root), _legacy(spark, root), _calls(spark, root), _wallets(spark, root),
                  _tokens(spark, root), targets, f"{base}/rejected_legacy")
    return tables.read_balances(spark, targets.snapshots, lower_wallets=True)


def run_repair_snapshots(spark, root):
    base = scratch_path(spark, "repair")
    repair.repair_snapshots(tables.read_table(spark, S.SNAPSHOTS, table_path(root, "token_balances")),
                            f"{base}/token_balances", f"{base}/quarantine", f"{base}/dropped")
    return tables.read_table(spark, S.SNAPSHOTS, f"{base}/token_balances")


def run_downsample_history(spark, root):
    path = scratch_path(spark, "downsampled")
    maintenance.downsample_history_table(balances(spark, root), DEFAULT_AS_OF, path)
    return tables.read_table(spark, S.SNAPSHOTS, path)


# Monitoring ---------------------------------------------------------------

def run_last_run(spark, root):
    return monitoring.last_run(_runs(spark, root), balances(spark, root), DEFAULT_AS_OF)


def run_dashboard_summary(spark, root):
    return monitoring.dashboard_summary(
        balances(spark, root), _runs(spark, root), DEFAULT_AS_OF, POLL_INTERVAL)


def run_approx_dashboard_counts(spark, root):
    return monitoring.approx_dashboard_counts(balances(spark, root), DEFAULT_AS_OF)


def run_feed_status(spark, root):
    return monitoring.feed_status(
        balances(spark, root), _runs(spark, root), DEFAULT_AS_OF, POLL_INTERVAL)


def run_missed_polls(spark, root):
    return monitoring.missed_polls(
        balances(spark, root), DEFAULT_AS_OF, POLL_INTERVAL, timedelta(minutes=2))


def run_run_status_upsert(spark, root):
    """Merge the recorded runs into a fresh status table (twice: idempotent)."""
    path = scratch_path(spark, "run-status")
    runs = _runs(spark, root)
    snaps = balances(spark, root)
    status.merge_run_status(spark, path, runs, snaps)
    return status.merge_run_status(spark, path, runs, snaps)


# Watch list and ingest ----------------------------------------------------

def run_validate_watchlist(spark, root):
    checked = watchlist.validate_watchlist(_wallets(spark, root), _tokens(spark, root))
    rejected = checked.filter(~F.col("valid"))
    if not rejected.isEmpty():
        rejected.write.parquet(scratch_path(spark, "rejected-watchlist"))
    return checked


def run_normalize_addresses(spark, root):
    return watchlist.normalize_addresses(_wallets(spark, root))


def run_poll_plan(spark, root):
    return watchlist.poll_plan(_wallets(spark, root), _tokens(spark, root))


def run_decode_call_results(spark, root):
    return calls_ops.decode_call_results(_calls(spark, root))


def run_assemble_snapshots(spark, root):
    return calls_ops.assemble_snapshots(
        calls_ops.decode_call_results(_calls(spark, root)), _tokens(spark, root))


def run_record_run(spark, root):
    """Run records of the pending call results, appended to a run log."""
    outcomes = calls_ops.pair_outcomes(
        calls_ops.decode_call_results(_calls(spark, root)), _tokens(spark, root))
    path = scratch_path(spark, "ingest-runs")
    runs = calls_ops.record_run(outcomes)
    runs.write.mode("append").parquet(path)
    return tables.read_runs(spark, path)


def run_ingest(spark, root, targets: IngestTargets | None = None) -> DataFrame:
    targets = targets or IngestTargets.under(scratch_path(spark, "ingest"))
    return ingest_run(_calls(spark, root), _wallets(spark, root), _tokens(spark, root),
                      balances(spark, root), targets)


def run_concurrent_ingest(spark, root):
    """Two jobs ingest into a copy of the snapshot table at once; returns the rows that they added."""
    targets = IngestTargets.under(scratch_path(spark, "concurrent"))
    stored = balances(spark, root)
    write_new(stored, targets.snapshots, ["day_bucket"])
    greatest = max_id(stored)
    concurrent_ingest(_calls(spark, root), _wallets(spark, root), _tokens(spark, root), greatest, targets)
    return tables.read_balances(spark, targets.snapshots, lower_wallets=True).where(F.col("id") > greatest)


def run_ingest_then_daily_report(spark, root):
    targets = IngestTargets.under(scratch_path(spark, "ingest"))
    added = run_ingest(spark, root, targets)
    paths = [table_path(root, "token_balances")]
    if not added.isEmpty():
        paths.append(targets.snapshots)
    stored = tables.read_balances(spark, *paths)
    return reports.daily_report(stored, 7)


def run_append_balances(spark, root):
    base = balances(spark, root)
    batch = calls_ops.assemble_snapshots(
        calls_ops.decode_call_results(_calls(spark, root)), _tokens(spark, root))
    path = scratch_path(spark, "append")
    added = append_balances(batch.drop("run_id", "used_fallback"), path, max_id(base))
    if added.isEmpty():
        return base
    return base.unionByName(tables.read_balances(spark, path))


def run_legacy_upgrade(spark, root):
    base = scratch_path(spark, "legacy-upgrade")
    maintenance.upgrade_legacy_table(_legacy(spark, root), f"{base}/token_balances",
                                     f"{base}/rejected")
    return tables.read_table(spark, S.SNAPSHOTS, f"{base}/token_balances")


def run_retention_purge(spark, root):
    path = scratch_path(spark, "retention")
    maintenance.retention_purge_table(balances(spark, root), DEFAULT_AS_OF, path, 30)
    return tables.read_table(spark, S.SNAPSHOTS, path)


def run_export_report_json(spark, root):
    path = scratch_path(spark, "export")
    export_json(lookups.latest_balances(balances(spark, root)), path)
    text = spark.read.text(path)
    return text.select(
        F.get_json_object("value", "$.wallet").alias("wallet"),
        F.get_json_object("value", "$.symbol").alias("symbol"),
        F.col("value").alias("json"),
    )


# Streams ------------------------------------------------------------------

def table_stream(spark: SparkSession, root: str, name: str, declared) -> DataFrame:
    """A file stream over one table of ``root`` (new files become new batches).

    The table is a folder of files, plain or partitioned, or a single file.
    Streams take only folders and patterns, so a single file is named by a
    pattern that fits nothing else. A missing table raises an error.
    """
    path = table_path(root, name)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        raise FileNotFoundError(path)
    if files.getFileStatus(location).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(declared).parquet(path)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_stream_latest(spark, root):
    from tidemark.streaming.views import latest_view, stream_latest

    base = scratch_path(spark, "stream-latest")
    src = table_stream(spark, root, "token_balances", S.SNAPSHOTS)
    _run_to_end(stream_latest(src, f"{base}/out", f"{base}/checkpoint"))
    return latest_view(spark, f"{base}/out")


def _run_stream_closes(spark, root, grain):
    from tidemark.streaming.views import closes_view, stream_closes

    base = scratch_path(spark, f"stream-{grain}-closes")
    src = table_stream(spark, root, "token_balances", S.SNAPSHOTS)
    _run_to_end(stream_closes(src, f"{base}/out", f"{base}/checkpoint", grain,
                              timedelta(days=30)))
    return closes_view(spark, f"{base}/out", grain)


def run_stream_daily_closes(spark, root):
    return _run_stream_closes(spark, root, "day")


def run_stream_weekly_closes(spark, root):
    return _run_stream_closes(spark, root, "week")


def run_stream_daily_volume(spark, root):
    from tidemark.streaming.views import daily_volume_view, stream_daily_volume

    base = scratch_path(spark, "stream-volume")
    src = table_stream(spark, root, "token_balances", S.SNAPSHOTS)
    _run_to_end(stream_daily_volume(src, f"{base}/out", f"{base}/checkpoint"))
    return daily_volume_view(spark, f"{base}/out")


def run_stream_feed_status(spark, root):
    from tidemark.streaming.changelog import read_changelog
    from tidemark.streaming.feed import EVENT_DDL, stream_feed_status

    base = scratch_path(spark, "stream-feed")
    src = table_stream(spark, root, "token_balances", S.SNAPSHOTS)
    _run_to_end(stream_feed_status(src, f"{base}/out", f"{base}/checkpoint", POLL_INTERVAL))
    return read_changelog(spark, f"{base}/out", EVENT_DDL).drop("batch_id")


def run_stream_ingest(spark, root):
    from tidemark.streaming.ingest import ingested_rows, stream_ingest

    base = scratch_path(spark, "stream-ingest")
    targets = IngestTargets.under(f"{base}/tables")
    src = table_stream(spark, root, "call_results", S.CALL_RESULTS)
    _run_to_end(stream_ingest(src, _tokens(spark, root), balances(spark, root), targets,
                              f"{base}/checkpoint"))
    return ingested_rows(spark, targets)
