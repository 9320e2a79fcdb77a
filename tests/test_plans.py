"""Physical plans: pushdown, pruning, no Python in reports, keyed windows."""

from __future__ import annotations

import re

from tidemark.operators import comparisons, lookups, reports
from tidemark.plans import catalog, maintenance
from tidemark.sources import tables
from tidemark import schema as S

from tests.helpers import plan_text


def test_time_filter_reaches_the_scan(spark, data_dir):
    df = catalog.balances(spark, f"{data_dir}/sf0.01")
    plan = plan_text(lookups.recent_records(df, catalog.DEFAULT_AS_OF))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(queried_at", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(day_bucket", plan)


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = catalog.balances(spark, f"{data_dir}/sf0.01")
    plan = plan_text(lookups.wallet_activity(df))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "balance" not in read and "raw_balance" not in read and "wallet" in read


def test_reports_run_no_python(spark, data_dir):
    df = catalog.balances(spark, f"{data_dir}/sf0.01")
    for q in (reports.daily_report(df), reports.weekly_report(df), reports.daily_yield(df),
              comparisons.significant_moves(df, catalog.DEFAULT_AS_OF)):
        plan = plan_text(q)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_every_window_is_keyed(spark, data_dir):
    df = catalog.balances(spark, f"{data_dir}/sf0.01")
    for q in (reports.daily_report(df), reports.weekly_report(df)):
        q.collect()
        plan = q._jdf.queryExecution().executedPlan().toString()
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert re.search(r"\], \[[^\]]+\], \[", line), line


def test_retention_reads_only_recent_partitions(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    copy = f"{scratch}/by_day"
    catalog.balances(spark, root).write.partitionBy("day_bucket").parquet(copy)
    df = tables.read_balances(spark, copy)
    kept = maintenance.retention_purge(df, catalog.DEFAULT_AS_OF, 30)
    plan = plan_text(kept)
    assert re.search(r"PartitionFilters: \[[^\]]*day_bucket#\d+ >= ", plan), plan[-1500:]
    expected = catalog.balances(spark, root).filter(
        f"queried_at >= timestamp'2026-01-30 12:00:00Z'")
    assert kept.select(*S.SNAPSHOT_COLUMNS).exceptAll(expected).count() == 0
    assert expected.exceptAll(kept.select(*S.SNAPSHOT_COLUMNS)).count() == 0


def test_partitioned_copy_gives_same_results(spark, data_dir, scratch):
    """Jobs read a day-partitioned, many-file table exactly like one file."""
    from tidemark.operators import closes, monitoring

    root = f"{data_dir}/sf0.01"
    single = catalog.balances(spark, root)
    copy = f"{scratch}/by_day"
    single.repartition(5).write.partitionBy("day_bucket").parquet(copy)
    split = tables.read_balances(spark, copy)
    as_of = catalog.DEFAULT_AS_OF
    for job in (lambda d: reports.daily_report(d, 31), lambda d: reports.weekly_report(d, 2),
                closes.daily_balances, lambda d: comparisons.compare_as_of(d, as_of),
                lambda d: comparisons.significant_moves(d, as_of),
                lambda d: monitoring.missed_polls(d, as_of), lambda d: lookups.daily_volume(d, as_of)):
        a, b = job(single), job(split)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
