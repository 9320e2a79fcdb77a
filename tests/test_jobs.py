"""Jobs without reference SQL: checked by round trips, brute force or bounds."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.operators import closes, lookups, monitoring, reports
from tidemark.plans import catalog, maintenance, status
from tidemark.plans.overview import wallet_overview
from tidemark.sources.writers import export_json

from tests.helpers import TOKEN_A, WALLET_1, snapshots, ts


def test_export_json_round_trip(spark, data_dir, scratch):
    df = lookups.latest_balances(catalog.balances(spark, f"{data_dir}/odd"))
    export_json(df, f"{scratch}/out")
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/out").collect()]
    rows = {(r.wallet, r.symbol): r for r in df.collect()}
    assert len(lines) == len(rows)
    for obj in lines:
        r = rows[(obj["wallet"], obj["symbol"])]
        assert set(obj) == {"wallet", "symbol", "token_address", "balance", "queried_at"}
        assert Decimal(obj["balance"]) == r.balance and "E" not in obj["balance"]
        assert obj["balance"] == "0" or not obj["balance"].endswith(("0", "."))  or "." not in obj["balance"]
        assert obj["queried_at"].endswith("Z") and len(obj["queried_at"]) == 27


def test_legacy_upgrade_splits_rows(spark, scratch):
    t = ts(2025, 6, 2, 3)
    vals = ["1.5", "0", "1.500000000000000000", "", "NaN", "n/a", "1,234.5", "null",
            "115792089237316195423570985008687907853269984665640564039457584007913129639935"]
    rows = [(i, t, " 0xAbC ", "0xDEF", "S", 18, "0", v) for i, v in enumerate(vals)]
    good, bad = maintenance.upgrade_legacy(spark.createDataFrame(rows, S.LEGACY_SNAPSHOTS))
    got = {r.id: r for r in good.collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[0].balance == Decimal("1.5") and got[0].wallet == "0xabc"
    assert got[0].token_address == "0xdef" and str(got[0].week_bucket) == "2025-06-02"
    assert sorted(r.id for r in bad.collect()) == list(range(3, 9))
    assert set(bad.columns) == set(S.LEGACY_SNAPSHOTS.fieldNames()) | {"reason"}


def test_approx_counts_within_bounds(spark, data_dir):
    for scale in ("sf0.01", "sf0.1"):
        df = catalog.balances(spark, f"{data_dir}/{scale}")
        exact = lookups.daily_volume(df, catalog.DEFAULT_AS_OF).collect()
        approx = {r.date: r for r in lookups.approx_daily_volume(df, catalog.DEFAULT_AS_OF).collect()}
        for r in exact:
            a = approx[r.date]
            assert a.records == r.records
            assert abs(a.unique_wallets_approx - r.unique_wallets) <= 0.1 * r.unique_wallets
        (d,) = monitoring.dashboard_summary(df, None, catalog.DEFAULT_AS_OF).collect()
        (a,) = monitoring.approx_dashboard_counts(df, catalog.DEFAULT_AS_OF).collect()
        assert abs(a.wallet_count_approx - d.wallet_count) <= 0.1 * d.wallet_count
        assert abs(a.token_count_approx - d.token_count) <= 0.1 * d.token_count


def test_last_run_fallbacks(spark):
    as_of = ts(2026, 3, 1, 12)
    empty_runs = spark.createDataFrame([], S.RUNS)
    df = snapshots(spark, [(1, ts(2026, 3, 1, 11), WALLET_1, TOKEN_A, "X", 1)])
    (r,) = monitoring.last_run(empty_runs, df, as_of).collect()
    assert (str(r.last_run_at), r.last_run_ok) == ("2026-03-01 11:00:00", True)
    (r,) = monitoring.last_run(empty_runs, snapshots(spark, []), as_of).collect()
    assert (r.last_run_at, r.last_run_ok) == (None, False)
    runs = spark.createDataFrame(
        [(1, ts(2026, 3, 1, 9), True, 1, 0), (2, ts(2026, 3, 1, 9), False, 0, 1),
         (3, ts(2026, 3, 1, 13), True, 1, 0)], S.RUNS)
    (r,) = monitoring.last_run(runs, df, as_of).collect()
    assert (str(r.last_run_at), r.last_run_ok) == ("2026-03-01 09:00:00", False)
    (d,) = monitoring.dashboard_summary(df, runs, as_of).collect()
    assert d.status == "degraded" and (d.wallet_count, d.token_count) == (1, 1)
    (d,) = monitoring.dashboard_summary(snapshots(spark, []), empty_runs, as_of).collect()
    assert (d.status, d.last_run_ok, d.wallet_count) == ("ok", False, 0)


def test_missed_polls_small_case(spark):
    rows = [(1, ts(2026, 3, 1, 1, 5), WALLET_1, TOKEN_A, "X", 1), (2, ts(2026, 3, 1, 1, 50), WALLET_1, TOKEN_A, "X", 1),
            (3, ts(2026, 3, 1, 5, 1), WALLET_1, TOKEN_A, "X", 1), (4, ts(2026, 3, 1, 8, 0), WALLET_1, TOKEN_A, "X", 1)]
    got = monitoring.missed_polls(snapshots(spark, rows), ts(2026, 3, 1, 11, 1),
                                  timedelta(hours=1)).orderBy("first_missed").collect()
    assert [(str(r.first_missed), str(r.last_missed), r.missed_count) for r in got] == [
        ("2026-03-01 02:00:00", "2026-03-01 04:00:00", 3),
        ("2026-03-01 06:00:00", "2026-03-01 07:00:00", 2),
        ("2026-03-01 09:00:00", "2026-03-01 10:00:00", 2),
    ]
    # Within the grace period the 10:00 slot is not yet missed.
    got = monitoring.missed_polls(snapshots(spark, rows), ts(2026, 3, 1, 10, 1),
                                  timedelta(hours=1)).collect()
    assert max(str(r.last_missed) for r in got) == "2026-03-01 09:00:00"


def test_run_status_merge_is_idempotent(spark, scratch):
    snaps = snapshots(spark, [(1, ts(2026, 3, 1, 10), WALLET_1, TOKEN_A, "X", 1)])
    runs = spark.createDataFrame([(5, ts(2026, 3, 1, 9), True, 3, 0)], S.RUNS)
    path = f"{scratch}/status"
    (r,) = status.merge_run_status(spark, path, runs, snaps).collect()
    assert (r.id, str(r.last_run_at), r.succeeded) == (1, "2026-03-01 10:00:00", True)
    newer = spark.createDataFrame([(6, ts(2026, 3, 1, 11), False, 0, 3)], S.RUNS)
    (r,) = status.merge_run_status(spark, path, newer, snaps).collect()
    assert (str(r.last_run_at), r.succeeded) == ("2026-03-01 11:00:00", False)
    versions = spark.read.parquet(path).count()
    (r2,) = status.merge_run_status(spark, path, runs.unionByName(newer), snaps).collect()
    assert r2 == r and spark.read.parquet(path).count() == versions


def test_overview_agrees_with_single_reports(spark, data_dir):
    df = catalog.balances(spark, f"{data_dir}/sf0.01")
    ov = wallet_overview(df)
    assert ov.count() == lookups.latest_balances(df).count()
    weekly = ov.select("wallet", "symbol", "weekly_report.*")
    direct = reports.weekly_report(df, 2)
    assert weekly.exceptAll(direct.select(*weekly.columns)).count() == 0
    dy = ov.filter(F.col("daily_yield").isNotNull()).select("wallet", "symbol", "daily_yield.*")
    assert dy.exceptAll(reports.daily_yield(df, 31).select(*dy.columns)).count() == 0
    n_rows = ov.select(F.sum(F.size("daily_report"))).first()[0]
    assert n_rows == reports.daily_report(df, 31).count()
    wk = ov.select(F.sum(F.size("weekly_points"))).first()[0]
    assert wk == closes.weekly_balances(df).count()


def test_command_line_runner(spark, data_dir, scratch):
    from tidemark.__main__ import main

    assert main(["weekly_report", f"{data_dir}/sf0.001", f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.count() == catalog.run_weekly_report(spark, f"{data_dir}/sf0.001").count() > 0


def test_feed_status_rules(spark):
    as_of = ts(2026, 3, 1, 12)
    df = snapshots(spark, [(1, ts(2026, 3, 1, 11), WALLET_1, TOKEN_A, "X", 1),
                           (2, ts(2026, 3, 1, 9, 59), WALLET_1, TOKEN_A, "Y", 1)])
    ok_run = spark.createDataFrame([(1, ts(2026, 3, 1, 11, 30), True, 2, 0)], S.RUNS)
    bad_run = ok_run.unionByName(spark.createDataFrame([(2, ts(2026, 3, 1, 11, 45), False, 1, 1)], S.RUNS))
    later_bad = spark.createDataFrame([(3, ts(2026, 3, 1, 13), False, 0, 2)], S.RUNS)
    for runs, want in ((None, {"X": "ok", "Y": "degraded"}), (ok_run, {"X": "ok", "Y": "degraded"}),
                       (bad_run, {"X": "degraded", "Y": "degraded"}),
                       (later_bad, {"X": "ok", "Y": "degraded"})):
        got = {r.symbol: r.status for r in monitoring.feed_status(df, runs, as_of).collect()}
        assert got == want
