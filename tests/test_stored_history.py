"""Tables that the library keeps: the joint history, stored closes, repaired copies; their files and lookups."""

from __future__ import annotations

import os
from datetime import timedelta
from decimal import localcontext

import pytest
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.operators import closes, history, lookups, reports
from tidemark.operators.active_wallets import active_wallets, wallet_sketches
from tidemark.operators.comparisons import compare_as_of
from tidemark.operators.instants import balances_at, rolling_change
from tidemark.operators.interest import interest_report
from tidemark.plans import catalog, maintenance
from tidemark.plans.history_table import build_history
from tidemark.plans.ingest import IngestTargets, ingest_run
from tidemark.plans.repair import repair_snapshots
from tidemark.plans.stored_closes import read_closes, refresh_closes
from tidemark.reference_sql import load
from tidemark.session import LARGE_STATE_CONF
from tidemark.sources.tables import SchemaMismatch, read_balances, read_table
from tidemark.sources.writers import append_rows
from tidemark.streaming.ingest import stream_ingest
from tidemark.streaming.views import latest_view, stream_latest

from tests.helpers import TOKEN_A, TOKEN_B, WALLET_1, WALLET_2, assert_same_rows, duck, snapshots, ts

NOON = ts(2026, 1, 5, 12)
HOUR = timedelta(hours=1)


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def _sources(spark, root):
    read = [catalog.balances, catalog._legacy, catalog._calls, catalog._wallets, catalog._tokens]
    return [r(spark, root) for r in read]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_built_history_holds_all_sources_and_takes_both_ingests(spark, data_dir, scratch, scale):
    df, legacy, calls, wallets, tokens = _sources(spark, f"{data_dir}/{scale}")
    targets = IngestTargets.under(f"{scratch}/tables")
    build_history(df, legacy, calls, wallets, tokens, targets, f"{scratch}/rejected")
    built = read_balances(spark, targets.snapshots)
    pending = ingest_run(calls, wallets, tokens, 0, IngestTargets.under(f"{scratch}/alone"))
    upgraded, rejected = maintenance.upgrade_legacy(legacy)
    expected = df.unionByName(upgraded).unionByName(pending)
    assert _rows(built.drop("id")) == _rows(expected.drop("id"))
    assert _rows(built.join(df, "id", "left_semi")) == _rows(df)
    assert spark.read.parquet(f"{scratch}/rejected").count() == rejected.count()

    ingest_run(calls, wallets, tokens, df, targets)
    path = f"{scratch}/calls"
    calls.coalesce(1).write.parquet(path)
    stream = spark.readStream.schema(S.CALL_RESULTS).parquet(path)
    stream_ingest(stream, tokens, df, targets, f"{scratch}/checkpoint").awaitTermination()
    grown = read_balances(spark, targets.snapshots)
    assert grown.count() == built.count() + 2 * pending.count() == grown.select("id").distinct().count()


def _stored(spark, path):
    return {g: read_closes(spark, path, g) for g in ("day", "week")}


def test_stored_closes_equal_a_full_run(spark, data_dir, scratch):
    df, path = catalog.balances(spark, f"{data_dir}/sf0.001"), f"{scratch}/closes"
    for part in (1, 0, 2, 1):  # out of order, one twice
        refresh_closes(df.where(F.col("id") % 3 == part), path)
    for grain, stored in _stored(spark, path).items():
        assert _rows(stored.select(sorted(stored.columns))) == _rows(closes.closes(df, grain).select(sorted(stored.columns)))
    stored = _stored(spark, path)
    assert _rows(reports.daily_report(None, 31, day_closes=stored["day"])) == _rows(reports.daily_report(df, 31))
    assert _rows(reports.weekly_report(None, 2, week_closes=stored["week"])) == _rows(reports.weekly_report(df, 2))


def _files(path: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_late_rows_rewrite_only_their_buckets(spark, scratch):
    path, day = f"{scratch}/closes", timedelta(days=1)
    refresh_closes(snapshots(spark, [(k, NOON + k * day, WALLET_1, TOKEN_A, "X", k) for k in range(20)]), path)
    before = _files(path)
    refresh_closes(snapshots(spark, [(30, NOON + 2 * day - HOUR, WALLET_1, TOKEN_A, "X", 99),
                                     (31, NOON + 3 * day + HOUR, WALLET_1, TOKEN_A, "X", 98)]), path)
    changed = {os.path.dirname(f).removeprefix(path) for f in before ^ _files(path)}
    assert changed == {"/grain=day/bucket=2026-01-07", "/grain=day/bucket=2026-01-08", "/grain=week/bucket=2026-01-05"}
    assert [int(r.balance) for r in read_closes(spark, path, "day").orderBy("bucket").limit(5).collect()] == [0, 1, 2, 98, 4]


def test_a_refresh_that_ended_half_way_is_finished(spark, scratch, monkeypatch):
    path = f"{scratch}/closes"
    first = snapshots(spark, [(1, NOON, WALLET_1, TOKEN_A, "X", 5)])
    with monkeypatch.context() as broken:
        broken.setattr("tidemark.plans.stored_closes._replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_closes(first, path)
    refresh_closes(snapshots(spark, [(2, NOON, WALLET_2, TOKEN_A, "X", 6)]), path)
    assert read_closes(spark, path, "day").count() == 2


def test_balances_at_any_instants(spark):
    """Against brute force, with ties, gaps of days, unknown pairs and null times."""
    df = snapshots(spark, [(k, NOON + HOUR * (k * k % 97), WALLET_1 if k % 3 else WALLET_2, TOKEN_A if k % 2 else TOKEN_B, "X", k)
                           for k in range(60)])
    rows = df.collect()
    times = [(w, t, NOON + HOUR * h, h) for w in (WALLET_1, WALLET_2, "other") for t in (TOKEN_A, TOKEN_B)
             for h in (-1, 0, 4, 5, 30, 31, 60, 500)] + [(WALLET_1, TOKEN_A, None, 0)]
    asked = spark.createDataFrame(times * 2, "wallet string, token_address string, at timestamp, balance int")
    expected = []
    for wallet, token, at, extra in times * 2:
        old = [r for r in rows if at and r.wallet == wallet and r.token_address == token
               and r.queried_at.timestamp() <= at.timestamp()]
        newest = max(old, key=lambda r: (r.queried_at, r.id), default=None)
        expected.append((wallet, token, extra, newest and newest.id))
    got = balances_at(df, asked).select("wallet", "token_address", "balance", "found.id")
    assert _rows(got) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_change(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    df = catalog.balances(spark, root)
    changes = rolling_change(df)
    assert assert_same_rows(changes, duck(root), load("tidemark.operators", "rolling_day_change"))
    last = changes.agg(F.max("queried_at")).first()[0]
    newest = changes.where(F.col("queried_at") == F.lit(last)).orderBy(F.desc("id")).first()
    (same,) = compare_as_of(df, last.astimezone(), wallet=newest.wallet, token_address=newest.token_address).collect()
    assert (same.balance_now, same.balance_24h_ago, same.difference) == (newest.balance, newest.previous_balance, newest.change)


def test_interest_is_kept_apart(spark):
    year = timedelta(days=365)
    rows = [(1, NOON, WALLET_1, TOKEN_A, "X", 100), (2, NOON + year, WALLET_1, TOKEN_A, "X", 150),  # exactly the limit
            (3, NOON + 2 * year, WALLET_1, TOKEN_A, "X", "225.000000000000000001"), (4, NOON + 2 * year + HOUR, WALLET_1, TOKEN_A, "X", 25),
            (5, NOON, WALLET_2, TOKEN_A, "X", 0), (6, NOON + HOUR, WALLET_2, TOKEN_A, "X", 7), (7, NOON + HOUR, WALLET_2, TOKEN_A, "X", 8)]
    got = interest_report(snapshots(spark, rows)).orderBy("wallet", "week").collect()
    assert [(float(r.opening_balance), float(r.interest), float(r.deposits), float(r.withdrawals), r.rate_percent) for r in got] == [
        (0, 0, 8, 0, 0), (100, 0, 0, 0, 0), (100, 50, 0, 0, 50), (150, 0, 75, 200, 0)]
    assert all(r.opening_balance + r.interest + r.deposits - r.withdrawals == r.closing_balance for r in got)


def test_interest_balances_over_the_tables(spark, data_dir):
    df = catalog.balances(spark, f"{data_dir}/sf0.01")
    report = interest_report(df)
    with localcontext(prec=60):  # more digits than Spark's sums keep
        assert all(r.opening_balance + r.interest + r.deposits - r.withdrawals == r.closing_balance and r.interest >= 0
                   for r in report.collect())
    assert report.count() == df.select("wallet", "token_address", "week_bucket").distinct().count()


def test_active_wallets_from_daily_sketches(spark, data_dir):
    df = catalog.balances(spark, f"{data_dir}/sf0.1")
    polled = {}
    for r in df.select("day_bucket", "wallet").distinct().collect():
        polled.setdefault(r.day_bucket, set()).add(r.wallet)
    got = active_wallets(wallet_sketches(df.where("id % 2 = 0")).unionByName(wallet_sketches(df.where("id % 2 = 1")))).collect()
    assert {r.day for r in got} == set(polled)
    for r in got:
        for n, estimate in ((1, r.wallets_1d), (7, r.wallets_7d), (30, r.wallets_30d)):
            exact = len(set().union(*(w for d, w in polled.items() if 0 <= (r.day - d).days < n)))
            assert abs(estimate - exact) <= 0.05 * exact


def test_repaired_table_passes_the_audit(spark, scratch):
    df = snapshots(spark, [(1, NOON, WALLET_1, TOKEN_A, "X", 5), (2, NOON, WALLET_1, TOKEN_A, "X", 5), (3, NOON, WALLET_1, TOKEN_A, "X", 6),
                           (4, NOON, WALLET_2, TOKEN_A, "X", 5), (5, NOON, "0x12", TOKEN_A, "X", 5), (6, NOON, WALLET_2, TOKEN_B, "X", 5)])
    # Faults made up for the test.
    df = (df.withColumn("wallet", F.when(F.col("id") == 4, F.concat(F.lit(" "), F.upper("wallet"))).otherwise(F.col("wallet")))
          .withColumn("raw_balance", F.when(F.col("id") == 6, "5.0").otherwise(F.col("raw_balance")))
          .withColumn("balance", F.when(F.col("id") == 4, F.col("balance") + 1).otherwise(F.col("balance")).cast(S.BALANCE))
          .withColumn("day_bucket", F.date_add("day_bucket", 1)))
    places = [f"{scratch}/{k}" for k in ("clean", "quarantine", "dropped")]
    repair_snapshots(df, *places)
    clean = read_table(spark, S.SNAPSHOTS, places[0])
    assert [(r.id, r.wallet, int(r.balance)) for r in clean.orderBy("id").collect()] == [(3, WALLET_1, 6), (4, WALLET_2, 5)]
    assert history.audit_snapshots(clean).count() == 0
    assert {(r.id, r.reason) for r in spark.read.parquet(places[1]).collect()} == {(5, "bad_wallet"), (6, "bad_raw_balance")}
    assert {(r.id, r.reason) for r in spark.read.parquet(places[2]).collect()} == {(1, "conflict"), (2, "conflict")}
    again = [f"{scratch}/again-{k}" for k in range(3)]
    repair_snapshots(clean, *again)
    assert _rows(read_table(spark, S.SNAPSHOTS, again[0])) == _rows(clean)


@pytest.mark.parametrize(("change", "found"), [
    (lambda df: df.drop("symbol"), "missing column symbol"), (lambda df: df.withColumn("more", F.lit(1)), "unexpected columns"),
    (lambda df: df.withColumn("decimals", F.col("decimals").cast("int")), "column decimals is int")])
@pytest.mark.parametrize("partitioned", [False, True])
def test_one_odd_file_among_many_is_found(spark, scratch, change, found, partitioned):
    df = snapshots(spark, [(k, NOON + 30 * k * HOUR, WALLET_1, TOKEN_A, "X", k) for k in range(4)])
    by, path = ["day_bucket"] if partitioned else [], f"{scratch}/table"
    df.write.partitionBy(*by).parquet(path)
    assert read_balances(spark, path).count() == 4
    change(df.where("id = 3")).write.mode("append").partitionBy(*by).parquet(path)
    with pytest.raises(SchemaMismatch, match=found):
        read_balances(spark, path)


def _rows_read(df) -> int:
    """Rows that the scan of a collected DataFrame gave out."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().get("numOutputRows").get().value()


def test_a_lookup_reads_few_row_groups(spark, scratch):
    """Wallets of each file span the whole range, so only the filters inside files can tell."""
    n, path = 40, f"{scratch}/table"
    ids = spark.range(0, n * 500, 1, n).select("id", F.sha2(F.concat(F.lit("w"), F.col("id").cast("string")), 256).alias("wallet"))
    append_rows(ids.repartition(n, F.col("id") % n).select("id", "wallet"), path)
    asked = ids.where("id = 77").first().wallet
    found = spark.read.parquet(path).where(F.col("wallet") == asked)
    assert _rows_read(found) <= 2 * n * 500 / len(_files(path)) and found.count() == 1


def test_streams_run_and_restart_with_state_on_disk(spark, data_dir, scratch):
    df = spark.read.parquet(f"{data_dir}/sf0.001/token_balances.parquet")
    previous = {key: spark.conf.get(key, None) for key in LARGE_STATE_CONF}
    for key, value in LARGE_STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        for part in (0, 1):
            df.where(F.col("id") % 2 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            source = spark.readStream.schema(S.SNAPSHOTS).parquet(f"{scratch}/in")
            stream_latest(source, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        view = latest_view(spark, f"{scratch}/out")
        assert _rows(view.select("wallet", "symbol", "balance")) == _rows(
            lookups.latest_balances(catalog.balances(spark, f"{data_dir}/sf0.001")).select("wallet", "symbol", "balance"))
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
