"""Reports: the weekly vectors and the semantic rules of closes and trims."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import closes, lookups, reports

from tests.helpers import TOKEN_A, TOKEN_B, WALLET_1, snapshots, ts

# Closes oldest first on consecutive Mondays ending 2026-02-23, weeks=4:
# (closes, week_start, change, change_percent, daily_avg_change, apy)
WEEKLY = [
    ([1000], "2026-02-23", 0, 0, 0, 0),
    ([10000, 10100], "2026-02-16", 100, 1, 14.285714, 68.0075),
    ([2000, 2040, 2070, 2100], "2026-02-02", 100, 5, 4.761905, 133.5018),
    ([490, 500], "2026-02-16", 10, 2.040816, 1.428571, 186.7461),
    ([10000, 9500], "2026-02-16", -500, -5, -71.428571, -93.1064),
    ([1000, 0], "2026-02-16", -1000, -100, -142.857143, 0),
    ([0, 100], "2026-02-16", 100, 0, 14.285714, 0),
    ([10000, 11000], "2026-02-16", 1000, 10, 142.857143, 14299.0178),
]


def _weekly_rows(values):
    last = date(2026, 2, 23)
    start = last - timedelta(weeks=len(values) - 1)
    rows = []
    for i, v in enumerate(values):
        d = start + timedelta(weeks=i)
        rows.append((i + 1, ts(d.year, d.month, d.day, 10), WALLET_1, TOKEN_A, "XDAI", v))
    return rows


@pytest.mark.parametrize("values,start,change,pct,avg,apy", WEEKLY)
def test_weekly_report_vectors(spark, values, start, change, pct, avg, apy):
    df = snapshots(spark, _weekly_rows(values))
    (r,) = reports.weekly_report(df, weeks=4).collect()
    assert str(r.week_start) == start and str(r.week_end) == "2026-03-02"
    assert r.change == Decimal(change)
    assert r.current_balance == Decimal(values[-1])
    assert r.previous_balance == (Decimal(values[0]) if len(values) > 1 else 0)
    assert r.change_percent == pytest.approx(pct, abs=1e-6)
    assert r.daily_avg_change == pytest.approx(avg, abs=1e-6)
    assert r.apy == pytest.approx(apy, abs=1.0 if apy > 10000 else 1e-3)


def test_weekly_report_empty_and_two_symbols(spark):
    empty = snapshots(spark, [])
    assert reports.weekly_report(empty).count() == 0
    rows = _weekly_rows([1, 2]) + [(9, ts(2026, 2, 23, 11), WALLET_1, TOKEN_B, "AAA", 5)]
    got = reports.weekly_report(snapshots(spark, rows)).orderBy("symbol").collect()
    assert [r.symbol for r in got] == ["AAA", "XDAI"]


def test_weekly_report_rejects_bad_weeks(spark):
    df = snapshots(spark, _weekly_rows([1, 2]))
    for bad in (-1, 0, 1, 53, "2"):
        with pytest.raises(ValueError):
            reports.weekly_report(df, weeks=bad)
    for bad in (-1, 0, 1, 366):
        with pytest.raises(ValueError):
            reports.daily_report(df, days=bad)
    reports.weekly_report(df, weeks=52)
    reports.daily_report(df, days=365)


def test_shared_bucket_list(spark):
    """Buckets are counted per wallet across symbols: X on days 1-2, Y on 3-4, days=2."""
    rows = [(1, ts(2026, 1, 1, 9), WALLET_1, TOKEN_A, "X", 1), (2, ts(2026, 1, 2, 9), WALLET_1, TOKEN_A, "X", 2),
            (3, ts(2026, 1, 3, 9), WALLET_1, TOKEN_B, "Y", 3), (4, ts(2026, 1, 4, 9), WALLET_1, TOKEN_B, "Y", 4)]
    got = reports.daily_report(snapshots(spark, rows), days=2).collect()
    assert [(r.symbol, str(r.day)) for r in got] == [("Y", "2026-01-04")]


def test_gap_keeps_daily_exponent(spark):
    rows = [(1, ts(2026, 1, 1, 9), WALLET_1, TOKEN_A, "X", 100), (2, ts(2026, 1, 5, 9), WALLET_1, TOKEN_A, "X", 101)]
    (r,) = reports.daily_report(snapshots(spark, rows)).collect()
    assert r.change_percent == pytest.approx(1.0)
    assert r.apy == pytest.approx(3678.3434, abs=1e-3)


def test_overflow_and_zero_guards(spark):
    rows = [(1, ts(2026, 1, 1, 9), WALLET_1, TOKEN_A, "X", 1), (2, ts(2026, 1, 2, 9), WALLET_1, TOKEN_A, "X", 1000),
            (3, ts(2026, 1, 3, 9), WALLET_1, TOKEN_A, "X", 0), (4, ts(2026, 1, 4, 9), WALLET_1, TOKEN_A, "X", 5)]
    got = reports.daily_report(snapshots(spark, rows)).orderBy("day").collect()
    assert [r.change_percent for r in got] == [pytest.approx(99900), pytest.approx(-100), 0.0]
    assert [r.apy for r in got] == [0.0, 0.0, 0.0]


def test_smallest_change_is_exact(spark):
    rows = [(1, ts(2026, 1, 1, 9), WALLET_1, TOKEN_A, "X", Decimal("1.000000000000000001")),
            (2, ts(2026, 1, 2, 9), WALLET_1, TOKEN_A, "X", Decimal("1.000000000000000002"))]
    (r,) = reports.daily_report(snapshots(spark, rows)).collect()
    assert r.change == Decimal("0.000000000000000001")


def test_week_edge_and_tie(spark):
    rows = [(1, ts(2026, 3, 1, 23, 59, 59), WALLET_1, TOKEN_A, "X", 1), (2, ts(2026, 3, 2), WALLET_1, TOKEN_A, "X", 2),
            (3, ts(2026, 3, 2), WALLET_1, TOKEN_A, "X", 3)]
    weeks = closes.weekly_balances(snapshots(spark, rows)).orderBy("week").collect()
    assert [(str(r.week), r.balance) for r in weeks] == [("2026-02-23", 1), ("2026-03-02", 3)]


def test_shared_symbol_merges_series(spark):
    rows = [(1, ts(2026, 1, 1, 9), WALLET_1, TOKEN_A, "MOSS", 1), (2, ts(2026, 1, 1, 10), WALLET_1, TOKEN_B, "MOSS", 2)]
    df = snapshots(spark, rows)
    (latest,) = lookups.latest_balances(df).collect()
    assert latest.token_address == TOKEN_B and latest.balance == 2
    assert lookups.latest_by_token(df).count() == 2


def test_one_wallet_equals_filtered_all(spark, data_dir):
    from tidemark.plans.catalog import balances

    df = balances(spark, f"{data_dir}/sf0.01")
    wallet = df.groupBy("wallet").count().orderBy(F.desc("count")).first()["wallet"]
    one = reports.daily_report(df, 7, wallet=wallet.upper().replace("0X", "0x"))
    allw = reports.daily_report(df, 7).filter(F.col("wallet") == wallet)
    assert one.exceptAll(allw).count() == 0 and allw.exceptAll(one).count() == 0


def test_daily_changes_sum_to_period_yield(spark, data_dir):
    """Daily changes over kept closes add up to the daily yield's change."""
    from tidemark.plans.catalog import balances

    df = balances(spark, f"{data_dir}/sf0.01")
    sums = reports.daily_report(df, 10).groupBy("wallet", "symbol").agg(F.sum("change").alias("s"))
    y = reports.daily_yield(df, 10)
    joined = y.join(sums, ["wallet", "symbol"])
    assert joined.count() == y.count()
    assert joined.filter(F.col("s") != F.col("change")).count() == 0


def test_balance_series_brute_force(spark, data_dir):
    from tidemark.plans.catalog import balances

    df = balances(spark, f"{data_dir}/odd")
    day = closes.daily_balances(df)
    series = {(r.wallet, r.symbol): [(p.x, p.y) for p in r.points]
              for r in reports.balance_series(day, "day").collect()}
    expected: dict = {}
    for r in day.collect():
        expected.setdefault((r.wallet, r.symbol), []).append((r.day, float(r.balance)))
    assert series == {k: sorted(v) for k, v in expected.items()}


def test_row_order_and_partitioning_do_not_matter(spark, data_dir):
    from tidemark.plans.catalog import balances

    df = balances(spark, f"{data_dir}/odd")
    shuffled = df.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    for job in (lambda d: reports.daily_report(d, 31), lambda d: reports.weekly_report(d, 2),
                lambda d: reports.weekly_yield(d, 8), lookups.latest_balances):
        a, b = job(df), job(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
