"""As-of comparison, large moves, totals and lookups on hand-built rows."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from tidemark.operators import comparisons, lookups

from tests.helpers import TOKEN_A, TOKEN_B, WALLET_1, WALLET_2, snapshots, ts

AS_OF = ts(2026, 3, 1, 12)


def test_threshold_is_exact_in_decimal(spark):
    rows = [(1, AS_OF - timedelta(hours=24), WALLET_1, TOKEN_A, "X", Decimal("0.70")),
            (2, AS_OF - timedelta(hours=1), WALLET_1, TOKEN_A, "X", Decimal("0.77")),
            (3, AS_OF - timedelta(hours=24), WALLET_2, TOKEN_A, "X", Decimal("0.70")),
            (4, AS_OF - timedelta(hours=1), WALLET_2, TOKEN_A, "X", Decimal("0.770000000000000001"))]
    got = comparisons.significant_moves(snapshots(spark, rows), AS_OF).collect()
    assert [(r.wallet, r.change_percent) for r in got] == [(WALLET_2, Decimal("10.00"))]


def test_zero_baseline_dropped_and_rounding(spark):
    rows = [(1, AS_OF - timedelta(hours=25), WALLET_1, TOKEN_A, "X", 0),
            (2, AS_OF - timedelta(minutes=5), WALLET_1, TOKEN_A, "X", 5),
            (3, AS_OF - timedelta(hours=25), WALLET_2, TOKEN_A, "X", 3),
            (4, AS_OF - timedelta(minutes=5), WALLET_2, TOKEN_A, "X", 2)]
    got = comparisons.significant_moves(snapshots(spark, rows), AS_OF).collect()
    assert [(r.wallet, r.change_percent) for r in got] == [(WALLET_2, Decimal("-33.33"))]


def test_overcount_and_latest_only(spark):
    rows = [(i, AS_OF - timedelta(minutes=5 * i), WALLET_1, TOKEN_A, "X", 10) for i in range(12)]
    df = snapshots(spark, rows)
    (r,) = comparisons.token_totals(df, AS_OF).collect()
    assert (r.total_balance, r.wallet_count) == (Decimal(120), 12)
    (r,) = comparisons.token_totals(df, AS_OF, latest_only=True).collect()
    assert (r.total_balance, r.wallet_count) == (Decimal(10), 1)


def test_stale_series_compares_with_itself(spark):
    rows = [(1, AS_OF - timedelta(days=3), WALLET_1, TOKEN_A, "X", 7)]
    (r,) = comparisons.compare_as_of(snapshots(spark, rows), AS_OF).collect()
    assert r.difference == 0 and r.balance_now == 7


def test_compare_needs_both_sides(spark):
    rows = [(1, AS_OF - timedelta(hours=2), WALLET_1, TOKEN_A, "X", 7),
            (2, AS_OF - timedelta(hours=30), WALLET_2, TOKEN_A, "X", 1),
            (3, AS_OF - timedelta(hours=1), WALLET_2, TOKEN_A, "X", 4)]
    got = comparisons.compare_as_of(snapshots(spark, rows), AS_OF).collect()
    assert [(r.wallet, r.difference) for r in got] == [(WALLET_2, Decimal(3))]


def test_history_filters_and_limit(spark):
    t = ts(2026, 2, 23, 10)
    rows = [(1, t, WALLET_1, TOKEN_A, "A", Decimal("1.5")), (2, t - timedelta(seconds=1), WALLET_1, TOKEN_B, "B", 2, 6)]
    df = snapshots(spark, rows)
    assert [r.id for r in lookups.balance_history(df).collect()] == [1, 2]
    assert [r.id for r in lookups.balance_history(df, wallet=WALLET_1.upper()[2:]).collect()] == [1, 2]
    assert [r.id for r in lookups.balance_history(df, symbol="B").collect()] == [2]
    assert [r.id for r in lookups.balance_history(df, wallet="", symbol="").collect()] == [1, 2]
    assert lookups.balance_history(df, wallet=WALLET_2).count() == 0
    assert lookups.balance_history(df, limit=1).count() == 1
    for bad in (0, -5, "25", True):
        with pytest.raises(ValueError):
            lookups.balance_history(df, limit=bad)


def _exact_percent(current: str, base: str) -> Decimal:
    from decimal import ROUND_HALF_UP, localcontext

    with localcontext() as ctx:
        ctx.prec = 100
        value = (Decimal(current) - Decimal(base)) * 100 / Decimal(base)
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_percent_rounds_exactly(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.comparisons import _rounded_percent

    # (current, base): exact percents just below, at and above half cents,
    # tiny amounts and amounts near the 19-digit limit.
    cases = [
        ("1.1234499999", "1"), ("1.12345", "1"), ("0.87655", "1"), ("0.8765500001", "1"),
        ("4", "3"), ("5", "3"), ("0.000000000000000009", "0.000000000000000008"),
        ("11234499999", "10000000000"), ("5.7", "0.7"),
        ("1123450000000000000", "1000000000000000000"),
        ("9999999999999999999.999999999999999999", "8901500000000000000.000000000000000001"),
        ("1234499999999999999.999999999999999999", "9999999999999999999.999999999999999999"),
        ("8765500000000000000.000000000000000001", "9999999999999999999.999999999999999999"),
    ]
    df = spark.createDataFrame([(Decimal(c), Decimal(b)) for c, b in cases],
                               "c decimal(37,18), b decimal(37,18)")
    got = [r[0] for r in df.select(_rounded_percent(F.col("c"), F.col("b"))).collect()]
    assert got == [_exact_percent(c, b) for c, b in cases]
    assert got[1] == Decimal("12.35") and got[0] == Decimal("12.34")


def test_latest_as_of_an_instant(spark):
    rows = [(1, AS_OF - timedelta(days=2), WALLET_1, TOKEN_A, "X", 1), (2, AS_OF - timedelta(hours=1), WALLET_1, TOKEN_A, "X", 2),
            (3, AS_OF + timedelta(hours=1), WALLET_1, TOKEN_A, "X", 3)]
    df = snapshots(spark, rows)
    assert [r.balance for r in lookups.latest_balances(df).collect()] == [3]
    assert [r.balance for r in lookups.latest_balances(df, as_of=AS_OF).collect()] == [2]
    assert [r.balance for r in lookups.latest_by_token(df, as_of=AS_OF - timedelta(days=1)).collect()] == [1]
