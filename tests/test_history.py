"""Jobs over the whole history, on hand-built rows."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import history, lookups
from tidemark.operators.closes import daily_balances

from tests.helpers import TOKEN_A, TOKEN_B, WALLET_1, WALLET_2, snapshots, ts

NOON = ts(2026, 1, 5, 12)
DAY = timedelta(days=1)


def test_changes_cross_days_and_skip_ties(spark):
    rows = [(1, NOON, WALLET_1, TOKEN_A, "X", 5), (2, NOON + DAY, WALLET_1, TOKEN_A, "X", 5),
            (3, NOON + 4 * DAY, WALLET_1, TOKEN_A, "Y", 9), (4, NOON + 4 * DAY, WALLET_1, TOKEN_A, "Y", 7),
            (5, NOON + 4 * DAY + timedelta(hours=1), WALLET_1, TOKEN_A, "Y", 1), (6, NOON, WALLET_1, TOKEN_B, "X", 8)]
    got = history.balance_changes(snapshots(spark, rows)).orderBy("changed_at").collect()
    assert [(r.previous_balance, r.balance, r.change) for r in got] == [(5, 7, 2), (7, 1, -6)]
    assert got[0].changed_at - got[0].previous_at == 3 * DAY


def test_positions_carry_the_other_side(spark):
    rows = [(1, NOON, WALLET_1, TOKEN_A, "aX", 5), (2, NOON + 3 * DAY, WALLET_1, TOKEN_B, "dX", 8),
            (3, NOON, WALLET_2, TOKEN_A, "ax", 5)]
    got = history.net_positions(snapshots(spark, rows), [history.Market("X", "aX", "dX")]).orderBy("day").collect()
    assert [tuple(r) for r in got] == [(WALLET_1, "X", date(2026, 1, 5), 5, 0, 5), (WALLET_1, "X", date(2026, 1, 8), 5, 8, -3)]


def test_downsampling_keeps_closes_and_is_idempotent(spark):
    rows = [(k, NOON + timedelta(hours=5 * k), WALLET_1, TOKEN_A, "X", k) for k in range(30)]
    df, as_of = snapshots(spark, rows), NOON + 5 * DAY
    small = history.downsample_history(df, as_of, days=2)
    assert df.count() > small.count() and small.where(F.col("queried_at") >= F.lit(NOON + 3 * DAY)).count() == 15
    for report in (daily_balances, lookups.latest_balances):
        assert sorted(report(small).collect()) == sorted(report(df).collect())
    assert sorted(history.downsample_history(small, as_of, days=2).collect()) == sorted(small.collect())


def test_coverage_of_the_watch_list(spark):
    wallets = spark.createDataFrame([(WALLET_2.upper(),), ("0x12",)], "wallet string")
    tokens = spark.createDataFrame([("x", TOKEN_A, 18), ("x", TOKEN_B, 300)],
                                   "label string, address string, fallback_decimals smallint")
    df = snapshots(spark, [(1, NOON, WALLET_1, TOKEN_A, "X", 5), (2, NOON + DAY, WALLET_2, TOKEN_A, "X", 5)])
    got = history.watchlist_coverage(df, wallets, tokens, NOON).collect()
    assert sorted((r.wallet, r.listed, r.last_seen is None) for r in got) == [(WALLET_2, True, True), (WALLET_1, False, False)]


def test_audit_names_each_problem(spark):
    rows = [(1, NOON, WALLET_1, TOKEN_A, "X", 5), (2, NOON, WALLET_1, TOKEN_A, "X", 5), (3, NOON, WALLET_1, TOKEN_A, "X", 6),
            (4, NOON, WALLET_2, TOKEN_A, "X", 5), (5, NOON, WALLET_2, TOKEN_B, "X", 5)]
    df = snapshots(spark, rows)
    assert sorted(map(tuple, history.audit_snapshots(df).collect())) == [
        (1, "conflict"), (2, "conflict"), (2, "repeat"), (3, "conflict")]
    broken = (df.where("id = 5").withColumn("wallet", F.upper("wallet")).withColumn("balance", F.lit(Decimal(4)).cast("decimal(37,18)"))
              .withColumn("day_bucket", F.date_add("day_bucket", 1)).withColumn("week_bucket", F.date_add("week_bucket", 1)))
    assert sorted(r.problem for r in history.audit_snapshots(broken).collect()) == ["bad_balance", "bad_day", "bad_wallet", "bad_week"]
