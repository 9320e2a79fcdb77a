"""Streams and writers over tables of several layouts; odd amounts."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tidemark.functions.amounts import exact_decimal
from tidemark.operators import comparisons, lookups
from tidemark.plans import catalog
from tidemark.plans.status import merge_run_status
from tidemark.schema import SNAPSHOTS
from tidemark.sources.tables import read_balances

from tests.helpers import TOKEN_A, WALLET_1, plan_text, snapshots, ts

AS_OF = ts(2026, 3, 1, 12)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streams_read_a_file_a_folder_and_a_partitioned_folder(spark, data_dir, tmp_path):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/token_balances.parquet")
    stored.repartition(3).write.parquet(f"{tmp_path}/plain/token_balances.parquet")
    stored.repartition(2).write.partitionBy("day_bucket").parquet(f"{tmp_path}/days/token_balances.parquet")
    want = _rows(catalog.run_latest_balances(spark, f"{data_dir}/sf0.001"))
    for root in (f"{data_dir}/sf0.001", f"{tmp_path}/plain", f"{tmp_path}/days"):
        assert len(want) > 0
        assert catalog.run_stream_latest(spark, root).count() == len(want)
    with pytest.raises(FileNotFoundError):
        catalog.run_stream_latest(spark, str(tmp_path))


def _pair(spark, previous: str, current: str):
    return snapshots(spark, [(1, ts(2026, 2, 28, 11), WALLET_1, TOKEN_A, "AAA", previous),
                             (2, ts(2026, 3, 1, 11), WALLET_1, TOKEN_A, "AAA", current)])


def test_large_balances_are_compared_exactly(spark):
    previous = Decimal("5000000000000000000.000000000000000005")
    with localcontext() as exact:
        exact.prec = 60
        over = previous + Decimal("500000000000000000.000000000000000001")
        level = previous + Decimal("500000000000000000.000000000000000000")
    assert comparisons.significant_moves(_pair(spark, previous, over), AS_OF).count() == 1
    assert comparisons.significant_moves(_pair(spark, previous, level), AS_OF).count() == 0


def test_percents_of_any_size_match_decimal_arithmetic(spark):
    draw = random.Random(3)
    pairs = [(Decimal("1E-18"), Decimal(20000)), (Decimal(8), Decimal("8.0004")), (Decimal("1E-18"), Decimal(9 * 10 ** 18))]
    for _ in range(300):
        low, high = (Decimal(draw.randint(1, 9 * 10 ** draw.randint(1, 36))).scaleb(-18) for _ in range(2))
        pairs.append((low, high))
    df = spark.createDataFrame(pairs, "base decimal(37,18), current decimal(37,18)")
    from pyspark.sql import functions as F

    got = df.select("base", "current", comparisons._rounded_percent(F.col("current"), F.col("base")).alias("p"))
    with localcontext() as exact:
        exact.prec = 120
        for base, current, percent in got.collect():
            want = ((current - base) / base * 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert percent == (want if abs(want) < Decimal(10) ** 36 else None), (base, current)


def test_an_overflowing_total_leaves_other_tokens(spark):
    rows = [(k, ts(2026, 3, 1, 11, 30), WALLET_1, TOKEN_A, "AAA", 9 * 10 ** 18) for k in range(12)]
    totals = {r["symbol"]: r["total_balance"] for r in comparisons.token_totals(
        snapshots(spark, rows + [(99, ts(2026, 3, 1, 11, 30), WALLET_1, "0xb", "BBB", 5)]), AS_OF).collect()}
    assert totals == {"AAA": None, "BBB": Decimal(5)}


def test_one_wallet_reaches_the_scan(spark, data_dir):
    df = read_balances(spark, f"{data_dir}/sf0.001/token_balances.parquet", lower_wallets=True)
    for found in (lookups.latest_balance(df, WALLET_1, TOKEN_A), lookups.balance_history(df, WALLET_1)):
        assert f"EqualTo(wallet,{WALLET_1})" in plan_text(found)


def test_a_merged_failure_outlasts_newer_snapshots(spark, tmp_path):
    runs = spark.createDataFrame([(1, ts(2026, 3, 1), False, 0, 3)],
                                 "run_id long, last_run_at timestamp, succeeded boolean, rows_ok long, rows_failed long")
    old = snapshots(spark, [(1, ts(2026, 2, 1), WALLET_1, TOKEN_A, "AAA", 1)])
    new = snapshots(spark, [(2, ts(2026, 3, 2), WALLET_1, TOKEN_A, "AAA", 1)])
    for stored in (old, old.union(new)):
        status = merge_run_status(spark, f"{tmp_path}/status", runs, stored).first()
        assert status["succeeded"] is False


def test_extreme_exponents_are_no_amounts(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("1e2147483647",), ("1e-2147483648",), ("1e99999999999999999999",), ("2e1",)], "t string")
    assert [r[0] for r in df.select(exact_decimal(F.col("t"))).collect()] == [None, None, None, Decimal(20)]


def test_an_empty_table_is_read_as_empty(spark, tmp_path):
    spark.createDataFrame([], SNAPSHOTS).write.partitionBy("day_bucket").parquet(f"{tmp_path}/none")
    assert read_balances(spark, f"{tmp_path}/none").count() == 0
