"""Exact amounts: scaling, text parsing, plain text and time formats."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import exact_decimal, plain_decimal_text, rfc3339_utc, scale_raw, utc_day, utc_week

from tests.helpers import ts

SCALING = [
    ("0", 18, Decimal("0")),
    ("1", 18, Decimal("0.000000000000000001")),
    ("1500000000000000000", 18, Decimal("1.5")),
    ("1500000", 6, Decimal("1.5")),
    ("100", 0, Decimal("100")),
    ("123456789000000000000000000", 18, Decimal("123456789")),
    ("123456789123456789", 18, Decimal("0.123456789123456789")),
    ("999999999999999999", 6, Decimal("999999999999.999999")),
    (str(2**256 - 1), 18, None),           # beyond 19 integer digits: rejected
    ("1", 20, None),                        # needs 20 decimal places
    ("100", 20, Decimal("0.000000000000000001")),  # trailing zeros do not count
    ("12a", 2, None),
    ("-5", 0, None),
    ("", 2, None),
]


def test_scale_raw_vectors(spark):
    df = spark.createDataFrame([(r, d) for r, d, _ in SCALING], "raw string, d smallint")
    got = [r[0] for r in df.select(scale_raw(F.col("raw"), F.col("d"))).collect()]
    assert got == [e for _, _, e in SCALING]


TEXT = [
    ("1.5", Decimal("1.5")), ("0", Decimal("0")), ("1.500000000000000000", Decimal("1.5")),
    ("", None), ("NaN", None), ("n/a", None), ("1,234.5", None), ("null", None),
    ("1e3", Decimal("1000")), ("-2.5E-3", Decimal("-0.0025")), ("+1", Decimal("1")),
    ("0.0000000000000000001", None), ("1234567890123456789", Decimal("1234567890123456789")),
    ("12345678901234567890", None), (str(2**256 - 1), None), (" 1.5", None), (None, None),
]


def test_exact_decimal_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXT], "s string")
    got = [r[0] for r in df.select(exact_decimal(F.col("s"))).collect()]
    assert got == [e for _, e in TEXT]


def test_plain_decimal_text(spark):
    vals = ["1.5", "0", "0.000000000000000001", "100", "1234567890123456789.1"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "b decimal(37,18)")
    assert [r[0] for r in df.select(plain_decimal_text(F.col("b"))).collect()] == vals


def test_buckets_ignore_session_zone(spark):
    df = spark.createDataFrame([(ts(2026, 3, 1, 23, 59, 59),), (ts(2026, 3, 2, 0, 0, 0),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(utc_day(F.col("t")).alias("d")).select("d", utc_week(F.col("d"))).collect()
        text = df.select(rfc3339_utc(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [(str(a), str(b)) for a, b in rows] == [
        ("2026-03-01", "2026-02-23"), ("2026-03-02", "2026-03-02")]
    assert [r[0] for r in text] == ["2026-03-01T23:59:59.000000Z", "2026-03-02T00:00:00.000000Z"]


@pytest.mark.parametrize("micros,text", [(1, "1970-01-01T00:00:00.000001Z"),
                                         (-1, "1969-12-31T23:59:59.999999Z")])
def test_rfc3339_edges(spark, micros, text):
    df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("t"))
    assert df.select(rfc3339_utc(F.col("t"))).first()[0] == text


def test_read_balances_rejects_other_schemas(spark, scratch):
    import pytest as _pytest

    from tidemark.sources.tables import SchemaMismatch, read_balances
    from tests.helpers import TOKEN_A, WALLET_1, snapshots

    good = snapshots(spark, [(1, ts(2026, 1, 1), WALLET_1.upper(), TOKEN_A.upper(), "X", 1)])
    good.write.parquet(f"{scratch}/good")
    (row,) = read_balances(spark, f"{scratch}/good").collect()
    assert row.wallet == WALLET_1.upper().lower() and row.token_address == TOKEN_A
    good.withColumn("balance", F.col("balance").cast("string")).write.parquet(f"{scratch}/text")
    with _pytest.raises(SchemaMismatch):
        read_balances(spark, f"{scratch}/text")
    good.drop("week_bucket").write.parquet(f"{scratch}/short")
    with _pytest.raises(SchemaMismatch):
        read_balances(spark, f"{scratch}/short")
