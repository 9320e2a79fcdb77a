"""Watch list, call decoding, snapshot assembly and the ingest job."""

from __future__ import annotations

import os
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.operators import calls, monitoring, watchlist
from tidemark.plans import catalog
from tidemark.plans.ingest import IngestTargets, ingest_run

from tests.helpers import TOKEN_A, TOKEN_B, WALLET_1, ts


def word(n: int) -> str:
    return "0x" + format(n, "064x")


def abi_string(text: bytes, offset: int = 32, pad: str = "00") -> str:
    body = text.hex()
    padded = body + pad * ((-len(text)) % 32)
    return "0x" + format(offset, "064x") + format(len(text), "064x") + padded


def test_decode_vectors(spark):
    t = ts(2026, 3, 2, 1)
    rows = [
        ("balanceOf", word(0), None, "0"),
        ("balanceOf", word(1), None, "1"),
        ("balanceOf", word(2**256 - 1), None, str(2**256 - 1)),
        ("balanceOf", word(2**119 + 12345), None, str(2**119 + 12345)),
        ("balanceOf", word(2**121 + 7), None, str(2**121 + 7)),
        ("balanceOf", "0x" + "AB" * 32, None, str(int("AB" * 32, 16))),
        ("balanceOf", word(5)[:-1], None, None),        # 63 digits
        ("balanceOf", "0x", None, None),                # empty payload
        ("balanceOf", None, "execution reverted", None),
        ("decimals", word(18), None, "18"),
        ("decimals", word(256), None, None),
        ("symbol", abi_string(b"XDAI"), None, "XDAI"),
        ("symbol", abi_string("ÆTHR".encode()), None, "ÆTHR"),
        ("symbol", abi_string(b" a b "), None, " a b "),
        ("symbol", abi_string(b"\xff\xfe"), None, None),  # not UTF-8
        ("symbol", abi_string(b"XDAI")[:100], None, None),  # truncated
        ("symbol", abi_string(b"XDAI", pad="11"), None, None),  # dirty padding
        ("symbol", None, "timeout", None),
        ("symbol", "0x" + "f" * 64 + abi_string(b"X")[66:], None, None),  # offset beyond 2^63
        ("symbol", "0x" + format(2**59, "064x") + abi_string(b"X")[66:], None, None),
        ("symbol", abi_string(b"X")[:66] + "f" * 64 + abi_string(b"X")[130:], None, None),
        ("symbol", abi_string(b""), None, ""),
        ("balanceOf", "0X" + "0" * 63 + "1", None, None),  # upper-case prefix
    ]
    df = spark.createDataFrame(
        [(1, t, WALLET_1, TOKEN_A, m, h, e) for m, h, e, _ in rows], S.CALL_RESULTS)
    got = calls.decode_call_results(df).collect()
    assert [r.value for r in got] == [v for *_, v in rows]
    reasons = [r.reason for r in got]
    assert reasons[8] == "call_error" and reasons[17] == "call_error"
    assert reasons[6] == "malformed" and reasons[0] is None


def _pair_calls(run, wallet, token, bal, dec, sym, t):
    out = []
    for method, value in (("balanceOf", bal), ("decimals", dec), ("symbol", sym)):
        if value is None:
            out.append((run, t, wallet, token, method, None, "rate limited"))
        else:
            out.append((run, t, wallet, token, method, value, None))
    return out


def test_assemble_with_fallback_and_drops(spark):
    t = ts(2026, 3, 2, 1)
    tokens = spark.createDataFrame(
        [("A", TOKEN_A.upper().replace("0X", "0x"), 6), ("B", TOKEN_B, 18)], S.WATCH_TOKENS)
    rows = (
        _pair_calls(1, WALLET_1, TOKEN_A, word(1500000), None, abi_string(b"AAA"), t)          # fallback 6
        + _pair_calls(1, WALLET_1, TOKEN_B, word(10**18), word(18), None, t)                   # no symbol
        + _pair_calls(2, WALLET_1, "0x" + "c" * 40, word(7), None, abi_string(b"C"), t)  # no fallback
        + _pair_calls(2, WALLET_1, TOKEN_B, word(10**18), word(18), abi_string(b"BBB"), t)
        + _pair_calls(2, WALLET_1, TOKEN_B, word(10**18), word(18), abi_string(b"BBB"), t)     # repeat
    )
    decoded = calls.decode_call_results(spark.createDataFrame(rows, S.CALL_RESULTS))
    got = calls.assemble_snapshots(decoded, tokens).orderBy("run_id").collect()
    assert [(r.run_id, r.symbol, r.decimals, r.balance, r.used_fallback) for r in got] == [
        (1, "AAA", 6, Decimal("1.5"), True), (2, "BBB", 18, Decimal(1), False)]
    runs = calls.record_run(calls.pair_outcomes(decoded, tokens)).orderBy("run_id").collect()
    assert [(r.run_id, r.succeeded, r.rows_ok, r.rows_failed) for r in runs] == [
        (1, False, 1, 1), (2, False, 1, 1)]


def test_validate_addresses(spark):
    good = ["0x" + "ab" * 20, "AB" * 20, "0X" + "0" * 40, " \t0x" + "F" * 40 + " "]
    bad = ["0x" + "a" * 39, "0x" + "a" * 41, "0x" + "g" * 40, "", "0x", "0x" + "a" * 40 + "\n1"]
    wallets = spark.createDataFrame([(w,) for w in good + bad], S.WATCH_WALLETS)
    tokens = spark.createDataFrame(
        [("ok", TOKEN_A, 0), (None, TOKEN_A, 6), ("x" * 101, TOKEN_A, 6), ("", "nothex", 300)], S.WATCH_TOKENS)
    got = watchlist.validate_watchlist(wallets, tokens).collect()
    assert [r.valid for r in got[: len(good) + len(bad)]] == [True] * 4 + [False] * 6
    assert got[3].address == "0x" + "f" * 40
    assert [r.reasons for r in got[-4:]] == [
        [], ["bad_label"], ["bad_label"], ["bad_address", "bad_decimals", "bad_label"]]


def test_normalize_is_idempotent(spark):
    wallets = spark.createDataFrame([(" 0X" + "Ab" * 20 + "\t",)], S.WATCH_WALLETS)
    once = watchlist.normalize_addresses(wallets).first().address
    again = watchlist.normalize_addresses(
        spark.createDataFrame([(once,)], S.WATCH_WALLETS)).first().address
    assert once == again == "0x" + "ab" * 20


@pytest.mark.parametrize("minutes,ok", [(1 / 60, True), (0.5, True), (1, True), (5, True),
                                        (30, True), (60, True), (720, True), (1440, True),
                                        (7 / 60, False), (7, False), (45, False), (300, False),
                                        (90, False)])
def test_poll_interval_rule(minutes, ok):
    interval = timedelta(minutes=minutes)
    if ok:
        monitoring.check_interval(interval)
    else:
        with pytest.raises(ValueError):
            monitoring.check_interval(interval)


def test_ingest_job_writes_and_ids(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    base = catalog.balances(spark, root)
    targets = IngestTargets.under(scratch)
    added = catalog.run_ingest(spark, root, targets)
    expected = catalog.run_assemble_snapshots(spark, root)
    assert added.count() == expected.count() > 0
    stored = spark.read.parquet(targets.snapshots)
    assert stored.count() == added.count()
    assert stored.select("id").distinct().count() == stored.count()
    assert stored.agg(F.min("id")).first()[0] > base.agg(F.max("id")).first()[0]
    assert os.path.isdir(targets.rejected_watchlist) and os.path.isdir(targets.rejected_pairs)
    runs = spark.read.parquet(targets.runs)
    calls_df = spark.read.parquet(f"{root}/call_results.parquet")
    assert runs.count() == calls_df.select("run_id").distinct().count()
    # Same content as assembling directly, compared without ids.
    cols = ["wallet", "token_address", "queried_at", "symbol", "decimals", "raw_balance", "balance"]
    assert stored.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert all(d.name.startswith("day_bucket=") for d in os.scandir(targets.snapshots)
               if d.is_dir())


def test_empty_batch_writes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    calls_df = spark.read.parquet(f"{root}/call_results.parquet").limit(0)
    targets = IngestTargets.under(scratch)
    added = ingest_run(calls_df, spark.read.parquet(f"{root}/watch_wallets.parquet").limit(0),
                       spark.read.parquet(f"{root}/watch_tokens.parquet"),
                       catalog.balances(spark, root), targets)
    assert added.count() == 0
    assert not any(os.path.exists(p) for p in (targets.snapshots, targets.runs,
                                               targets.rejected_pairs, targets.rejected_watchlist))


def test_ingest_then_report_equals_report_over_union(spark, data_dir):
    from tidemark.functions.buckets import with_buckets
    from tidemark.operators import reports

    root = f"{data_dir}/odd"
    got = catalog.run_ingest_then_daily_report(spark, root)
    base = catalog.balances(spark, root)
    added = with_buckets(catalog.run_assemble_snapshots(spark, root).drop("run_id", "used_fallback"))
    added = added.withColumn("id", F.lit(None).cast("long"))
    union = base.unionByName(added.select(*base.columns))
    want = reports.daily_report(union.withColumn("id", F.coalesce("id", F.lit(2**62))), 7)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.agg(F.max("day")).first()[0] > base.agg(F.max("day_bucket")).first()[0]
