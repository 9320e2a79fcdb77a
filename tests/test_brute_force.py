"""Call decoding, assembly and run records against a plain-Python version."""

from __future__ import annotations

from decimal import Decimal, localcontext

import pytest

from tidemark.operators import calls
from tidemark.plans import catalog


def py_address(text):
    if text is None:
        return None
    t = text.strip()
    if t[:2] in ("0x", "0X"):
        t = t[2:]
    if len(t) == 40 and all(c in "0123456789abcdefABCDEF" for c in t):
        return "0x" + t.lower()
    return None


def py_decode(method, hex_text, error):
    if error is not None or hex_text is None or not hex_text.startswith("0x"):
        return None
    body = hex_text[2:]
    if not all(c in "0123456789abcdefABCDEF" for c in body):
        return None
    if method in ("balanceOf", "decimals"):
        if len(body) != 64:
            return None
        value = int(body, 16)
        if method == "decimals" and value > 255:
            return None
        return str(value)
    if method == "symbol":
        if len(body) % 2 or len(body) < 128:
            return None
        raw = bytes.fromhex(body)
        offset = int.from_bytes(raw[:32], "big")
        if offset < 32 or offset % 32 or offset + 32 > len(raw):
            return None
        length = int.from_bytes(raw[offset:offset + 32], "big")
        data = raw[offset + 32: offset + 32 + length]
        if len(data) != length or any(raw[offset + 32 + length:]):
            return None
        try:
            return data.decode("utf-8")
        except UnicodeDecodeError:
            return None
    return None


def py_scale(raw, decimals):
    if raw is None or decimals is None or not raw.isdigit():
        return None
    with localcontext() as ctx:
        ctx.prec = 400
        value = Decimal(raw).scaleb(-int(decimals))
        if value != value.quantize(Decimal("1e-18")) or abs(value) >= Decimal(10) ** 19:
            return None
        return value


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decode_and_assemble_match_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    raw = spark.read.parquet(f"{root}/call_results.parquet").collect()
    tokens = spark.read.parquet(f"{root}/watch_tokens.parquet").collect()

    decoded = catalog.run_decode_call_results(spark, root).collect()
    assert len(decoded) == len(raw)
    want = sorted((r.run_id, (r.wallet or "").lower(), (r.token_address or "").lower(), r.method,
                   py_decode(r.method, r.result_hex, r.error)) for r in raw)
    got = sorted((r.run_id, r.wallet, r.token_address, r.method, r.value) for r in decoded)
    assert got == want

    fallback = {}
    for t in tokens:
        addr = py_address(t.address)
        ok = (addr and t.label is not None and 1 <= len(t.label) <= 100
              and t.fallback_decimals is not None and 0 <= t.fallback_decimals <= 255)
        if ok:
            fallback[addr] = min(fallback.get(addr, (t.label, t.fallback_decimals)),
                                 (t.label, t.fallback_decimals))
    pairs: dict = {}
    for r in raw:
        key = (r.run_id, r.wallet.lower(), r.token_address.lower())
        p = pairs.setdefault(key, {"at": r.queried_at})
        p["at"] = max(p["at"], r.queried_at)
        v = py_decode(r.method, r.result_hex, r.error)
        if v is not None:
            p[r.method] = max(p.get(r.method, v), v)
    expected = {}
    runs: dict = {}
    for key, p in pairs.items():
        dec = p.get("decimals")
        dec = int(dec) if dec is not None else fallback.get(key[2], (None, None))[1]
        bal = py_scale(p.get("balanceOf"), dec) if "balanceOf" in p else None
        ok = "balanceOf" in p and "symbol" in p and dec is not None and bal is not None
        if ok:
            expected[key] = (p["symbol"], dec, p["balanceOf"], bal)
        r = runs.setdefault(key[0], [None, 0, 0])
        r[0] = p["at"] if r[0] is None else max(r[0], p["at"])
        r[1 if ok else 2] += 1
    got = {(r.run_id, r.wallet, r.token_address): (r.symbol, r.decimals, r.raw_balance, r.balance)
           for r in catalog.run_assemble_snapshots(spark, root).collect()}
    assert got == expected

    tokens_df = spark.read.parquet(f"{root}/watch_tokens.parquet")
    outcomes = calls.pair_outcomes(calls.decode_call_results(
        spark.read.parquet(f"{root}/call_results.parquet")), tokens_df)
    got_runs = {r.run_id: [r.last_run_at, r.rows_ok, r.rows_failed, r.succeeded]
                for r in calls.record_run(outcomes).collect()}
    assert got_runs == {k: [v[0], v[1], v[2], v[2] == 0] for k, v in runs.items()}
