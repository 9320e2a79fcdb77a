"""Reports and comparisons against plain-Python versions on random histories."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from tidemark.operators import comparisons, monitoring, reports

from tests.helpers import monday, snapshots, ts

# Made-up wallets and token contracts; two contracts share the symbol "M".
WALLETS = ["0x" + format(i, "040x") for i in (1, 2, 3)]
TOKENS = [("0x" + "a" * 40, "A"), ("0x" + "b" * 40, "M"), ("0x" + "c" * 40, "M")]


def _history(seed: int, n: int = 260, start=None, days: int = 40):
    rng = random.Random(seed)
    start = start or ts(2026, 1, 1)
    rows = []
    for i in range(n):
        wallet = rng.choice(WALLETS)
        token, symbol = rng.choice(TOKENS)
        at = start + timedelta(minutes=rng.randrange(0, 60 * 24 * days, 30))  # ties happen
        balance = rng.choice([Decimal(0), Decimal(rng.randrange(1, 10**6)) / 1000,
                              Decimal(rng.randrange(1, 10**9))])
        rows.append((rng.randrange(10**9), at, wallet, token, symbol, balance))
    ids = rng.sample(range(1, 10**6), len(rows))
    return [(ids[i],) + r[1:] for i, r in enumerate(rows)]


def _closes(rows, week=False):
    best = {}
    for rid, at, wallet, token, symbol, bal in rows:
        day = at.date()
        bucket = monday(day) if week else day
        key = (wallet, symbol, bucket)
        if key not in best or (at, rid) > best[key][0]:
            best[key] = ((at, rid), token, bal)
    return {k: (v[1], v[2]) for k, v in best.items()}


def _kept(closes, n):
    per_wallet = defaultdict(set)
    for wallet, _, bucket in closes:
        per_wallet[wallet].add(bucket)
    keep = {w: set(sorted(b, reverse=True)[:n]) for w, b in per_wallet.items()}
    series = defaultdict(list)
    for (wallet, symbol, bucket), (token, bal) in closes.items():
        if bucket in keep[wallet]:
            series[(wallet, symbol)].append((bucket, token, bal))
    return {k: sorted(v) for k, v in series.items()}


def _pct(change, prev):
    return 0.0 if prev == 0 else float(change) / float(prev) * 100


def _apy(change, prev, days):
    if prev == 0 or days <= 0:
        return 0.0
    factor = 1 + float(change) / float(prev)
    if factor <= 0:
        return 0.0
    try:
        v = (factor ** (365.0 / days) - 1) * 100
    except OverflowError:
        return 0.0
    return v if math.isfinite(v) else 0.0


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_daily_report_and_yield(spark, seed):
    rows = _history(seed)
    df = snapshots(spark, rows)
    series = _kept(_closes(rows), 5)
    want = {}
    for (wallet, symbol), points in series.items():
        for (_, _, prev), (day, token, cur) in zip(points, points[1:]):
            want[(wallet, symbol, day)] = (token, cur, prev, cur - prev)
    got = {(r.wallet, r.symbol, r.day): r for r in reports.daily_report(df, 5).collect()}
    assert set(got) == set(want)
    for key, (token, cur, prev, change) in want.items():
        r = got[key]
        assert (r.token_address, r.current_balance, r.previous_balance, r.change) == (token, cur, prev, change)
        assert _close(r.change_percent, _pct(change, prev)) and _close(r.apy, _apy(change, prev, 1))
    yields = {(r.wallet, r.symbol): r for r in reports.daily_yield(df, 5).collect()}
    assert set(yields) == {k for k, p in series.items() if len(p) >= 2}
    for key, r in yields.items():
        first, last = series[key][0], series[key][-1]
        assert (r.from_date, r.to_date, r.start_balance, r.end_balance, r.token_address) == (
            first[0], last[0], first[2], last[2], last[1])


@pytest.mark.parametrize("seed", [4, 5])
def test_weekly_report(spark, seed):
    rows = _history(seed)
    series = _kept(_closes(rows, week=True), 3)
    got = {(r.wallet, r.symbol): r for r in reports.weekly_report(snapshots(spark, rows), 3).collect()}
    assert set(got) == set(series)
    for key, points in series.items():
        r = got[key]
        (b0, _, first), (b1, token, cur) = points[0], points[-1]
        prev = first if len(points) > 1 else Decimal(0)
        change = cur - prev if len(points) > 1 else Decimal(0)
        days = (b1 - b0).days
        assert (r.week_start, r.week_end, r.token_address) == (b0, b1 + timedelta(days=7), token)
        assert (r.current_balance, r.previous_balance, r.change) == (cur, prev, change)
        assert _close(r.change_percent, _pct(change, prev))
        assert _close(r.daily_avg_change, float(change) / days if days > 0 else 0.0)
        assert _close(r.apy, _apy(change, prev, days))


@pytest.mark.parametrize("seed", [6, 7])
def test_compare_as_of_and_missed_polls(spark, seed):
    rows = _history(seed)
    df = snapshots(spark, rows)
    as_of = ts(2026, 1, 25, 12)
    newest_now, newest_then = {}, {}
    for rid, at, wallet, token, symbol, bal in rows:
        key = (wallet, token)
        if at <= as_of and (key not in newest_now or (at, rid) > newest_now[key][0]):
            newest_now[key] = ((at, rid), bal)
        if at <= as_of - timedelta(hours=24) and (
                key not in newest_then or (at, rid) > newest_then[key][0]):
            newest_then[key] = ((at, rid), bal)
    want = {k: (newest_now[k][1], newest_then[k][1]) for k in newest_then}
    got = {(r.wallet, r.token_address): (r.balance_now, r.balance_24h_ago)
           for r in comparisons.compare_as_of(df, as_of).collect()}
    assert got == want

    step = 6 * 3600
    end = int(as_of.timestamp())
    last_ok = (end - 120 - 1) // step  # greatest slot whose start + 2 min precedes as_of
    filled = defaultdict(set)
    for rid, at, wallet, token, symbol, bal in rows:
        if at <= as_of:
            filled[(wallet, symbol)].add(int(at.timestamp()) // step)
    want_runs = set()
    for key, slots in filled.items():
        run = []
        for k in range(min(slots) + 1, last_ok + 1):
            if k in slots:
                if run:
                    want_runs.add((key, run[0], len(run)))
                run = []
            else:
                run.append(k)
        if run:
            want_runs.add((key, run[0], len(run)))
    got_runs = {((r.wallet, r.symbol), int(r.first_missed.timestamp()) // step, r.missed_count)
                for r in monitoring.missed_polls(df, as_of, timedelta(hours=6)).collect()}
    assert got_runs == want_runs


@pytest.mark.parametrize("seed", [8, 9, 10])
def test_significant_moves_and_totals(spark, seed):
    from decimal import ROUND_HALF_UP, localcontext

    as_of = ts(2026, 1, 20, 12)
    rows = _history(seed, n=300, start=as_of - timedelta(hours=27), days=2)
    df = snapshots(spark, rows)

    def newest(lo, hi):
        best = {}
        for rid, at, wallet, token, symbol, bal in rows:
            if lo <= at <= hi:
                key = (wallet, token)
                if key not in best or (at, rid) > best[key][0]:
                    best[key] = ((at, rid), bal, symbol)
        return best

    cur = newest(as_of - timedelta(hours=2), as_of)
    prev = newest(as_of - timedelta(hours=26), as_of - timedelta(hours=23))
    want = {}
    with localcontext() as ctx:
        ctx.prec = 100
        for key in cur.keys() & prev.keys():
            c, p = cur[key][1], prev[key][1]
            if p != 0 and abs(c - p) > Decimal("0.1") * p:
                pct = ((c - p) * 100 / p).quantize(Decimal("0.01"), ROUND_HALF_UP)
                want[key] = (cur[key][2], c, p, pct)
    got = {(r.wallet, r.token_address): (r.symbol, r.current_balance, r.previous_balance,
                                         r.change_percent)
           for r in comparisons.significant_moves(df, as_of).collect()}
    assert got == want and len(want) >= 2

    hour = [r for r in rows if as_of - timedelta(hours=1) <= r[1] <= as_of]
    totals = defaultdict(lambda: [Decimal(0), 0, None, None])
    for rid, at, wallet, token, symbol, bal in hour:
        t = totals[token]
        t[0] += bal
        t[1] += 1
        if t[2] is None or (at, rid) > t[2]:
            t[2], t[3] = (at, rid), symbol
    got = {r.token_address: (r.total_balance, r.wallet_count, r.symbol)
           for r in comparisons.token_totals(df, as_of).collect()}
    assert got == {k: (v[0], v[1], v[3]) for k, v in totals.items()} and len(got) >= 2
