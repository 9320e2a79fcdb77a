"""Small builders and comparison helpers for the tests."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import duckdb

from tidemark.schema import SNAPSHOTS

UTC = timezone.utc
TABLES = ["token_balances", "legacy_balances", "call_results", "ingest_runs",
          "watch_wallets", "watch_tokens"]

# Wallet and token addresses below are made up for the tests.
WALLET_1 = "0x1234567890123456789012345678901234567890"
WALLET_2 = "0x00000000000000000000000000000000000000aa"
TOKEN_A = "0xaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1"
TOKEN_B = "0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb2"


def ts(*args) -> datetime:
    return datetime(*args, tzinfo=UTC)


def monday(d: date) -> date:
    return d - timedelta(days=d.weekday())


def snapshots(spark, rows):
    """Snapshot rows from (id, queried_at, wallet, token, symbol, balance[, decimals]).

    Buckets are derived here so the tests state only what matters.
    """
    full = []
    for r in rows:
        rid, at, wallet, token, symbol, bal = r[:6]
        decimals = r[6] if len(r) > 6 else 18
        bal = Decimal(str(bal))
        raw = str(int(bal * (Decimal(10) ** decimals)))
        day = at.astimezone(UTC).date()
        full.append((rid, at, wallet, token, symbol, decimals, raw, bal, day, monday(day)))
    return spark.createDataFrame(full, SNAPSHOTS)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple("" if x is None else (f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got_df, con, sql: str) -> int:
    """Spark result and DuckDB SQL agree on columns and rows (any order)."""
    got = sorted((tuple(_norm(x) for x in r) for r in got_df.collect()), key=_key)
    rel = con.sql(sql)
    assert list(got_df.columns) == list(rel.columns)
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
    return len(got)


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def forget_last_commit(checkpoint: str) -> None:
    """Make a stopped stream look as if it had crashed after the writes of its last batch."""
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    os.remove(f"{checkpoint}/commits/{last}")
    os.remove(f"{checkpoint}/commits/.{last}.crc")
