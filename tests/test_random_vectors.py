"""Scalar functions against Python's exact arithmetic on seeded random inputs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from tidemark.functions import exact_decimal, rfc3339_utc, scale_raw
from tidemark.functions.abi import uint256_word

N = 400


def _py_exact(text: str):
    with localcontext() as ctx:
        ctx.prec = 200
        try:
            v = Decimal(text)
        except Exception:
            return None
        if not v.is_finite() or abs(v) >= Decimal(10) ** 19:
            return None
        if v != v.quantize(Decimal("1e-18")):
            return None
        return v


def _random_number_text(rng: random.Random) -> str:
    sign = rng.choice(["", "", "-", "+"])
    whole = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 21)))
    frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 21)))
    text = sign + whole
    if frac or rng.random() < 0.2:
        text += "." + frac
    if rng.random() < 0.2:
        text += rng.choice("eE") + rng.choice(["", "-", "+"]) + str(rng.randint(0, 25))
    if not any(c.isdigit() for c in text):
        text += "0"
    return text


def test_exact_decimal_random(spark):
    rng = random.Random(11)
    texts = [_random_number_text(rng) for _ in range(N)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(exact_decimal(F.col("s"))).collect()]
    for text, value in zip(texts, got):
        assert value == _py_exact(text), text


def test_scale_raw_random(spark):
    rng = random.Random(12)
    rows = []
    for _ in range(N):
        raw = str(rng.choice([0, 1, rng.randrange(10**6), rng.randrange(10**30), rng.randrange(2**256)]))
        rows.append((raw, rng.choice([0, 2, 6, 8, 18, 19, 24, 40])))
    df = spark.createDataFrame(rows, "raw string, d smallint")
    got = [r[0] for r in df.select(scale_raw(F.col("raw"), F.col("d"))).collect()]
    for (raw, d), value in zip(rows, got):
        assert value == _py_exact(f"{raw}E-{d}"), (raw, d)


def test_uint256_random(spark):
    rng = random.Random(13)
    values = [rng.randrange(2 ** rng.choice([8, 64, 119, 120, 121, 128, 200, 256])) for _ in range(N)]
    values += [0, 2**120 - 1, 2**120, 2**256 - 1]
    hexes = ["0x" + format(v, "064x") if i % 2 else "0x" + format(v, "064X")
             for i, v in enumerate(values)]
    df = spark.createDataFrame([(h,) for h in hexes], "h string")
    got = [r[0] for r in df.select(uint256_word(F.col("h"))).collect()]
    assert got == [str(v) for v in values]


def test_rfc3339_random(spark):
    rng = random.Random(14)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = [rng.randrange(-10**15, 4 * 10**15) for _ in range(N)]
    df = spark.createDataFrame([(m,) for m in micros], "m long")
    got = [r[0] for r in df.select(rfc3339_utc(F.timestamp_micros("m"))).collect()]
    want = [(epoch + timedelta(microseconds=m)).strftime("%Y-%m-%dT%H:%M:%S.%fZ") for m in micros]
    assert got == want
