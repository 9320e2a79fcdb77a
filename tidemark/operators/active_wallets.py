"""Distinct wallets over any span of days, from one small summary a day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.buckets import utc_day

#: Binary logarithm of a sketch's registers: a relative standard error of 0.8 %.
PRECISION = 14


def wallet_sketches(df: DataFrame) -> DataFrame:
    """(day, wallets): a HyperLogLog sketch of the wallets polled on each UTC day.

    Sketches of a day can be made in parts and merged, so late rows are added by a
    sketch of their own.
    """
    return df.groupBy(utc_day(F.col("queried_at")).alias("day")).agg(F.hll_sketch_agg("wallet", PRECISION).alias("wallets"))


def active_wallets(sketches: DataFrame, spans: Iterable[int] = (1, 7, 30)) -> DataFrame:
    """(day, wallets_1d, wallets_7d, ...): about how many wallets were polled in the days that end with each.

    ``sketches`` holds one or more :func:`wallet_sketches` a day. Days without one get
    no row, but count towards the length of a span.
    """
    spans = list(spans)
    known = sketches.select(F.col("day").alias("end")).distinct()
    until = F.explode(F.sequence("day", F.date_add("day", max(spans) - 1))).alias("end")
    reach = F.date_diff("end", "day")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(reach < n, F.col("wallets")))).alias(f"wallets_{n}d")
              for n in spans]
    return (sketches.select("day", "wallets", until).join(known, "end", "left_semi")
            .groupBy("end").agg(*counts).withColumnRenamed("end", "day"))
