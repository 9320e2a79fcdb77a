"""Interest kept apart from deposits and withdrawals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.buckets import utc_day, utc_week
from tidemark.operators.closes import newest_per_key
from tidemark.operators.comparisons import scaled_parts
from tidemark.schema import BALANCE, CHANGE

SERIES = ["wallet", "token_address"]
MICROS_PER_YEAR = 365 * 86_400 * 1_000_000


def _allows(balance: Column, percent_micros: Column, change: Column) -> Column:
    """``change <= balance * percent_micros / (100 * a year)`` for positive amounts, decided exactly."""
    gained = scaled_parts(change, F.lit(100 * MICROS_PER_YEAR), "decimal(16,0)")
    allowed = scaled_parts(balance, percent_micros, "decimal(18,0)")
    return F.struct(*gained) <= F.struct(*allowed)


def interest_report(df: DataFrame, highest_rate: int = 50) -> DataFrame:
    """Interest, deposits and withdrawals of each wallet, token contract and UTC week.

    The step from one snapshot to the next is interest if the balance rose by no more
    than ``highest_rate`` percent a year of the one before; any other rise is a deposit,
    any fall a withdrawal. It counts in the week of the later snapshot. Of snapshots at
    one time the greatest ``id`` counts. ``opening_balance`` is the balance before the
    week's first snapshot, or that snapshot's where none precedes, so opening + interest +
    deposits - withdrawals = closing. ``rate_percent`` is the yearly rate over the steps
    that are interest, 0 without any. Sums that don't fit ``decimal(38,18)`` are null.

    Steps are taken within a day, and into a day from the close before it, so that a
    long series is spread over tasks.
    """
    rows = (df.groupBy(*SERIES, "queried_at").agg(F.max(F.struct("id", "symbol", "balance")).alias("row"))
            .select(*SERIES, "queried_at", "row.*", utc_day(F.col("queried_at")).alias("day")))
    point = F.struct("queried_at", "balance")
    closing = (newest_per_key(rows, [*SERIES, "day"], ["balance"])
               .select(*SERIES, "day", F.lag(point).over(Window.partitionBy(*SERIES).orderBy("day")).alias("carried")))
    before = F.lag(point).over(Window.partitionBy(*SERIES, "day").orderBy("queried_at"))
    steps = (rows.withColumn("before", before).join(closing, [*SERIES, "day"])
             .withColumn("before", F.coalesce("before", "carried")).withColumn("week", utc_week(F.col("day"))))

    change = F.col("balance") - F.col("before.balance")
    micros = F.unix_micros("queried_at") - F.unix_micros("before.queried_at")
    allowed = F.col("before.balance").cast("double") * highest_rate / 100 * micros / MICROS_PER_YEAR
    near = F.abs(change.cast("double") - allowed) <= allowed * 1e-9
    within = F.when(near, _allows(F.col("before.balance"), highest_rate * micros, change)).otherwise(
        change.cast("double") <= allowed)
    kind = F.when(change < 0, "out").when((change == 0) | within, "interest").otherwise("in")
    # Falls are subtracted the other way round: negating 38 digits would cost a decimal place.
    size = F.when(change < 0, F.col("before.balance") - F.col("balance")).otherwise(change).cast(CHANGE)
    steps = steps.withColumn("size", size).withColumn("kind", F.when(F.col("before").isNotNull(), kind))

    def total(of: str):
        value = F.when(F.col("kind") == of, F.col("size"))
        return F.when(F.count(value) == 0, F.lit(0).cast(CHANGE)).otherwise(F.try_sum(value).cast(CHANGE)).alias(of)

    lent = F.sum(F.when(F.col("kind") == "interest", F.col("before.balance").cast("double") * micros / MICROS_PER_YEAR))
    weeks = steps.groupBy(*SERIES, "week").agg(
        F.max(F.struct("queried_at", "id", "symbol", "balance")).alias("last"),
        F.min(F.struct("queried_at", F.coalesce("before.balance", "balance").alias("opening"))).alias("first"),
        total("interest"), total("in"), total("out"), F.coalesce(lent, F.lit(0.0)).alias("lent"))
    return weeks.select(
        *SERIES, "last.symbol", "week", F.col("first.opening").cast(BALANCE).alias("opening_balance"), "interest",
        F.col("in").alias("deposits"), F.col("out").alias("withdrawals"), F.col("last.balance").alias("closing_balance"),
        F.when(F.col("lent") > 0, 100 * F.col("interest").cast("double") / F.col("lent")).otherwise(0.0).alias("rate_percent"))
