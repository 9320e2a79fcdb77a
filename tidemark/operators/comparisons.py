"""As-of comparisons, large-move detection and per-token totals.

Each is one grouped pass: the two sides of a comparison are two conditional
``max`` aggregates of the same group, so no join and no second scan.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidemark.operators._args import filter_token, filter_wallet, time_range, utc
from tidemark.operators.closes import newest_per_key
from tidemark.schema import BALANCE, CHANGE


def _newest(cond, *payload: str):
    return F.max(F.when(cond, F.struct("queried_at", "id", *payload)))


def compare_as_of(df: DataFrame, as_of, lag: timedelta = timedelta(hours=24),
                  wallet: str | None = None, token_address: str | None = None) -> DataFrame:
    """Latest balance against the latest one at or before ``as_of - lag``.

    Per (wallet, token contract); no row when either side is missing.  There
    is no staleness limit: a series silent for longer than the lag compares
    its newest row with itself.
    """
    end = utc(as_of)
    cutoff = end - lag
    rows = time_range(filter_token(filter_wallet(df, wallet), token_address), None, end)
    agg = rows.groupBy("wallet", "token_address").agg(
        _newest(F.lit(True), "balance").alias("now"),
        _newest(F.col("queried_at") <= F.lit(cutoff), "balance").alias("then"),
    ).filter(F.col("then").isNotNull())
    return agg.select(
        "wallet",
        "token_address",
        F.col("now.balance").cast(BALANCE).alias("balance_now"),
        F.col("then.balance").cast(BALANCE).alias("balance_24h_ago"),
        (F.col("now.balance") - F.col("then.balance")).cast(CHANGE).alias("difference"),
    )


def _exceeds(moved, amount, factor: Decimal):
    """``moved > amount * factor`` (both >= 0) decided exactly in decimal.

    Both sides are multiplied up to whole factors and compared by integer part,
    then by fraction, so no size of amount is rounded.
    """
    _, digits, exponent = factor.as_tuple()
    times = int("".join(map(str, digits))) * 10 ** max(0, exponent)
    of = 10 ** max(0, -exponent)
    x_int, x_frac = scaled_parts(moved, F.lit(Decimal(of)), f"decimal({len(str(of))},0)")
    y_int, y_frac = scaled_parts(amount, F.lit(Decimal(times)), f"decimal({len(str(times))},0)")
    return (x_int > y_int) | ((x_int == y_int) & (x_frac > y_frac))


def scaled_parts(amount, factor, factor_type: str):
    """``amount * factor`` (amount >= 0, factor a whole number) as exact parts.

    Returns (integer part, fraction in [0, 1)) without ever forming the full
    product, whose digits could exceed Spark's 38.
    """
    whole = F.floor(amount).cast("decimal(38,0)")
    frac = (amount % F.lit(1)).cast("decimal(18,18)")
    f = factor.cast(factor_type)
    frac_scaled = frac * f
    carry = F.floor(frac_scaled).cast("decimal(38,0)")
    return whole * f + carry, (frac_scaled % F.lit(1)).cast("decimal(18,18)")


def _whole_ratio(amount, base):
    """``amount / base`` (amount >= 0, base > 0) as a whole number and the remainder.

    A quotient by dust can have 37 digits, more than one decimal division keeps;
    below 1 the base is hence taken a million million times first.
    """
    trillion = F.lit(Decimal(10 ** 12))
    small = base < 1
    step = F.when(small, (base.try_cast("decimal(18,18)") * trillion).cast(BALANCE)).otherwise(base)
    rest = (amount % step).cast(BALANCE)
    steps = ((amount - rest) / step).cast("decimal(26,0)")
    left = (rest % base).cast(BALANCE)
    whole = steps * F.when(small, trillion).otherwise(F.lit(Decimal(1))) + ((rest - left) / base).cast("decimal(13,0)")
    return whole, left


def _rounded_percent(current, base):
    """``(current - base) / base * 100`` rounded half away from zero to 2 places, exactly.

    The whole ratio is split off first. Spark's quotient of the remainder keeps
    six places, so its percent is known to four. That can only mislead the
    final rounding when it lands exactly on a half cent; then the true value is
    compared with the half cent exactly: ``10^5 * remainder`` against
    ``1000 * half_cent * |base|``, each held as an integer part and a fraction.
    Null when the percent needs more than 36 integer digits.
    """
    # Magnitudes by subtracting in the right order: negating a 38-digit
    # decimal would widen it past 38 digits and cost a decimal place.
    change = F.when(current >= base, current - base).otherwise(base - current).try_cast(BALANCE)
    size = F.when(base >= 0, base).otherwise(F.lit(0) - base).cast(BALANCE)
    whole, left = _whole_ratio(change, size)
    cents = (left / size * F.lit(10000)).cast(DecimalType(30, 6))
    on_half = (cents - F.floor(cents)) == F.lit(Decimal("0.5"))
    x_int, x_frac = scaled_parts(left, F.lit(100000), "decimal(6,0)")
    y_int, y_frac = scaled_parts(size, cents * F.lit(10), "decimal(19,0)")
    round_up = (x_int > y_int) | ((x_int == y_int) & (x_frac >= y_frac))
    settled = F.when(on_half, F.floor(cents) + F.when(round_up, 1).otherwise(0)).otherwise(F.round(cents, 0))
    percent = (whole.try_cast("decimal(34,0)") * F.lit(100)
               + (settled.cast("decimal(6,0)") / F.lit(100)).cast("decimal(8,2)")).cast(DecimalType(38, 2))
    return F.when((current < base) != (base < 0), F.lit(0) - percent).otherwise(percent).cast(DecimalType(38, 2))


def significant_moves(df: DataFrame, as_of, threshold=Decimal("0.1"), ordered: bool = True) -> DataFrame:
    """Pairs whose balance moved more than ``threshold`` in about a day.

    Current is the newest row in ``[as_of - 2h, as_of]``, previous the newest
    in ``[as_of - 26h, as_of - 23h]``.  Pairs need both and a non-zero
    previous balance; the test ``|current - previous| > threshold * previous``
    is done in decimal, so 0.70 -> 0.77 does not pass at 10 %.  The percent is
    rounded half away from zero to two places, exactly.  Largest first, unless
    ``ordered`` is false.
    """
    t = Decimal(str(threshold))
    end = utc(as_of)
    ts = F.col("queried_at")
    rows = time_range(df, end - timedelta(hours=26), end)
    current_band = ts >= F.lit(end - timedelta(hours=2))
    previous_band = ts <= F.lit(end - timedelta(hours=23))
    agg = rows.groupBy("wallet", "token_address").agg(
        _newest(current_band, "balance", "symbol").alias("cur"),
        _newest(previous_band, "balance").alias("prev"),
    ).filter(F.col("cur").isNotNull() & F.col("prev").isNotNull()
             & (F.col("prev.balance") != 0))
    cur = F.col("cur.balance")
    prev = F.col("prev.balance")
    moved = F.when(cur >= prev, cur - prev).otherwise(prev - cur)
    prev_magnitude = F.when(prev >= 0, prev).otherwise(F.lit(0) - prev)
    kept = agg.filter(_exceeds(moved, prev_magnitude, t))
    percent = _rounded_percent(cur, prev)
    moves = kept.select(
        "wallet",
        "token_address",
        F.col("cur.symbol").alias("symbol"),
        cur.cast(BALANCE).alias("current_balance"),
        prev.cast(BALANCE).alias("previous_balance"),
        percent.alias("change_percent"),
    )
    return moves.orderBy(F.desc("change_percent"), "wallet", "token_address") if ordered else moves


def token_totals(df: DataFrame, as_of, lookback: timedelta = timedelta(hours=1),
                 latest_only: bool = False) -> DataFrame:
    """Per token contract: total balance, row count and last update in the lookback.

    By default every row counts, so a wallet polled 12 times in the hour is
    counted 12 times and ``wallet_count`` counts rows.  ``latest_only`` keeps
    each wallet's newest row first, giving true totals and distinct wallets.
    A total too large for ``decimal(38,18)`` is null.
    Few tokens means few groups; partial aggregation keeps the shuffle to one
    row per token and input partition.
    """
    end = utc(as_of)
    rows = time_range(df, end - lookback, end)
    if latest_only:
        rows = newest_per_key(rows, ["wallet", "token_address"], ["symbol", "balance"])
    return rows.groupBy("token_address").agg(
        F.try_sum("balance").cast(CHANGE).alias("total_balance"),
        F.max(F.struct("queried_at", "id", "symbol")).alias("_n"),
        F.count(F.lit(1)).alias("wallet_count"),
        F.max("queried_at").alias("last_update"),
    ).select("token_address", F.col("_n.symbol").alias("symbol"), "total_balance",
             "wallet_count", "last_update")
