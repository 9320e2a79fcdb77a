"""Report maths: change percent, APY, daily average and output formats.

Amounts are subtracted exactly in decimal; rates are computed in double, as
a decimal quotient would keep only six places.  Every guard yields 0, not
null, so a fall to zero reads as -100 % with an APY of 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def change_percent(change: Column, previous: Column) -> Column:
    """``change / previous * 100`` as a double; 0 when previous is 0."""
    ratio = F.try_divide(change.cast("double"), previous.cast("double"))
    return F.when(previous == 0, F.lit(0.0)).otherwise(ratio * F.lit(100.0))


def apy(change: Column, previous: Column, days: Column | float = 1.0) -> Column:
    """Annualised yield ``((1 + change/previous)^(365/days) - 1) * 100``.

    0 when previous is 0, days is not positive, the growth factor is not
    positive, or the result is not a finite double.
    """
    days_col = days if isinstance(days, Column) else F.lit(float(days))
    days_col = days_col.cast("double")
    factor = F.lit(1.0) + F.try_divide(change.cast("double"), previous.cast("double"))
    exponent = F.try_divide(F.lit(365.0), days_col)
    value = (F.pow(factor, exponent) - F.lit(1.0)) * F.lit(100.0)
    usable = (previous != 0) & (days_col > 0) & (factor > 0)
    return F.when(usable & _finite(value), value).otherwise(F.lit(0.0))


def daily_avg_change(change: Column, days: Column) -> Column:
    """``change / days`` as a double; 0 when days is not positive."""
    return F.when(days > 0, F.try_divide(change.cast("double"), days.cast("double"))).otherwise(
        F.lit(0.0)
    )


def rfc3339_utc(ts: Column) -> Column:
    """RFC 3339 text in UTC with microseconds and a ``Z`` suffix.

    Built from the epoch offset, so the session time zone plays no part.
    """
    micros = F.unix_micros(ts)
    day_index = F.floor(micros / F.lit(_MICROS_PER_DAY))
    day = F.date_from_unix_date(day_index.cast("int"))
    of_day = micros - day_index * F.lit(_MICROS_PER_DAY)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        F.date_format(day, "yyyy-MM-dd"),
        (of_day / F.lit(3_600_000_000)).cast("long"),
        ((of_day / F.lit(60_000_000)).cast("long") % 60),
        ((of_day / F.lit(1_000_000)).cast("long") % 60),
        of_day % F.lit(1_000_000),
    )
