"""Exact decimal amounts without floating point.

Balances are stored as ``decimal(37,18)``: up to 19 integer digits and 18
decimal places.  Text is converted only when it fits exactly; Spark's cast
would otherwise round surplus decimal places silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schema import BALANCE

INT_DIGITS = 19
FRAC_DIGITS = 18

# Optional sign, digits with an optional decimal point, optional exponent.
_NUMBER = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
_HAS_DIGIT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def exact_decimal(text: Column) -> Column:
    """``decimal(37,18)`` value of a number in text, or null.

    Null when the text is not a plain or exponent-form number, or when its
    exact value needs more than 19 integer digits or more than 18 decimal
    places (trailing zeros do not count).
    """
    whole = F.regexp_extract(text, _NUMBER, 2)
    frac = F.regexp_extract(text, _NUMBER, 3)
    exp_text = F.regexp_extract(text, _NUMBER, 4)
    exponent = F.when(exp_text == "", F.lit(0).cast("bigint")).otherwise(exp_text.try_cast("int").cast("bigint"))
    digits = F.concat(whole, frac)
    significant = F.regexp_replace(digits, "^0+", "")
    leading_zeros = F.length(digits) - F.length(significant)
    core = F.regexp_replace(significant, "0+$", "")
    point = F.length(whole) + exponent
    int_needed = point - leading_zeros
    frac_needed = leading_zeros + F.length(core) - point
    fits = (significant == "") | (
        (int_needed <= INT_DIGITS) & (frac_needed <= FRAC_DIGITS)
    )
    well_formed = text.rlike(_HAS_DIGIT) & exponent.isNotNull()
    return F.when(well_formed & fits, text.try_cast(BALANCE))


def scale_raw(raw_balance: Column, decimals: Column) -> Column:
    """``raw_balance / 10^decimals`` exactly, as ``decimal(37,18)``, or null.

    ``raw_balance`` must be base-10 digits only.  The division is a shift of
    the decimal point, written as an exponent, so no rounding can happen.
    """
    digits_only = raw_balance.rlike(r"^[0-9]+\z")
    shifted = F.concat(raw_balance, F.lit("E-"), decimals.cast("string"))
    # With so few decimals nothing can be rounded, and the cast alone refuses what is too large.
    plain = F.when(decimals.between(0, FRAC_DIGITS), shifted.try_cast(BALANCE))
    return F.when(digits_only & decimals.isNotNull(), plain.otherwise(exact_decimal(shifted)))


def plain_decimal_text(col: Column) -> Column:
    """Decimal as plain text without trailing fractional zeros or a bare point.

    ``1.500000000000000000`` -> ``1.5``; ``0E-18`` -> ``0``;
    ``1E-18`` -> ``0.000000000000000001``.
    """
    text = col.cast("string")
    stripped = F.regexp_replace(text, r"(\.[0-9]*?)0+\z", "$1")
    return F.regexp_replace(stripped, r"\.\z", "")
