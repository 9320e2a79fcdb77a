"""Address handling: one canonical form, ``0x`` plus 40 lower-case hex digits."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space (including tabs) is ignored; Java's ``$`` would also
# accept a trailing newline, so the pattern ends with ``\z``.
_ADDRESS = r"^(0[xX])?[0-9a-fA-F]{40}\z"
_PY_ADDRESS = re.compile(r"(0[xX])?([0-9a-fA-F]{40})")


def _trimmed(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_valid_address(col: Column) -> Column:
    """True when the trimmed text is 40 hex digits with an optional 0x/0X."""
    return F.coalesce(_trimmed(col).rlike(_ADDRESS), F.lit(False))


def canonical_address(col: Column) -> Column:
    """``0x`` + 40 lower-case hex digits, or null when the text is no address."""
    t = _trimmed(col)
    digits = F.lower(F.regexp_replace(t, r"^0[xX]", ""))
    return F.when(t.rlike(_ADDRESS), F.concat(F.lit("0x"), digits))


def canonical_address_arg(value: str | None) -> str | None:
    """The same rule for a lookup argument given on the driver.

    ``None`` and blank text mean "no filter".  Text that is no address is
    lower-cased and trimmed so that it simply matches nothing.
    """
    if value is None:
        return None
    text = value.strip()
    if not text:
        return None
    m = _PY_ADDRESS.fullmatch(text)
    if m:
        return "0x" + m.group(2).lower()
    return text.lower()
