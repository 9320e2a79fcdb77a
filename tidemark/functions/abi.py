"""Decoding of ERC-20 contract-call return values (ABI-encoded hex).

``balanceOf`` and ``decimals`` return one 32-byte unsigned integer;
``symbol`` returns a dynamic string: an offset word, a length word, the
UTF-8 bytes and zero padding.  Everything runs inside the JVM: integers
below 2^120 are built from two 64-bit halves in one decimal expression; the
rare larger ones (up to 2^256 - 1, beyond any Spark decimal) go through base
10^18 limbs with higher-order functions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"^0x[0-9a-fA-F]{64}\z"


_LIMB = Decimal(10**18)
_CHUNK = Decimal(2**32)
_DEC = "decimal(38,0)"


def _big_uint_text(digits: Column) -> Column:
    """Base-10 text of 64 hex digits of any size, inside the JVM.

    Horner's scheme over eight 32-bit chunks, keeping the value as five
    base-10^18 limbs (least significant first); every intermediate fits in
    ``decimal(38,0)``.  Written with higher-order functions, it runs only for
    values too large for the fast path.
    """
    chunks = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.conv(F.substring(digits, i * 8 + 1, F.lit(8)), 16, 10).cast(_DEC),
    )
    zero = F.lit(Decimal(0)).cast(_DEC)
    start = F.array(*[zero] * 5)

    def times_chunk_plus(limbs: Column, chunk: Column) -> Column:
        def step(acc: Column, k: Column) -> Column:
            t = (limbs[k] * F.lit(_CHUNK) + acc["carry"]).cast(_DEC)
            low = (t % F.lit(_LIMB)).cast(_DEC)
            return F.struct(
                F.concat(acc["limbs"], F.array(low)).alias("limbs"),
                ((t - low) / F.lit(_LIMB)).cast(_DEC).alias("carry"),
            )

        init = F.struct(F.array().cast(f"array<{_DEC}>").alias("limbs"), chunk.alias("carry"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(4)), init, step, lambda acc: acc["limbs"])

    limbs = F.aggregate(chunks, start, times_chunk_plus)
    text = F.concat_ws("", F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 18, "0")))
    return F.regexp_replace(text, r"^0+(?=[0-9])", "")


def uint256_word(result_hex: Column) -> Column:
    """Base-10 text of a ``0x`` + 64 hex digit word, or null if malformed."""
    digits = F.substring(result_hex, 3, 64)
    well_formed = F.coalesce(result_hex.rlike(_WORD), F.lit(False))
    small = F.substring(digits, 1, 34).rlike(r"^0+\z")
    hi = F.conv(F.substring(digits, 35, 14), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(digits, 49, 16), 16, 10).cast("decimal(20,0)")
    two64 = F.lit(Decimal(2**64))
    in_jvm = (hi * two64 + lo).cast("decimal(38,0)").cast("string")
    return F.when(well_formed & small, in_jvm).when(well_formed, _big_uint_text(digits))


def with_abi_string(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the text of the ABI-encoded string in column ``src``, or null.

    Requires an offset word (a multiple of 32, at least 32), a length word at
    that offset, that many bytes of valid UTF-8 and only zero bytes after
    them.  The text is kept exactly (case, spaces, Unicode).  Offsets and
    lengths are checked against the payload size before they are used, so a
    hostile word can never overflow a cast.  Each step is its own column, so
    every intermediate value is computed once.
    """
    small_word = r"^0{49}[0-9a-fA-F]{15}\z"  # below 2^60: safe as a long

    def word_value(word: Column) -> Column:
        return F.when(word.rlike(small_word), F.conv(word, 16, 10).cast("long"))

    h, n, off, start, size = (f"_{out}_{x}" for x in ("h", "n", "off", "start", "size"))
    staged = df.withColumn(
        h, F.when(F.col(src).rlike(r"^0x[0-9a-fA-F]+\z"), F.substring(F.col(src), 3, 1 << 30))
    ).withColumn(n, F.length(h))
    staged = staged.withColumn(
        off, F.when(F.col(n) % 2 == 0, word_value(F.substring(F.col(h), 1, 64)))
    )
    staged = staged.withColumn(
        start,
        F.when((F.col(off) >= 32) & (F.col(off) % 32 == 0) & (F.col(off) * 2 + 64 <= F.col(n)),
               F.col(off) * 2 + 1).cast("int"),
    )
    staged = staged.withColumn(size, word_value(F.substring(F.col(h), F.col(start), 64)))
    data_start = F.col(start) + 64
    fits = F.col(size).isNotNull() & (data_start + F.col(size) * 2 - 1 <= F.col(n))
    staged = staged.withColumn(size, F.when(fits, F.col(size) * 2).cast("int"))
    data = F.substring(F.col(h), data_start, F.col(size))
    tail = F.substring(F.col(h), data_start + F.col(size), 1 << 30)
    text = F.unhex(data).cast("string")
    valid = F.col(size).isNotNull() & (F.rtrim(tail, F.lit("0")) == "") & F.coalesce(
        F.is_valid_utf8(text), F.lit(False))
    return staged.withColumn(
        out, F.when(valid, F.when(F.col(size) == 0, F.lit("")).otherwise(text))
    ).drop(h, n, off, start, size)
