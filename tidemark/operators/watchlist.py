"""The configured watchlist: validation, canonical addresses and the poll plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.addresses import canonical_address, is_valid_address

#: Largest token list broadcast to every task for the poll plan.  A token
#: list is configuration, but the bound is checked, not assumed.
MAX_BROADCAST_TOKENS = 100_000


def normalize_addresses(wallets: DataFrame, column: str = "wallet") -> DataFrame:
    """Each configured address as given, with its canonical form (or null)."""
    return wallets.select(
        F.col(column).alias("value"), canonical_address(F.col(column)).alias("address")
    )


def validate_wallets(wallets: DataFrame) -> DataFrame:
    """Configured wallets with their canonical address and rejection reasons."""
    return wallets.select(
        F.lit("wallet").alias("source"),
        F.col("wallet").alias("value"),
        canonical_address(F.col("wallet")).alias("address"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("smallint").alias("fallback_decimals"),
        F.array_compact(
            F.array(F.when(~is_valid_address(F.col("wallet")), F.lit("bad_address")))
        ).alias("reasons"),
    ).withColumn("valid", F.size("reasons") == 0)


def validate_tokens(tokens: DataFrame) -> DataFrame:
    """Configured tokens with canonical address and sorted rejection reasons.

    A label must be non-null with 1 to 100 characters as given; fallback
    decimals must be non-null in 0..255.
    """
    label_ok = F.col("label").isNotNull() & F.length("label").between(1, 100)
    dec_ok = F.col("fallback_decimals").isNotNull() & F.col("fallback_decimals").between(0, 255)
    return tokens.select(
        F.lit("token").alias("source"),
        F.col("address").alias("value"),
        canonical_address(F.col("address")).alias("address"),
        F.col("label"),
        F.col("fallback_decimals").cast("smallint").alias("fallback_decimals"),
        F.array_sort(
            F.array_compact(
                F.array(
                    F.when(~is_valid_address(F.col("address")), F.lit("bad_address")),
                    F.when(~label_ok, F.lit("bad_label")),
                    F.when(~dec_ok, F.lit("bad_decimals")),
                )
            )
        ).alias("reasons"),
    ).withColumn("valid", F.size("reasons") == 0)


def validate_watchlist(wallets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Split configured wallets and tokens into valid and rejected entries.

    One row per input row, repeats kept.  ``reasons`` lists, sorted, each of
    ``bad_address``, ``bad_label`` and ``bad_decimals`` that applies.
    """
    cols = ["source", "value", "address", "label", "fallback_decimals", "valid", "reasons"]
    return validate_wallets(wallets).select(*cols).unionByName(
        validate_tokens(tokens).select(*cols)
    )


def valid_tokens(tokens: DataFrame) -> DataFrame:
    """One row per valid token address: its label and fallback decimals.

    Where several valid rows share an address, the smallest (label,
    fallback_decimals) pair is taken, so the choice is stable.
    """
    return (
        validate_tokens(tokens).filter(F.col("valid"))
        .groupBy(F.col("address").alias("token_address"))
        .agg(F.min(F.struct("label", "fallback_decimals")).alias("_t"))
        .select("token_address", F.col("_t.label").alias("label"),
                F.col("_t.fallback_decimals").alias("fallback_decimals"))
    )


def valid_wallets(wallets: DataFrame) -> DataFrame:
    """Distinct canonical addresses of the valid configured wallets."""
    return (
        normalize_addresses(wallets)
        .filter(F.col("address").isNotNull())
        .select(F.col("address").alias("wallet"))
        .distinct()
    )


def poll_plan(wallets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Every valid wallet with every valid token: the pairs one run polls.

    The result is the product of the two lists by definition.  The token list
    is broadcast when its checked size allows; beyond that, Spark's
    partitioned cartesian product is used instead.
    """
    tok = valid_tokens(tokens)
    n_tokens = tok.count()
    right = F.broadcast(tok) if n_tokens <= MAX_BROADCAST_TOKENS else tok
    return valid_wallets(wallets).crossJoin(right).select(
        "wallet", "token_address", "label", "fallback_decimals"
    )
