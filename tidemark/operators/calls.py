"""Pending contract-call results: decoding, snapshot assembly and run records.

A pair is one (run, wallet, token contract).  Its three calls (balanceOf,
decimals, symbol) are combined with conditional aggregates in one grouped
pass; there is no pivot and no self join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.abi import uint256_word, with_abi_string
from tidemark.functions.addresses import canonical_address
from tidemark.functions.amounts import scale_raw
from tidemark.operators.watchlist import MAX_BROADCAST_TOKENS, valid_tokens
from tidemark.schema import BALANCE

METHODS = ("balanceOf", "decimals", "symbol")


def _lower_address(col: str):
    return F.coalesce(canonical_address(F.col(col)), F.lower(F.col(col)))


def decode_call_results(calls: DataFrame) -> DataFrame:
    """Decode every call row; mark failures with a reason.

    Numbers must be ``0x`` plus exactly 64 hex digits (``decimals`` at most
    255); the symbol must be a well-formed ABI string of valid UTF-8.
    ``reason`` is null on success, ``call_error`` when the call reported an
    error, else ``malformed``.  One row per input row, repeats kept.
    """
    method = F.col("method")
    staged = calls.select(
        "run_id",
        "queried_at",
        _lower_address("wallet").alias("wallet"),
        _lower_address("token_address").alias("token_address"),
        "method",
        F.col("error").isNotNull().alias("_errored"),
        F.when(F.col("error").isNull() & method.isin("balanceOf", "decimals"),
               uint256_word(F.col("result_hex"))).alias("_number"),
        F.when(F.col("error").isNull() & (method == "symbol"),
               F.col("result_hex")).alias("_symbol_hex"),
    )
    staged = with_abi_string(staged, "_symbol_hex", "_symbol")
    number = F.col("_number")
    value = (
        F.when(method == "balanceOf", number)
        .when(method == "decimals", F.when(number.try_cast("decimal(38,0)") <= 255, number))
        .when(method == "symbol", F.col("_symbol"))
    )
    decoded = staged.select(
        "run_id", "queried_at", "wallet", "token_address", "method",
        value.alias("value"), "_errored",
    )
    ok = F.col("value").isNotNull()
    return decoded.select(
        "run_id", "queried_at", "wallet", "token_address", "method", "value",
        ok.alias("ok"),
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("_errored"), F.lit("call_error"))
        .otherwise(F.lit("malformed"))
        .alias("reason"),
    )


def _token_fallbacks(tokens: DataFrame) -> DataFrame:
    fallbacks = valid_tokens(tokens).select("token_address", "fallback_decimals")
    n = fallbacks.count()
    return F.broadcast(fallbacks) if n <= MAX_BROADCAST_TOKENS else fallbacks


def pair_outcomes(decoded: DataFrame, tokens: DataFrame) -> DataFrame:
    """Every pair with its assembled values, an ``ok`` flag and a failure reason.

    A call succeeds if any of its repeated rows succeeds.  Failed ``decimals``
    takes the fallback of a valid watch-list token; a pair without balance,
    symbol or decimals, or whose balance does not fit ``decimal(37,18)``,
    fails.
    """
    def first_ok(name: str):
        return F.max(F.when((F.col("method") == name) & F.col("ok"), F.col("value")))

    pairs = decoded.groupBy("run_id", "wallet", "token_address").agg(
        F.max("queried_at").alias("queried_at"),
        first_ok("balanceOf").alias("raw_balance"),
        first_ok("decimals").cast("smallint").alias("call_decimals"),
        first_ok("symbol").alias("symbol"),
    )
    joined = pairs.join(_token_fallbacks(tokens), "token_address", "left")
    decimals = F.coalesce(F.col("call_decimals"), F.col("fallback_decimals"))
    out = joined.withColumn("decimals", decimals).withColumn(
        "used_fallback", F.col("call_decimals").isNull() & F.col("fallback_decimals").isNotNull()
    ).withColumn("balance", scale_raw(F.col("raw_balance"), F.col("decimals")).cast(BALANCE))
    reason = (
        F.when(F.col("raw_balance").isNull(), "balance_failed")
        .when(F.col("symbol").isNull(), "symbol_failed")
        .when(F.col("decimals").isNull(), "decimals_failed")
        .when(F.col("balance").isNull(), "balance_out_of_range")
    )
    return out.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def assemble_snapshots(decoded: DataFrame, tokens: DataFrame) -> DataFrame:
    """One scaled snapshot per pair whose balance and symbol calls succeeded."""
    return pair_outcomes(decoded, tokens).filter("ok").select(
        "run_id", "wallet", "token_address", "queried_at", "symbol", "decimals",
        "raw_balance", "balance", "used_fallback",
    )


def record_run(outcomes: DataFrame) -> DataFrame:
    """One status row per run: time, success and counts of ok and failed pairs.

    ``succeeded`` is true exactly when no pair of the run failed.
    """
    return outcomes.groupBy("run_id").agg(
        F.max("queried_at").alias("last_run_at"),
        F.count(F.when(F.col("ok"), 1)).alias("rows_ok"),
        F.count(F.when(~F.col("ok"), 1)).alias("rows_failed"),
    ).select(
        "run_id", "last_run_at", (F.col("rows_failed") == 0).alias("succeeded"),
        "rows_ok", "rows_failed",
    )
