"""A clean copy of a snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.addresses import canonical_address
from tidemark.functions.amounts import scale_raw
from tidemark.functions.buckets import with_buckets
from tidemark.schema import SNAPSHOT_COLUMNS
from tidemark.sources.writers import write_new

_SAMPLE = ["wallet", "token_address", "queried_at"]


def repair_snapshots(df: DataFrame, out_path: str, quarantine_path: str, dropped_path: str) -> None:
    """Mend a stored snapshot table and write it to a new location, partitioned by day.

    Addresses are brought to lower case, balances computed anew from ``raw_balance`` and
    ``decimals``, buckets from ``queried_at``. Rows that can't be mended go to
    ``quarantine_path`` as stored, with a ``reason``: ``bad_wallet``, ``bad_raw_balance``,
    ``bad_decimals`` or ``balance_out_of_range``. Of rows with the same wallet, contract
    and time, the one with the greatest ``id`` stays; the others go to ``dropped_path`` as
    ``repeat`` (the same balance) or ``conflict``.
    """
    wallet = canonical_address(F.col("wallet"))
    balance = scale_raw(F.col("raw_balance"), F.col("decimals"))
    reason = (F.when(~F.coalesce(wallet.rlike(r"\A0x[0-9a-f]{40}\z"), F.lit(False)), "bad_wallet")
              .when(~F.coalesce(F.col("raw_balance").rlike(r"\A[0-9]+\z"), F.lit(False)), "bad_raw_balance")
              .when(~F.coalesce(F.col("decimals").between(0, 255), F.lit(False)), "bad_decimals")
              .when(balance.isNull(), "balance_out_of_range"))
    judged = df.select(*SNAPSHOT_COLUMNS).withColumn("reason", reason)
    write_new(judged.where("reason is not null"), quarantine_path)

    mended = with_buckets(judged.where("reason is null").withColumn("balance", balance).withColumn("wallet", wallet)
                          .withColumn("token_address", F.lower("token_address")))
    # A sample has few rows, so its window is small whatever the size of a wallet.
    newest = F.max(F.struct("id", "balance")).over(Window.partitionBy(*_SAMPLE))
    placed = mended.drop("reason").withColumn("newest", newest).checkpoint(eager=True)
    write_new(placed.where("id = newest.id").select(*SNAPSHOT_COLUMNS), out_path, ["day_bucket"])
    write_new(placed.where("id != newest.id").select(*SNAPSHOT_COLUMNS, F.when(
        F.col("balance") == F.col("newest.balance"), "repeat").otherwise("conflict").alias("reason")), dropped_path)
