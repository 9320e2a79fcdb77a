"""Daily and weekly closes kept in a table of their own.

Reports then read one row per series and bucket instead of the whole history. The
table is partitioned by grain and bucket. New snapshots, late ones included, rewrite
only the buckets that they fall into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.closes import GRAINS, closes, newest_per_key
from tidemark.schema import BALANCE
from tidemark.session import scratch_path
from tidemark.sources.tables import read_or_empty
from tidemark.sources.writers import clustered

_CLOSES = ("wallet string, symbol string, queried_at timestamp, id long, token_address string, decimals smallint, "
           f"balance {BALANCE.simpleString()}, grain string, bucket date")
_COLUMNS = [c.split()[0] for c in _CLOSES.replace("37,18", "").split(", ")]
_BEGUN = "place string, number long, done boolean"


def _read(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, _CLOSES, path).select(*_COLUMNS)


def read_closes(spark: SparkSession, path: str, grain: str) -> DataFrame:
    """Stored closes of one grain (``day`` or ``week``), as the reports take them."""
    return _read(spark, path).where(F.col("grain") == grain).drop("grain")


def _replace(spark: SparkSession, place: str, path: str) -> None:
    """Put the buckets written at ``place`` into the table, each as a whole."""
    merged = spark.read.schema(_CLOSES).parquet(place).select(*_COLUMNS)
    (clustered(merged, ["grain", "bucket"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("grain", "bucket").parquet(path))


def refresh_closes(snapshots: DataFrame, path: str) -> None:
    """Bring the closes stored at ``path`` up to date with a batch of new snapshots.

    A snapshot replaces a close of its wallet, symbol and bucket only if it is newer
    (greatest ``queried_at``, then ``id``). Batches may come in any order, overlap and be
    repeated. The touched buckets are first written apart in the shared checkpoint
    folder; if a refresh ends half-way, the next one puts them in place before its own.
    One refresh of a table runs at a time.
    """
    spark, log = snapshots.sparkSession, path.rstrip("/") + "_refreshes"
    begun = read_or_empty(spark, _BEGUN, log).groupBy("number").agg(
        F.max("place").alias("place"), F.max("done").alias("done")).orderBy(F.desc("number")).first()
    number = 0 if begun is None else begun["number"]

    def note(place: str, done: bool) -> None:
        spark.createDataFrame([(place, number, done)], _BEGUN).coalesce(1).write.mode("append").parquet(log)

    if begun is not None and not begun["done"]:
        _replace(spark, begun["place"], path)
        note(begun["place"], True)
    batch = reduce(DataFrame.unionByName, [closes(snapshots, g).withColumn("grain", F.lit(g)) for g in GRAINS])
    batch = batch.select(*_COLUMNS).checkpoint(eager=True)
    if batch.isEmpty():
        return
    touched = batch.select("grain", "bucket").distinct()  # a row for each day and week of the batch
    stored = _read(spark, path).join(F.broadcast(touched), ["grain", "bucket"], "left_semi").select(*_COLUMNS)
    merged = newest_per_key(stored.unionByName(batch), ["grain", "bucket", "wallet", "symbol"], _COLUMNS)
    place, number = scratch_path(spark, "closes"), number + 1
    merged.select(*_COLUMNS).write.parquet(place)
    note(place, False)
    _replace(spark, place, path)
    note(place, True)
