"""Sinks: appending snapshots, writing results to new locations, JSON export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.addresses import canonical_address
from tidemark.functions.amounts import plain_decimal_text
from tidemark.functions.buckets import with_buckets
from tidemark.functions.metrics import rfc3339_utc
from tidemark.schema import SNAPSHOT_COLUMNS, SNAPSHOTS
from tidemark.sources.files import move_into, written_beside


def max_id(*tables: DataFrame) -> int:
    """Greatest ``id`` over the given tables, 0 when they are empty.

    One aggregate per table; Parquet answers it from column statistics where
    it can, and only the ``id`` column is read.
    """
    best = 0
    for t in tables:
        value = t.agg(F.max("id")).first()[0]
        if value is not None:
            best = max(best, int(value))
    return best


def assign_ids(df: DataFrame, start: int, column: str = "id", stable: bool = False) -> DataFrame:
    """Give every row a new id ``start + 1, start + 2, ...`` without a global sort.

    The input is checkpointed first so that its partitions are fixed; each
    partition's row count (one small row per partition, never per data row)
    gives that partition's offset, and the position inside the partition
    comes from ``monotonically_increasing_id``.  The offsets are joined back
    as a broadcast table of one row per partition, so reruns of a task
    reproduce the same ids.  ``stable=True`` skips the checkpoint for input
    that already has fixed partitions (a checkpoint or a file scan, filtered
    or projected).
    """
    stable_df = df if stable else df.checkpoint(eager=True)
    spark = stable_df.sparkSession
    located = stable_df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    counts = sorted(
        (r[0], r[1]) for r in located.groupBy("_part").count().collect()
    )
    offsets, running = [], start
    for part, n in counts:
        offsets.append((part, running))
        running += n
    if not offsets:
        return stable_df.withColumn(column, F.lit(None).cast("long"))
    table = spark.createDataFrame(offsets, "_part int, _offset long")
    in_partition = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        located.join(F.broadcast(table), "_part")
        .withColumn(column, (F.col("_offset") + in_partition + F.lit(1)).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


_CLUSTER = ("wallet", "symbol", "queried_at")


def clustered(df: DataFrame, partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Sort rows inside each task by partition columns, then wallet, symbol, time.

    Rows of one partition are first brought together (large ones stay split, small
    ones share a task), so that the number of files follows the size of the data.  Each written file then holds contiguous
    wallets, so Parquet min/max statistics let single-wallet lookups skip
    row groups; the partition columns lead, as the writer needs.
    """
    keys = [*partition_by, *[c for c in _CLUSTER if c in df.columns]]
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    return df.sortWithinPartitions(*keys) if keys else df


def canonical_snapshots(batch: DataFrame) -> DataFrame:
    """Lower-case ``0x`` addresses and fresh UTC buckets for a snapshot batch."""
    out = batch.withColumn(
        "wallet", F.coalesce(canonical_address(F.col("wallet")), F.lower("wallet"))
    ).withColumn(
        "token_address",
        F.coalesce(canonical_address(F.col("token_address")), F.lower("token_address")),
    )
    return with_buckets(out)


def numbered_snapshots(batch: DataFrame, id_floor: int, stable: bool = False) -> DataFrame:
    """Stored form of assembled snapshots, with new ids above ``id_floor``.

    Wallets and token addresses are brought to canonical lower case, and both
    buckets are set from ``queried_at``.
    """
    rows = canonical_snapshots(batch).select(
        *[c for c in SNAPSHOT_COLUMNS if c != "id"]
    )
    return assign_ids(rows, id_floor, stable=stable).select(
        *[F.col(f.name).cast(f.dataType) for f in SNAPSHOTS.fields]
    )


#: Parquet Bloom filters, for lookups of one wallet or token whose value lies within a file's range.
#: The numbers are distinct values of a row group; more make a filter weaker, never wrong.
LOOKUP_FILTERS = {
    "parquet.bloom.filter.enabled#wallet": "true", "parquet.bloom.filter.expected.ndv#wallet": "10000",
    "parquet.bloom.filter.enabled#token_address": "true", "parquet.bloom.filter.expected.ndv#token_address": "1000",
}


def append_rows(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Append ``rows`` to the table at ``path``; no rows write nothing.

    Several jobs may append to one table at the same time. Spark's own appends to a path
    share a temporary folder, which the first one to end deletes. So files are written
    beside the table, and moved into it when all are complete.
    """
    if not rows.isEmpty():
        with written_beside(clustered(rows, partition_by), path, *partition_by, **LOOKUP_FILTERS) as folder:
            move_into(rows.sparkSession, folder, path)


def append_balances(batch: DataFrame, path: str, id_floor: int,
                    stable: bool = False) -> DataFrame:
    """Append assembled snapshots to the snapshot table at ``path``.

    Rows are stored as :func:`numbered_snapshots` gives them, where ``id_floor``
    is the table's current greatest id.  They are written in append mode,
    partitioned by ``day_bucket``; nothing is deduplicated, so appending a batch
    twice stores it twice.  An empty batch writes nothing. Returns the appended rows.
    """
    rows = numbered_snapshots(batch, id_floor, stable=stable)
    append_rows(rows, path, "day_bucket")
    return rows


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None,
              fmt: str = "parquet") -> None:
    """Write a result to a location that must not exist yet (never in place)."""
    writer = clustered(df, partition_by or []).write.mode("errorifexists").options(**LOOKUP_FILTERS).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def json_value(col: Column, dtype) -> Column:
    """How one column appears in exported JSON.

    Decimals become exact plain strings, timestamps RFC 3339 UTC strings with
    a ``Z``; everything else keeps its JSON type.
    """
    name = dtype.typeName()
    if name == "decimal":
        return plain_decimal_text(col)
    if name in ("timestamp", "timestamp_ntz"):
        return rfc3339_utc(col)
    if name == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col


def to_json_objects(df: DataFrame, keys: list[str] | None = None) -> Column:
    """One JSON object per row with snake_case keys (the column names)."""
    fields = [f for f in df.schema.fields if keys is None or f.name in keys]
    return F.to_json(
        F.struct(*[json_value(F.col(f.name), f.dataType).alias(f.name) for f in fields]),
        {"ignoreNullFields": "false"},
    )


def export_json(df: DataFrame, path: str, drop: tuple[str, ...] = ("raw_balance",)) -> None:
    """Write a result as JSON lines: exact decimal strings, UTC RFC 3339 times.

    ``raw_balance`` is never exported.
    """
    keep = [c for c in df.columns if c not in drop]
    df.select(to_json_objects(df.select(*keep)).alias("value")).write.mode(
        "errorifexists"
    ).text(path)
