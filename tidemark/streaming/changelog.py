"""An idempotent changelog sink for update-mode streams, folded from time to time."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_or_empty

#: Batches after which the changes so far are folded into one table.
FOLD_EVERY = 100

_FOLDS = "upto int, name string"


def changelog_writer(path: str, fold: Callable[[SparkSession, int], None] | None = None):
    """A ``foreachBatch`` function writing each batch's rows to ``batch_id=N``.

    The folder of a batch is overwritten, so a micro-batch replayed after a
    failure or restart replaces its earlier output instead of adding to it.
    ``fold`` is called with every :data:`FOLD_EVERY`-th batch.
    """
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        if fold and batch_id and batch_id % FOLD_EVERY == 0:
            fold(batch.sparkSession, batch_id)

    return write


def read_changelog(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """The last fold and all changes after it, with their ``batch_id``.

    Empty when nothing was written. Folded batches stay stored but are not read.
    """
    root, schema = path.rstrip("/"), f"{schema_ddl}, batch_id int"
    changes = read_or_empty(spark, schema, root)
    last = read_or_empty(spark, _FOLDS, f"{root}_folds").orderBy(F.desc("upto"), "name").first()
    if last is None:
        return changes
    folded = spark.read.schema(schema).parquet(f"{root}_folded/{last['name']}")
    return folded.unionByName(changes.where(F.col("batch_id") > last["upto"]))


def fold_changelog(spark: SparkSession, path: str, schema_ddl: str, newest: Callable[[DataFrame], DataFrame],
                   before: int) -> None:
    """Fold the batches before ``before`` into the rows that ``newest`` keeps of them.

    The batch ``before`` itself may yet be replayed and stays out. The folded table
    counts from the moment its mark is written, so a crash changes nothing.
    """
    root, name = path.rstrip("/"), uuid.uuid4().hex
    changes = read_changelog(spark, root, schema_ddl)
    kept = newest(changes.where(F.col("batch_id") < before)).withColumn("batch_id", F.lit(before - 1))
    kept.select(*changes.columns).write.parquet(f"{root}_folded/{name}")
    spark.createDataFrame([(before - 1, name)], _FOLDS).coalesce(1).write.mode("append").parquet(f"{root}_folds")


def current_view(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest change of every key: the live view's current state.

    A key changes at most once per batch, and the view holds at most one row
    per key; ranking by batch is keyed, so no group holds more than the
    changes of one key.
    """
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return (
        changes.withColumn("_newest", newest)
        .filter(F.col("batch_id") == F.col("_newest"))
        .drop("_newest", "batch_id")
    )
