"""The single ingest-status row, maintained by merging recorded runs.

The status table is keyed by ``id = 1``.  Without a transactional table
format each merge that changes the row writes a new version folder
(``version=N``) and readers take the newest version; a merge that changes
nothing writes nothing, so repeated merges are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

STATUS_ID = 1


def _key(kind: int, at: Column, run_id: Column, succeeded: Column) -> Column:
    # Newest time wins; at equal times a recorded run beats the backfilled
    # status, then the greatest run_id, then a failure.
    return F.struct(
        at.alias("last_run_at"),
        F.lit(kind).alias("kind"),
        run_id.cast("long").alias("run_id"),
        (~succeeded).alias("failed"),
    )


def read_status_versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_status(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the status row, or None before the first merge."""
    versions = read_status_versions(spark, path)
    if versions is None:
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(newest)).drop("version")


def merge_run_status(spark: SparkSession, path: str, runs: DataFrame,
                     snapshots: DataFrame) -> DataFrame:
    """Merge recorded runs into the status row and return it.

    The first merge starts from a backfilled status: the newest snapshot time,
    counted as a success (none if there are no snapshots). Later merges don't
    read the snapshots.  After the merge
    the row holds the run with the greatest ``last_run_at`` (ties: greatest
    ``run_id``, then a failure), or the backfilled status if that is newer.
    """
    versions = read_status_versions(spark, path)
    candidates = runs.select(
        _key(1, F.col("last_run_at"), F.col("run_id"), F.col("succeeded")).alias("k")
    )
    version = 0
    if versions is None:
        candidates = candidates.unionByName(
            snapshots.agg(F.max("queried_at").alias("t")).filter(F.col("t").isNotNull()).select(
                _key(0, F.col("t"), F.lit(None), F.lit(True)).alias("k")))
    if versions is not None:
        version = versions.agg(F.max("version")).first()[0]
        stored = versions.filter(F.col("version") == F.lit(version))
        candidates = candidates.unionByName(stored.select("k"))
    best = candidates.agg(F.max("k").alias("k")).filter(F.col("k").isNotNull())
    row = best.select(F.lit(STATUS_ID).alias("id"), "k").first()
    if row is None:
        return spark.createDataFrame([], "id int, last_run_at timestamp, succeeded boolean")
    if versions is not None:
        current = versions.filter(F.col("version") == F.lit(version)).select("k").first()
        if current is not None and current["k"] == row["k"]:
            return _view(spark, path)
    new = best.select(F.lit(STATUS_ID).alias("id"), "k", F.lit(version + 1).alias("version"))
    new.coalesce(1).write.mode("append").partitionBy("version").parquet(path)
    return _view(spark, path)


def _view(spark: SparkSession, path: str) -> DataFrame:
    status = current_status(spark, path)
    return status.select(
        F.col("id").cast("int").alias("id"),
        F.col("k.last_run_at").alias("last_run_at"),
        (~F.col("k.failed")).alias("succeeded"),
    )
