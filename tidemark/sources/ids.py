"""Ids of a stored table: ranges that its writers reserve, one small row for each write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import publish_as, written_beside
from tidemark.sources.tables import read_or_empty
from tidemark.sources.writers import max_id

_MARKS = "write_id string, floor long, top long"


def id_marks_path(table: str) -> str:
    return table.rstrip("/") + "_id_marks"


def reserve_ids(spark: SparkSession, table: str, count: int, existing: DataFrame | int,
                write_id: str) -> tuple[int, bool]:
    """Reserve ``count`` ids of the table at ``table`` before they are written.

    Returns the id before the first one, and whether ``write_id`` had reserved
    before: a write repeated after a crash gets its ids again. New ids follow
    the greatest one reserved; rows of ``existing`` are scanned for theirs only
    while no write has reserved any.

    Any number of writers may reserve at once. Marks are numbered files: who has seen
    ``n`` of them takes the name ``n``, which only one writer gets; the others look again.
    """
    path, greatest = id_marks_path(table), existing if isinstance(existing, int) else None
    while True:
        own = F.max(F.when(F.col("write_id") == write_id, F.col("floor")))
        n, top, before = read_or_empty(spark, _MARKS, path).agg(F.count("*"), F.max("top"), own).first()
        if before is not None:
            return before, True
        if top is None and greatest is None:
            greatest = max_id(existing)
        floor = max(top or 0, greatest or 0)
        mark = spark.createDataFrame([(write_id, floor, floor + count)], _MARKS).coalesce(1)
        with written_beside(mark, path) as folder:
            if publish_as(spark, folder, f"{path}/{n:012d}.parquet"):
                return floor, False
