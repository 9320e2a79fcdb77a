"""Move complete files into tables, in any file system that Spark writes to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """The file system of ``path`` and its full location there."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(location)


@contextmanager
def written_beside(rows: DataFrame, path: str, *partition_by: str, **options: str) -> Iterator[str]:
    """Write ``rows`` as Parquet to a new folder beside ``path``, which is removed at the end."""
    folder = f"{path.rstrip('/')}_incoming-{uuid.uuid4().hex}"
    try:
        rows.write.mode("errorifexists").options(**options).partitionBy(*partition_by).parquet(folder)
        yield folder
    finally:
        fs, location = _located(rows.sparkSession, folder)
        fs.delete(location, True)


def _data_files(fs, folder) -> Iterator:
    found = fs.listFiles(folder, True)
    while found.hasNext():
        file = found.next().getPath()
        if not file.getName().startswith(("_", ".")):
            yield file


def move_into(spark: SparkSession, folder: str, table: str) -> None:
    """Move the data files of ``folder`` to the same places of ``table``. Their names must be unique."""
    fs, source = _located(spark, folder)
    made = set()
    for file in list(_data_files(fs, source)):
        target = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{source.toUri().relativize(file.toUri()).getPath()}")
        parent = target.getParent()
        if parent.toString() not in made:
            fs.mkdirs(parent)
            made.add(parent.toString())
        if not fs.rename(file, target):
            raise OSError(f"{file.toString()} could not be moved to {target.toString()}")


def publish_as(spark: SparkSession, folder: str, target: str) -> bool:
    """Name the one data file of ``folder`` ``target``, unless that name is taken. Of several callers one succeeds.

    This needs a file system whose rename is atomic and never overwrites, such as
    HDFS. On a local disk a hard link does the same.
    """
    fs, source = _located(spark, folder)
    file, = _data_files(fs, source)
    _, location = _located(spark, target)
    fs.mkdirs(location.getParent())
    if location.toUri().getScheme() != "file":
        return fs.rename(file, location)
    jvm = spark._jvm
    link, existing = (jvm.java.io.File(p.toUri().getPath()) for p in (location, file))
    try:
        jvm.java.nio.file.Files.createLink(link.toPath(), existing.toPath())
    except Exception:
        if link.exists():
            return False
        raise
    return True
