"""Scans of the stored tables under their fixed schemas.

Each reader checks the file schema against the declared one before scanning,
so a file with other columns or types fails loudly instead of being read as
nulls.  The check costs no extra listing: the checked DataFrame is the one
that is scanned.  Of Parquet tables the footer of every file is looked at.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tidemark import schema as S


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _check(found: StructType, declared: StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{path}: missing column {field.name}")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name} is {have[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    extra = sorted(set(have) - {f.name for f in declared.fields})
    if extra:
        raise SchemaMismatch(f"{path}: unexpected columns {extra}")


#: Parquet footers that are read at a time.
FOOTERS = 32


def _check_files(spark: SparkSession, found: DataFrame, declared: StructType) -> None:
    """Check the columns and types of every Parquet file of a table by its footer."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet.hadoop

    def layout(uri: str) -> tuple[str, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(path, conf))
        try:
            return reader.getFileMetaData().getSchema().toString(), path.toString()
        finally:
            reader.close()

    files = found.inputFiles()
    if len(files) < 2:
        return  # its schema is the one found
    with ThreadPoolExecutor(FOOTERS) as pool:
        layouts = dict(pool.map(layout, files))
    for file in layouts.values():  # one file for each layout
        in_path = {part.split("=")[0] for part in file.split("/") if "=" in part}
        _check(spark.read.parquet(file).schema, StructType([f for f in declared if f.name not in in_path]), file)


def read_table(
    spark: SparkSession, declared: StructType, *paths: str, fmt: str = "parquet", every_file: bool = True
) -> DataFrame:
    """Scan one or more locations of a table with its declared schema.

    Raises :class:`SchemaMismatch` if a column is missing, of another type or not
    declared in any file. ``every_file=False`` looks at one file only, which starts
    sooner on tables of very many files.
    """
    if not paths:
        raise ValueError("no table location given")
    frames = []
    for path in paths:
        # One listing and one footer read: the schema found is checked, then
        # the same DataFrame is used, columns in declared order.
        try:
            found = spark.read.format(fmt).load(path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            found = spark.createDataFrame([], declared)  # a folder that no row was written to
        _check(found.schema, declared, path)
        if fmt == "parquet" and every_file:
            _check_files(spark, found, declared)
        frames.append(found.select(*declared.fieldNames()))
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_or_empty(spark: SparkSession, declared: StructType | str, path: str) -> DataFrame:
    """A table that a job of this package writes; without rows while it does not exist."""
    try:
        return spark.read.schema(declared).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], declared)


def read_balances(spark: SparkSession, *paths: str, fmt: str = "parquet",
                  lower_wallets: bool = False, every_file: bool = True) -> DataFrame:
    """The snapshot table, with wallet and token address in lower case.

    Nothing is dropped, merged or deduplicated.  Every balance query starts
    from this form, so address case never matters downstream.  Several
    locations (for example a base table and appended partitions) are read as
    one table.

    ``lower_wallets`` says that the table stores wallets in lower case, as the
    writers of this package do. Filters on one wallet then compare the stored
    column and reach the scan, where file statistics skip other wallets.
    ``every_file`` is as in :func:`read_table`.
    """
    df = read_table(spark, S.SNAPSHOTS, *paths, fmt=fmt, every_file=every_file)
    if not lower_wallets:
        df = df.withColumn("wallet", F.lower("wallet"))
    return df.withColumn("token_address", F.lower("token_address"))


def read_legacy_balances(spark: SparkSession, *paths: str) -> DataFrame:
    return read_table(spark, S.LEGACY_SNAPSHOTS, *paths)


def read_call_results(spark: SparkSession, *paths: str) -> DataFrame:
    return read_table(spark, S.CALL_RESULTS, *paths)


def read_runs(spark: SparkSession, *paths: str) -> DataFrame:
    return read_table(spark, S.RUNS, *paths)


def read_watch_wallets(spark: SparkSession, *paths: str) -> DataFrame:
    return read_table(spark, S.WATCH_WALLETS, *paths)


def read_watch_tokens(spark: SparkSession, *paths: str) -> DataFrame:
    return read_table(spark, S.WATCH_TOKENS, *paths)


def read_balances_jdbc(spark: SparkSession, url: str, table: str = "token_balances",
                       num_partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """The snapshot table from a relational database, read in parallel.

    The read is split into ``num_partitions`` ranges of ``id``, whose bounds
    come from one ``min``/``max`` query.  ``balance`` is fetched as text so
    that no driver-side numeric conversion can round it, then converted
    exactly; buckets are recomputed in UTC.  Addresses are lower-cased as in
    :func:`read_balances`.
    """
    from tidemark.functions.amounts import exact_decimal
    from tidemark.functions.buckets import with_buckets

    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) b", properties=props
    ).first()
    query = (
        f"(SELECT id, queried_at, wallet, token_address, symbol, decimals, raw_balance, "
        f"CAST(balance AS TEXT) AS balance_text FROM {table}) t"
    )
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds and bounds["lo"] is not None else (0, 0)
    raw = spark.read.jdbc(url, query, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                          numPartitions=num_partitions, properties=props)
    out = raw.select(
        F.col("id").cast("long"), F.col("queried_at").cast("timestamp"),
        F.lower("wallet").alias("wallet"), F.lower("token_address").alias("token_address"),
        "symbol", F.col("decimals").cast("smallint"), "raw_balance",
        exact_decimal(F.col("balance_text")).alias("balance"),
    )
    return with_buckets(out).select(*S.SNAPSHOTS.fieldNames())
