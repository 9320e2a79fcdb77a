"""Fixed schemas of the stored tables.  Nothing is inferred."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: Exact balance type: 19 integer digits and 18 decimal places.  One digit
#: below Spark's maximum so that the difference of two balances is still exact
#: (decimal(37,18) - decimal(37,18) -> decimal(38,18)).
BALANCE = DecimalType(37, 18)
#: Type of a difference or sum of balances.
CHANGE = DecimalType(38, 18)

SNAPSHOTS = StructType(
    [
        StructField("id", LongType()),
        StructField("queried_at", TimestampType()),
        StructField("wallet", StringType()),
        StructField("token_address", StringType()),
        StructField("symbol", StringType()),
        StructField("decimals", ShortType()),
        StructField("raw_balance", StringType()),
        StructField("balance", BALANCE),
        StructField("day_bucket", DateType()),
        StructField("week_bucket", DateType()),
    ]
)

LEGACY_SNAPSHOTS = StructType(
    [
        StructField("id", LongType()),
        StructField("queried_at", TimestampType()),
        StructField("wallet", StringType()),
        StructField("token_address", StringType()),
        StructField("symbol", StringType()),
        StructField("decimals", ShortType()),
        StructField("raw_balance", StringType()),
        StructField("balance", StringType()),
    ]
)

CALL_RESULTS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("queried_at", TimestampType()),
        StructField("wallet", StringType()),
        StructField("token_address", StringType()),
        StructField("method", StringType()),
        StructField("result_hex", StringType()),
        StructField("error", StringType()),
    ]
)

RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("last_run_at", TimestampType()),
        StructField("succeeded", BooleanType()),
        StructField("rows_ok", LongType()),
        StructField("rows_failed", LongType()),
    ]
)

WATCH_WALLETS = StructType([StructField("wallet", StringType())])

WATCH_TOKENS = StructType(
    [
        StructField("label", StringType()),
        StructField("address", StringType()),
        StructField("fallback_decimals", ShortType()),
    ]
)

#: Column order of a snapshot row, used by every writer.
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOTS.fields]
