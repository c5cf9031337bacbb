"""Data quality checks for staging: schema constraints, key uniqueness and column profiling."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType, TimestampNTZType

from paytally.functions.conditions import (
    exceeds_max_length,
    first_matching_label,
    has_null_required_column,
)
from paytally.functions.money import control_total
from paytally.functions.ordering import latest_first, nulls_last
from paytally.functions.times import truncate_to_millis, day_of
from paytally.operators.days import collect_distinct_days
from paytally.operators.rows import accepted, first_per_key, create_local_df
from paytally.schemas import (
    CURRENCIES,
    MESSAGE_KEY,
    TRANSACTION,
    TRANSACTION_KEY,
    TRANSACTIONS,
)

# Columns that distinguish versions of the same transaction key, in tie-breaking order.
VERSION_COLUMNS = [
    "status",
    "amount",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "transaction_type",
]


def validate_against_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Truncate timestamps to milliseconds and add ``reason``: missing_key, too_long or null."""
    timestamp_cols = [
        field.name for field in schema if field.dataType == TimestampNTZType()
    ]
    reason = first_matching_label(
        missing_key=has_null_required_column(schema),
        too_long=exceeds_max_length(schema),
    )
    return df.withColumns(
        {name: truncate_to_millis(name) for name in timestamp_cols} | {"reason": reason}
    )


def find_duplicate_keys(transactions: DataFrame) -> DataFrame:
    """Find duplicate transaction keys. A ``version_count`` of 1 means exact duplicates."""
    versions = (
        transactions.dropna(subset=TRANSACTION_KEY)
        .groupBy(*TRANSACTION.names)
        .agg(
            count("*").alias("copies"),
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
    )
    key_stats = versions.groupBy(*TRANSACTION_KEY).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        F.min("first_load").alias("first_loaded_at"),
        F.max("last_load").alias("last_loaded_at"),
    )
    return key_stats.filter(col("row_count") > 1)


def get_latest_deliveries(transactions: DataFrame) -> DataFrame:
    """Return the last loaded row per non-null transaction key, with its row count as ``copies``."""
    sort_keys = [latest_first("loaded_at"), *nulls_last(*VERSION_COLUMNS)]
    keyed_df = transactions.dropna(subset=TRANSACTION_KEY)
    return first_per_key(keyed_df, TRANSACTION_KEY, sort_keys, copies=count("*"))


def _union_staging_tables(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    def normalize(
        df: DataFrame, table_name: str, time_col: str, value_col: str
    ) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {time_col: "event_time", value_col: "figure"}
        )
        return renamed_df.withColumn("table_name", lit(table_name))

    return normalize(
        transactions, TRANSACTIONS, "transaction_dt", "amount"
    ).unionByName(
        normalize(rates, CURRENCIES, "date_update", "currency_code_div"),
        allowMissingColumns=True,
    )


def collect_load_days(validated_df: DataFrame) -> set[date]:
    """Collect the distinct transaction and rate dates from valid lines or messages."""
    event_times = explode(array("transaction_dt", "date_update")).alias("time")
    return collect_distinct_days(accepted(validated_df).select(event_times), "time")


def select_landed_messages(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Union both staging tables with their message keys. ``figure`` is the amount or the rate."""
    return _union_staging_tables(transactions, rates).select(
        *MESSAGE_KEY,
        "table_name",
        "operation_id",
        "currency_code",
        "figure",
        "event_time",
    )


def compute_control_totals(
    transactions: DataFrame, rates: DataFrame, *extra_keys: str
) -> DataFrame:
    """Compute the row count, amount or rate sum, and time range per staging table and day."""
    return (
        _union_staging_tables(transactions, rates)
        .groupBy("table_name", day_of("event_time").alias("row_date"), *extra_keys)
        .agg(
            count("*").alias("row_count"),
            control_total("figure").alias("value_sum"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def compute_payment_totals(
    transactions: DataFrame, *extra_keys: str, **extra_aggs: Column
) -> DataFrame:
    """Compute the daily row count, any extra aggregates, and the amount sum across currencies."""
    return transactions.groupBy(
        *extra_keys, day_of("transaction_dt").alias("tx_date")
    ).agg(
        count("*").alias("row_count"),
        *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
        control_total("amount").alias("amount_sum"),
    )


def count_operations_by_day(transactions: DataFrame) -> DataFrame:
    """Compute payment totals plus a distinct operation count that duplicate loads do not affect."""
    return compute_payment_totals(
        transactions, operation_count=count_distinct("operation_id")
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    string_df = df.select(*[col(name).cast("string") for name in df.columns])
    unpivoted_df = string_df.unpivot([], df.columns, "column_name", "value")
    return unpivoted_df.withColumn("table_name", lit(table_name))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, exact distinct and top-value counts and max string length per column.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    column_key = ["table_name", "column_name"]
    value, frequency = col("value"), col("count")
    profiles = (
        reduce(
            DataFrame.unionByName,
            [_unpivot_columns(name, table) for name, table in tables.items()],
        )
        .groupBy(*column_key, value)
        .count()
        .groupBy(*column_key)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), frequency)).alias("top_count"),
            F.max(length(value)).cast("long").alias("max_length"),
        )
    )
    columns_df = create_local_df(
        profiles.sparkSession,
        [
            (name, *column_type)
            for name, table in tables.items()
            for column_type in table.dtypes
        ],
        "table_name string, column_name string, type string",
    )
    count_cols = ["row_count", "null_count", "distinct_count", "top_count"]
    max_string_length = when(col("type") == "string", col("max_length")).alias(
        "max_length"
    )
    all_profiles = columns_df.join(profiles, column_key, "left").fillna(0, count_cols)
    return all_profiles.select(*column_key, *count_cols, max_string_length)
