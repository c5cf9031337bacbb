"""Jobs that load, backfill and deduplicate the staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from paytally.functions.conditions import first_matching_label, has_null_required_column
from paytally.functions.times import day_of
from paytally.operators.days import collect_distinct_days
from paytally.operators.feeds import (
    deduplicate_feeds,
    infer_source_feed,
    with_lowercase_id,
)
from paytally.operators.joins import join_lookup, anti_join
from paytally.operators.lines import validate_lines
from paytally.operators.messages import validate_messages, select_valid_transactions
from paytally.operators.rows import accepted, filter_rejected, subtract_with_counts
from paytally.operators.staging import validate_against_schema, get_latest_deliveries
from paytally.schemas import (
    COPIES,
    CURRENCIES,
    DELIVERY_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_KEY,
    RATE_SCHEMA,
    REASON,
    TRANSACTION,
    TRANSACTION_KEY,
    TRANSACTIONS,
    to_storage_schema,
)
from paytally.storage.parallel import run_in_parallel
from paytally.storage.shared import cached
from paytally.storage.tables import Table, VersionedTable, new_batch_name
from paytally.storage.warehouse import Warehouse


def _stage(
    df: DataFrame, schema: StructType, table: Table, quarantine: Table, batch: str
) -> None:
    validated_df = validate_against_schema(df, schema)
    run_in_parallel(
        table.spark,
        lambda: table.append(accepted(validated_df), batch),
        lambda: quarantine.append(filter_rejected(validated_df), batch),
    )


def stage_transactions(df: DataFrame, warehouse: Warehouse, batch: str) -> None:
    """Append typed transactions that pass schema validation, and quarantine the rest."""
    _stage(
        df, TRANSACTION, warehouse.transactions, warehouse.refused_transactions, batch
    )


def stage_rates(df: DataFrame, warehouse: Warehouse, batch: str) -> None:
    """Append typed rates that pass schema validation, and quarantine the rest."""
    _stage(df, RATE_SCHEMA, warehouse.currencies, warehouse.refused_rates, batch)


def initialize_staging(
    transactions: DataFrame, rates: DataFrame, warehouse: Warehouse
) -> None:
    """Create the warehouse tables and run the initial staging load. This is idempotent."""
    warehouse.create()
    run_in_parallel(
        warehouse.spark,
        lambda: stage_transactions(transactions, warehouse, "initial"),
        lambda: stage_rates(rates, warehouse, "initial"),
    )


def summarize_staging(warehouse: Warehouse) -> DataFrame:
    """Return stored and rejected row counts and the stored time range per staging table and day."""

    def read_event_times(table_name: str, table: Table, quarantine: Table) -> DataFrame:
        event_time = col(table.day_of).alias("time")
        stored_df = table.read().select(event_time, lit(True).alias("is_stored"))
        rejected_df = quarantine.read().select(
            event_time, lit(False).alias("is_stored")
        )
        return stored_df.unionByName(rejected_df).withColumn(
            "table_name", lit(table_name)
        )

    is_stored = col("is_stored")
    stored_time = when(is_stored, col("time"))
    return (
        read_event_times(
            TRANSACTIONS, warehouse.transactions, warehouse.refused_transactions
        )
        .unionByName(
            read_event_times(CURRENCIES, warehouse.currencies, warehouse.refused_rates)
        )
        .groupBy("table_name", day_of("time").alias("row_date"))
        .agg(
            count_if(is_stored).alias("stored_rows"),
            count_if(~is_stored).alias("refused_rows"),
            F.min(stored_time).alias("first_time"),
            F.max(stored_time).alias("last_time"),
        )
    )


def _quarantine_new_rejects(
    validated_df: DataFrame, quarantine: Table, key_cols: Sequence[str], batch: str
) -> None:
    existing_keys = quarantine.read().select(*key_cols).distinct()
    quarantine.append(
        join_lookup(
            filter_rejected(validated_df), existing_keys, key_cols, "left_anti"
        ),
        batch,
    )


def _insert_new_keys(
    candidates: DataFrame, staged_df: DataFrame, table: Table, batch: str
) -> None:
    # Deduplicating the staged keys collapses hot keys before the shuffle and co-partitions them
    # with the candidates. Both feeds reject null keys, so the candidates need no further shuffle.
    existing_keys = with_lowercase_id(staged_df).select(*TRANSACTION_KEY).distinct()
    table.append(
        anti_join(candidates, existing_keys, TRANSACTION_KEY, never_null=True), batch
    )


def merge_feeds(
    lines: DataFrame, messages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Insert transactions from both feeds whose keys are not in staging, and return the new rows.

    Only the key columns of the affected daily partitions are read from staging. The merge is
    idempotent for both the staging and quarantine tables.
    """
    batch = new_batch_name("feeds")
    table = warehouse.transactions
    file_df = validate_lines(lines, TRANSACTIONS)
    topic_df = validate_messages(messages)
    candidates = deduplicate_feeds(
        accepted(file_df), select_valid_transactions(topic_df)
    )
    with cached(file_df, eager=False), cached(topic_df, eager=False), cached(
        candidates, eager=False
    ):
        staged_df = table.read(collect_distinct_days(candidates, "transaction_dt"))
        run_in_parallel(
            warehouse.spark,
            lambda: _insert_new_keys(candidates, staged_df, table, batch),
            lambda: _quarantine_new_rejects(
                file_df, warehouse.rejected_lines, LINE_SCHEMA.names, batch
            ),
            lambda: _quarantine_new_rejects(
                topic_df, warehouse.rejected_messages, MESSAGE_KEY, batch
            ),
        )
    return table.read_batches([batch]).select(
        *TRANSACTION.names, infer_source_feed().alias("feed")
    )


def deduplicated_transactions_table(warehouse: Warehouse) -> VersionedTable:
    """Return the deduplicated staging table, with one row per transaction key."""
    return warehouse.versioned_table(
        f"clean/{TRANSACTIONS}",
        to_storage_schema(*DELIVERY_SCHEMA, COPIES),
        day_of="transaction_dt",
        sort_by=TRANSACTION_KEY,
    )


def removed_transactions_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of distinct rows the last deduplication removed, counted in ``copies``."""
    return warehouse.versioned_table(
        "clean/removed", to_storage_schema(*DELIVERY_SCHEMA, COPIES, REASON)
    )


def deduplicate(transactions: DataFrame, warehouse: Warehouse) -> None:
    """Write the latest delivery per key to the clean table, and the rest to the removed table."""
    deliveries = transactions.select(*DELIVERY_SCHEMA.names)
    clean_table = deduplicated_transactions_table(warehouse)
    clean_table.replace(get_latest_deliveries(deliveries), clean_table.days())

    # Only duplicate keys had rows removed: all except one copy of the latest row.
    latest_df = (
        clean_table.read().filter(col("copies") > 1).select(*DELIVERY_SCHEMA.names)
    )
    duplicates_df = join_lookup(
        deliveries, latest_df.select(*TRANSACTION_KEY), TRANSACTION_KEY, "left_semi"
    )
    missing_key_df = deliveries.filter(has_null_required_column(TRANSACTION))
    removed_df = subtract_with_counts(
        duplicates_df.unionByName(missing_key_df), latest_df
    )
    reason = first_matching_label(
        missing_key=has_null_required_column(TRANSACTION), repeated_key=lit(True)
    )
    removed_transactions_table(warehouse).replace(
        removed_df.withColumn("reason", reason)
    )
