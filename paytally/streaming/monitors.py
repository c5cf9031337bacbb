"""Streaming monitors for hourly volume, current exchange rates and payment statuses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from paytally.functions.money import control_total
from paytally.functions.times import hour_start
from paytally.operators.dollars import has_real_sender
from paytally.operators.messages import (
    validate_messages,
    parse_rate_messages,
    select_valid_transactions,
)
from paytally.operators.payments import summarize_operation_progress, still_open
from paytally.operators.rates import get_latest_rates
from paytally.plans.statuses import upsert_statuses
from paytally.schemas import (
    DELIVERY_ORDER,
    MESSAGE_SCHEMA,
    RATE_SCHEMA,
    TOTAL_TYPE,
    fields,
    to_storage_schema,
)
from paytally.storage.changes import ChangeTable
from paytally.storage.tables import VersionedTable
from paytally.storage.warehouse import Warehouse
from paytally.streaming.runner import Stream, StreamRunner

HOURLY_VOLUME_SCHEMA = (
    StructType()
    .add("hour_start", TimestampNTZType())
    .add("currency_code", StringType())
    .add("status", StringType())
    .add("message_count", LongType())
    .add("amount_sum", TOTAL_TYPE)
)

OPEN_PAYMENT_SCHEMA = (
    StructType()
    .add("operation_id", StringType())
    .add("stage", StringType())
    .add("first_dt", TimestampNTZType())
    .add("last_dt", TimestampNTZType())
)


def hourly_volume_table(warehouse: Warehouse) -> VersionedTable:
    """Return the output table of ``track_hourly_volume``."""
    return warehouse.versioned_table(
        "streams/hourly_volume", HOURLY_VOLUME_SCHEMA, day_of="hour_start"
    )


def track_hourly_volume(
    messages: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> None:
    """Count messages from real senders and sum their amounts per hour, currency and status.

    There is no watermark, so a late message is counted in its event-time hour. State size grows
    with the number of hours, not with message volume.
    """
    keys = ["hour_start", "currency_code", "status"]
    table = hourly_volume_table(warehouse)
    volume = (
        select_valid_transactions(validate_messages(messages))
        .filter(has_real_sender())
        .withColumn("hour_start", hour_start("transaction_dt"))
        .groupBy(*keys)
        .agg(
            count("*").alias("message_count"),
            control_total("amount").alias("amount_sum"),
        )
    )
    runner.run_updates(volume, lambda changes, _: table.upsert(changes, keys))


def current_rates_table(warehouse: Warehouse) -> VersionedTable:
    """Return the output table of ``track_current_rates``, with one row per currency pair."""
    schema = to_storage_schema(*fields(MESSAGE_SCHEMA, *DELIVERY_ORDER), *RATE_SCHEMA)
    return warehouse.versioned_table("streams/current_rates", schema)


def track_current_rates(
    messages: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> None:
    """Maintain the latest positive rate per currency pair, ignoring late-arriving older rates."""
    table = current_rates_table(warehouse)

    def process_batch(new_rates: DataFrame, _: str) -> None:
        existing = table.read().select(*new_rates.columns)
        table.replace(get_latest_rates(new_rates.unionByName(existing)))

    runner.run(parse_rate_messages(messages), process_batch)


def track_statuses(
    transactions: Stream, warehouse: Warehouse, runner: StreamRunner
) -> None:
    """Upsert each batch into the table of current payment statuses."""
    runner.run(transactions, lambda batch_df, _: upsert_statuses(batch_df, warehouse))


def open_payments_table(warehouse: Warehouse) -> ChangeTable:
    """Return the output table of ``track_open_payments``. Compaction removes closed payments."""
    schema = to_storage_schema(
        *OPEN_PAYMENT_SCHEMA, StructField("is_open", BooleanType())
    )
    return ChangeTable(warehouse.table("streams/open_payments", schema), still_open)


def track_open_payments(
    transactions: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> None:
    """Track payments that have started but not finished, removing them once they finish.

    State holds two timestamps and two flags for every payment, including closed ones, so that a
    very late 'queued' row cannot reopen a payment.
    """
    runner.run_updates(
        summarize_operation_progress(transactions),
        open_payments_table(warehouse).append,
    )
