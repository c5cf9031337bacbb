"""Streaming conversion of payments from the topic to dollars."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField

from paytally.operators.days import collect_distinct_days
from paytally.operators.dollars import (
    filter_completed,
    convert_to_dollars,
    filter_usable_rates,
)
from paytally.operators.joins import join_lookup
from paytally.operators.messages import (
    RATE_MESSAGE,
    validate_messages,
    may_contain_words,
    select_valid_rates,
    select_valid_transactions,
)
from paytally.operators.rows import first_per_key
from paytally.schemas import (
    CONVERTED_TYPE,
    DELIVERY_ORDER,
    DONE,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    RATE_SCHEMA,
    RATE_KEY,
    TRANSACTION,
    fields,
    to_storage_schema,
)
from paytally.storage.parallel import run_in_parallel
from paytally.storage.tables import Table
from paytally.storage.warehouse import Warehouse
from paytally.streaming.runner import StreamRunner

# Returns the current rates for the given days. Called for every batch, so new rates are picked up.
RateReader = Callable[[set[date]], DataFrame]

_PAYMENT_SCHEMA = to_storage_schema(*fields(MESSAGE_SCHEMA, *MESSAGE_KEY), *TRANSACTION)
CONVERTED_PAYMENT_SCHEMA = to_storage_schema(
    *_PAYMENT_SCHEMA,
    *fields(RATE_SCHEMA, "date_update", "currency_code_with", "currency_code_div"),
    StructField("amount_dollars", CONVERTED_TYPE),
)
_RATE_BATCH = StructField("rate_batch", StringType())


def convert_batch_to_dollars(
    transactions: DataFrame, read_rates: RateReader
) -> DataFrame:
    """Convert a batch to dollars, reading rates only for the days it contains."""
    return convert_to_dollars(
        transactions, read_rates(collect_distinct_days(transactions, "transaction_dt"))
    )


def converted_payments_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``convert_with_stored_rates``."""
    return warehouse.table(
        "streams/dollars", CONVERTED_PAYMENT_SCHEMA, day_of="transaction_dt"
    )


def convert_with_stored_rates(
    messages: DataFrame,
    read_rates: RateReader,
    warehouse: Warehouse,
    runner: StreamRunner,
) -> None:
    """Convert and append each completed payment, using the rates available when it arrives."""
    table = converted_payments_table(warehouse)
    runner.run(
        filter_completed(select_valid_transactions(validate_messages(messages))),
        lambda payments, batch: table.append(
            convert_batch_to_dollars(payments, read_rates), batch
        ),
    )


class TopicRateJoin:
    """Converts payments using rates from the same topic, regardless of arrival order or lateness.

    A stream-stream join would have to keep every payment in state. Instead, payments are buffered
    in a day-partitioned table, and a new rate reads only its own day's partition. The output is
    append-only: if an earlier delivery of a rate arrives late, new rows are appended and ``read``
    filters out those converted at the superseded rate.
    """

    def __init__(self, warehouse: Warehouse):
        self._payments = warehouse.table(
            "streams/rate_join/payments", _PAYMENT_SCHEMA, day_of="transaction_dt"
        )
        self._rates = warehouse.versioned_table(
            "streams/rate_join/rates",
            to_storage_schema(
                *fields(MESSAGE_SCHEMA, *DELIVERY_ORDER), *RATE_SCHEMA, _RATE_BATCH
            ),
        )
        self._converted = warehouse.table(
            "streams/rate_join/dollars",
            to_storage_schema(*CONVERTED_PAYMENT_SCHEMA, _RATE_BATCH),
            day_of="transaction_dt",
        )

    def run(self, messages: DataFrame, runner: StreamRunner) -> None:
        """Consume a message stream, parsing only potential completed payments and rates."""
        runner.run(
            validate_messages(messages.filter(may_contain_words(DONE, RATE_MESSAGE))),
            self._store,
        )

    def read(self) -> DataFrame:
        """Return one row per completed payment and first-delivered usable rate for its currency and day."""
        join_keys = [*RATE_KEY, _RATE_BATCH.name]
        rates = self._rates.read().select(*join_keys)
        converted = join_lookup(self._converted.read(), rates, join_keys, "left_semi")
        return converted.select(*CONVERTED_PAYMENT_SCHEMA.names)

    def _store(self, validated: DataFrame, batch: str) -> None:
        completed_payments = filter_completed(select_valid_transactions(validated))
        run_in_parallel(
            validated.sparkSession,
            lambda: self._payments.append(completed_payments, batch),
            lambda: self._merge_rates(
                filter_usable_rates(select_valid_rates(validated)), batch
            ),
        )
        rates = self._rates.read()
        is_new_rate = col(_RATE_BATCH.name) == batch
        new_rate_days = collect_distinct_days(rates.filter(is_new_rate), "date_update")
        buffered_payments = self._payments.read_without(batch, new_rate_days)
        new_payments = self._payments.read_batches(
            [batch], at_hand={batch: completed_payments}
        )
        converted = convert_to_dollars(
            new_payments.unionByName(buffered_payments), rates, _RATE_BATCH.name
        )
        self._converted.append(
            converted.filter((col("batch") == batch) | is_new_rate), batch
        )

    def _merge_rates(self, new_rates: DataFrame, batch: str) -> None:
        columns = self._rates.schema.names
        incoming = new_rates.withColumn(_RATE_BATCH.name, lit(batch)).select(*columns)
        existing = self._rates.read().select(*columns)
        order_by = [*DELIVERY_ORDER, _RATE_BATCH.name]
        self._rates.replace(
            first_per_key(incoming.unionByName(existing), RATE_KEY, order_by)
        )
