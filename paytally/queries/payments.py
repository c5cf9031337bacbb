"""Queries for payment statuses, double charges and amount distributions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paytally.functions.times import is_before
from paytally.operators import payments, sketches
from paytally.operators.dollars import convert_to_dollars
from paytally.plans.statuses import STATUS_SCHEMA, status_table, upsert_statuses
from paytally.queries.defaults import FIRST_RUN
from paytally.queries.dollars import COMPLETED_SQL
from paytally.sources.inputs import Inputs
from paytally.storage.warehouse import Warehouse


def operation_status_upsert(
    spark: SparkSession, folder: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Upsert staged transactions in two batches and return each payment's latest stored status."""
    transactions_df = Inputs(spark, folder).transactions()
    warehouse = Warehouse.scratch(spark)
    is_first_batch = is_before("loaded_at", first_run)
    for batch_filter in (is_first_batch, ~is_first_batch):
        upsert_statuses(transactions_df.filter(batch_filter), warehouse)
    return status_table(warehouse).read().select(*STATUS_SCHEMA.names)


OPERATION_STATUS_UPSERT_SQL = """
    SELECT operation_id, status, amount, transaction_dt, loaded_at,
        min(transaction_dt) OVER payment AS first_dt
    FROM staged_transactions WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
    WINDOW payment AS (PARTITION BY operation_id)
    QUALIFY row_number() OVER (
        payment ORDER BY transaction_dt DESC, loaded_at DESC, status, amount
    ) = 1
"""


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the count and duration of each payment status transition."""
    return payments.summarize_transition_durations(Inputs(spark, folder).transactions())


STATUS_TRANSITIONS_SQL = """
    SELECT from_status, to_status, count(*) AS transition_count, avg(ms) AS mean_ms,
        list_sort(list(ms))[(count(*) + 1) // 2] AS median_ms, max(ms) AS max_ms
    FROM (
        SELECT status AS from_status, lead(status) OVER steps AS to_status,
            (epoch_us(lead(transaction_dt) OVER steps) - epoch_us(transaction_dt)) // 1000 AS ms
        FROM (SELECT DISTINCT operation_id, transaction_dt, status FROM staged_transactions)
        WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL AND status IS NOT NULL
        WINDOW steps AS (PARTITION BY operation_id ORDER BY transaction_dt, status DESC)
    )
    WHERE to_status IS NOT NULL GROUP BY 1, 2
"""


def repeated_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely double charges: the same payment completed under another ID within a minute."""
    return payments.find_double_charges(Inputs(spark, folder).transactions())


_CHARGE = ", ".join(payments.CHARGE_KEY)

REPEATED_PAYMENTS_SQL = f"""
    SELECT *, lag(operation_id) OVER charge AS previous_operation_id,
        lag(transaction_dt) OVER charge AS previous_dt
    FROM (
        SELECT operation_id, {_CHARGE}, min(transaction_dt) AS transaction_dt
        FROM ({COMPLETED_SQL}) GROUP BY ALL
    )
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW charge AS (PARTITION BY {_CHARGE} ORDER BY transaction_dt, operation_id)
    QUALIFY transaction_dt <= previous_dt + INTERVAL 60 SECONDS
"""


def dollar_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of payment amounts in dollars, per month and currency."""
    inputs = Inputs(spark, folder)
    return sketches.estimate_payment_size_quantiles(
        convert_to_dollars(inputs.transactions(), inputs.rates())
    )
