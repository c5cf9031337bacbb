"""Queries that join payments to exchange rates and convert their amounts."""

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import dollars
from paytally.schemas import RATE_SCHEMA, TRANSACTION, TRANSACTION_KEY
from paytally.sources.inputs import Inputs


def completed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged rows that count as turnover: status ``done``, not sent by the test account."""
    return dollars.filter_completed(Inputs(spark, folder).transactions()).select(
        *TRANSACTION.names
    )


COMPLETED_SQL = """
    SELECT *, transaction_dt::DATE AS day FROM staged_transactions
    WHERE status = 'done' AND account_number_from <> -1
"""

TRANSACTION_FIELDS = ", ".join(TRANSACTION.names)

COMPLETED_TRANSACTIONS_SQL = f"SELECT {TRANSACTION_FIELDS} FROM ({COMPLETED_SQL})"


def dollar_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rates that payments must join to in order to be included in the mart."""
    return dollars.filter_usable_rates(Inputs(spark, folder).rates()).select(
        *RATE_SCHEMA.names
    )


DOLLAR_RATES_SQL = """
    SELECT date_update, currency_code, currency_code_with, currency_code_div FROM staged_currencies
    WHERE currency_code_with = '420' OR (currency_code = '420' AND currency_code_with = '410')
"""


def transactions_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Convert completed payments to dollars at same-day rates and register a view of this name."""
    inputs = Inputs(spark, folder)
    return dollars.create_dollar_view(inputs.transactions(), inputs.rates())


# DuckDB divides decimals as doubles, so the quotient is rounded in integer arithmetic.
QUOTIENT_SQL = """
    CAST(
        CAST(
            sign(amount) * sign(currency_code_div) * (
                ((abs(amount::DECIMAL(38, 2)) * 200000000 + abs(currency_code_div)) * 100)::HUGEINT
                // nullif((abs(currency_code_div) * 200)::HUGEINT, 0)
            ) AS DECIMAL(28, 0)
        ) * 0.00000001 AS DECIMAL(26, 8)
    )
"""

DOLLARS_SQL = f"if(currency_code = '420', amount::DECIMAL(26, 8), {QUOTIENT_SQL})"

DOLLAR_ROWS_SQL = f"""
    SELECT *, {DOLLARS_SQL} AS amount_dollars
    FROM ({COMPLETED_SQL})
    JOIN (SELECT *, date_update::DATE AS day FROM ({DOLLAR_RATES_SQL})) USING (currency_code, day)
"""

TRANSACTIONS_DOLLARS_SQL = f"""
    SELECT {TRANSACTION_FIELDS}, date_update, currency_code_with, currency_code_div, amount_dollars
    FROM ({DOLLAR_ROWS_SQL})
"""


def transactions_with_day_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Left join transactions to same-day rates and convert the amount to each quote currency."""
    inputs = Inputs(spark, folder)
    payment_cols = [*TRANSACTION_KEY, "status", "currency_code", "amount"]
    rate_cols = ["date_update", "currency_code_with", "currency_code_div"]
    joined_df = dollars.with_day_rates(inputs.transactions(), inputs.rates())
    return joined_df.select(*payment_cols, *rate_cols, "amount_converted")


TRANSACTIONS_WITH_DAY_RATES_SQL = f"""
    SELECT operation_id, transaction_dt, status, t.currency_code, amount,
        date_update, currency_code_with, currency_code_div, {QUOTIENT_SQL} AS amount_converted
    FROM staged_transactions t
    LEFT JOIN staged_currencies r
        ON r.currency_code = t.currency_code AND date_update::DATE = transaction_dt::DATE
"""


def dollars_asof_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each completed payment to dollars once at its as-of rate, with no staleness limit."""
    inputs = Inputs(spark, folder)
    payment_cols = [*TRANSACTION_KEY, "currency_code", "amount"]
    converted_df = dollars.convert_to_dollars_asof(
        inputs.transactions(), inputs.rates()
    )
    return converted_df.select(
        *payment_cols, "rate_time", "currency_code_div", "amount_dollars"
    )


DOLLARS_AS_OF_SQL = f"""
    SELECT *, {DOLLARS_SQL} AS amount_dollars
    FROM ({COMPLETED_SQL})
    ASOF LEFT JOIN (
        SELECT currency_code AS quoted, date_update AS rate_time, currency_code_div
        FROM staged_currencies
        WHERE currency_code_with = '420' AND currency_code <> '420' AND currency_code_div > 0
    ) ON quoted = currency_code AND transaction_dt >= rate_time
"""

DOLLARS_ASOF_RATE_SQL = f"""
    SELECT operation_id, transaction_dt, currency_code, amount, rate_time, currency_code_div,
        amount_dollars
    FROM ({DOLLARS_AS_OF_SQL})
"""
