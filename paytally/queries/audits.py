"""Audit queries that explain discrepancies between staging and the mart."""

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import audits
from paytally.operators.dollars import convert_to_dollars
from paytally.queries.dollars import COMPLETED_SQL, DOLLAR_RATES_SQL, DOLLAR_ROWS_SQL
from paytally.sources.inputs import Inputs


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staged rows by outcome: filtered, missing a rate, converted or fanned out."""
    inputs = Inputs(spark, folder)
    return audits.reconcile_with_mart(inputs.transactions(), inputs.rates())


_RATE_COUNT_SQL = f"""
    SELECT count(*) FROM ({DOLLAR_RATES_SQL}) r
    WHERE r.currency_code = t.currency_code AND r.date_update::DATE = t.transaction_dt::DATE
"""

MART_RECONCILIATION_SQL = f"""
    SELECT transaction_dt::DATE AS tx_date, count(*) AS staged_rows,
        count(*) FILTER (fate = 1) AS not_done,
        count(*) FILTER (fate = 2) AS excluded_sender,
        count(*) FILTER (fate = 3) AS without_rate,
        count(*) FILTER (fate = 4) AS converted,
        sum(if(fate = 4, rate_count, 0))::BIGINT AS dollar_rows
    FROM (
        SELECT *, CASE
            WHEN status IS DISTINCT FROM 'done' THEN 1
            WHEN coalesce(account_number_from, -1) = -1 THEN 2
            WHEN rate_count = 0 THEN 3
            ELSE 4 END AS fate
        FROM (SELECT *, ({_RATE_COUNT_SQL}) AS rate_count FROM staged_transactions t)
    )
    GROUP BY 1
"""


def transactions_without_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize completed turnover dropped from the mart for missing rates, by day and currency."""
    inputs = Inputs(spark, folder)
    return audits.summarize_missing_rate_turnover(inputs.transactions(), inputs.rates())


TRANSACTIONS_WITHOUT_RATE_SQL = f"""
    SELECT day AS tx_date, currency_code,
        CASE
            WHEN day IS NULL THEN 'no_date'
            WHEN currency_code IS NULL THEN 'no_currency'
            WHEN day IN (SELECT date_update::DATE FROM staged_currencies) THEN 'no_usable_pair'
            ELSE 'no_rates_that_day' END AS reason,
        count(*) AS row_count, sum(amount) AS amount_sum
    FROM ({COMPLETED_SQL}) t
    WHERE ({_RATE_COUNT_SQL}) = 0
    GROUP BY day, currency_code
"""


def rate_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find days and currencies with multiple usable rates, and count the extra mart rows."""
    inputs = Inputs(spark, folder)
    return audits.find_rate_fanout(inputs.transactions(), inputs.rates())


RATE_FANOUT_REPORT_SQL = f"""
    WITH several AS (
        SELECT date_update::DATE AS rate_date, currency_code, count(*) AS rate_count,
            min(currency_code_div) AS min_div, max(currency_code_div) AS max_div
        FROM ({DOLLAR_RATES_SQL}) GROUP BY 1, 2 HAVING count(*) > 1
    )
    SELECT *, completed_rows * (rate_count - 1) AS surplus_rows
    FROM (
        SELECT *, (
            SELECT count(*) FROM ({COMPLETED_SQL}) t
            WHERE t.day = rate_date AND t.currency_code = several.currency_code
        ) AS completed_rows
        FROM several
    )
"""


def mart_late_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the late data an insert-only mart misses with a first-load or midnight cutoff."""
    inputs = Inputs(spark, folder)
    return audits.compute_late_arrival_drift(
        convert_to_dollars(inputs.transactions(), inputs.rates())
    )


MART_LATE_DRIFT_SQL = f"""
    SELECT day AS date_update, frozen_at,
        count(*) FILTER (loaded_at = frozen_at) AS frozen_count,
        round(sum(amount_dollars) FILTER (loaded_at = frozen_at), 2) AS frozen_total,
        count(*) FILTER (loaded_at <= day + INTERVAL 1 DAY) AS midnight_count,
        round(sum(amount_dollars) FILTER (loaded_at <= day + INTERVAL 1 DAY), 2) AS midnight_total,
        count(*) AS final_count,
        round(sum(amount_dollars), 2) AS final_total
    FROM (SELECT *, min(loaded_at) OVER (PARTITION BY day) AS frozen_at FROM ({DOLLAR_ROWS_SQL}))
    GROUP BY day, frozen_at
"""


def staging_load_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize staging load latency by day, to help choose a grace period."""
    return audits.compute_load_latency(Inputs(spark, folder).transactions())


STAGING_LOAD_DELAYS_SQL = """
    SELECT transaction_dt::DATE AS tx_date, count(*) FILTER (hours < 0) AS before_its_time,
        count(*) FILTER (hours BETWEEN 0 AND 2) AS within_two_hours,
        count(*) FILTER (hours > 2 AND hours <= 24) AS within_a_day,
        count(*) FILTER (hours > 24) AS later, max(micros) // 1000 AS longest_delay_ms
    FROM (
        SELECT *, epoch_us(loaded_at) - epoch_us(transaction_dt) AS micros, micros / 3.6e9 AS hours
        FROM staged_transactions WHERE transaction_dt IS NOT NULL
    )
    GROUP BY 1
"""
