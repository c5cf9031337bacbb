"""Queries for the daily dollar mart and its other grains, plus mart update job simulations."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from paytally.functions.times import is_before
from paytally.operators import mart, sketches
from paytally.operators.audits import compare_marts
from paytally.operators.days import DayRange, with_day
from paytally.operators.dollars import convert_to_dollars, convert_to_dollars_asof
from paytally.operators.payments import get_settled_payments
from paytally.plans.mart import mart_for_days, refresh_mart, update_mart_from
from paytally.queries.defaults import FIRST_RUN, MART_DAYS
from paytally.queries.dollars import DOLLAR_ROWS_SQL, DOLLARS_AS_OF_SQL
from paytally.schemas import MART_SCHEMA
from paytally.sources.inputs import Inputs
from paytally.storage.parallel import run_in_parallel
from paytally.storage.shared import checkpoint_reliably
from paytally.storage.warehouse import Warehouse


def _read_dollar_rows(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return convert_to_dollars(inputs.transactions(), inputs.rates())


def mart_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily dollar totals, transaction and receiver counts, and transactions per account."""
    return mart.build_daily_mart(_read_dollar_rows(spark, folder))


FIGURES_SQL = """
    TRY_CAST(round(sum(amount_dollars), 2) AS DECIMAL(18, 2)) AS amount_total,
    count(*) AS cnt_transactions,
    CAST(
        (200 * count(account_number_to) + count(DISTINCT account_number_to))
        // nullif(2 * count(DISTINCT account_number_to), 0) * 0.01 AS DECIMAL(18, 2)
    ) AS avg_transactions_per_account,
    count(DISTINCT account_number_to) AS cnt_accounts_make_transactions
"""

MART_DAILY_SQL = f"""
    SELECT day AS date_update, '420' AS currency_from, {FIGURES_SQL}
    FROM ({DOLLAR_ROWS_SQL}) GROUP BY day
"""


def mart_one_day(
    spark: SparkSession, folder: str, day: date = MART_DAYS.first
) -> DataFrame:
    """Compute the mart row for a single day without reading or writing the mart table."""
    inputs = Inputs(spark, folder)
    return mart_for_days(inputs.transactions(), inputs.rates(), {day})


MART_ONE_DAY_SQL = (
    f"SELECT * FROM ({MART_DAILY_SQL}) WHERE date_update = '{MART_DAYS.first}'"
)


def mart_merge_insert_only(
    spark: SparkSession,
    folder: str,
    days: DayRange = MART_DAYS,
    first_run: datetime = FIRST_RUN,
) -> DataFrame:
    """Return the mart after two insert-only merges; days written by the first are not updated."""
    inputs = Inputs(spark, folder)
    table = Warehouse.scratch(spark).mart
    transactions_df = inputs.transactions()
    for snapshot_df in (
        transactions_df.filter(is_before("loaded_at", first_run)),
        transactions_df,
    ):
        update_mart_from(snapshot_df, inputs.rates(), table, days)
    return table.read().select(*MART_SCHEMA.names)


MART_OF_RANGE_SQL = f"""
    SELECT * FROM ({MART_DAILY_SQL})
    WHERE date_update BETWEEN '{MART_DAYS.first}' AND '{MART_DAYS.last}'
"""

_FIRST_RUN_SQL = f"""
    WITH early AS (SELECT * FROM staged_transactions WHERE loaded_at < '{FIRST_RUN}')
    SELECT * FROM (WITH staged_transactions AS (FROM early) {MART_OF_RANGE_SQL})
"""

MART_MERGE_INSERT_ONLY_SQL = f"""
    WITH first_run AS ({_FIRST_RUN_SQL})
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM ({MART_OF_RANGE_SQL}) ANTI JOIN first_run USING (date_update)
"""


def mart_verification(
    spark: SparkSession,
    folder: str,
    days: DayRange = MART_DAYS,
    first_run: datetime = FIRST_RUN,
) -> DataFrame:
    """Report which days of a mart written at ``first_run`` are now current, stale or missing."""
    inputs = Inputs(spark, folder)
    table = Warehouse.scratch(spark).mart
    transactions_df = inputs.transactions()
    rates_df = inputs.rates()
    update_mart_from(
        transactions_df.filter(is_before("loaded_at", first_run)), rates_df, table, days
    )
    return compare_marts(table.read(), mart_for_days(transactions_df, rates_df, days))


MART_VERIFICATION_SQL = f"""
    SELECT date_update,
        CASE WHEN s.cnt_transactions IS NULL THEN 'missing'
            WHEN c.cnt_transactions IS NULL THEN 'unfounded'
            WHEN s IS DISTINCT FROM c THEN 'stale' ELSE 'current' END AS state,
        s.cnt_transactions AS stored_count, c.cnt_transactions AS current_count,
        s.amount_total AS stored_total, c.amount_total AS current_total
    FROM ({_FIRST_RUN_SQL}) s FULL JOIN ({MART_OF_RANGE_SQL}) c USING (date_update)
"""


def mart_replace_late_days(
    spark: SparkSession, folder: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the mart after two refreshes, tagging each day with the run that last wrote it."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    transactions_df = inputs.transactions()
    is_first_batch = is_before("loaded_at", first_run)

    run_in_parallel(
        spark,
        lambda: warehouse.currencies.append(inputs.rates(), "early"),
        lambda: warehouse.transactions.append(
            transactions_df.filter(is_first_batch), "early"
        ),
    )
    refresh_mart(warehouse)
    run_number = when(col("version") > warehouse.mart.version(), 2).otherwise(1)
    warehouse.transactions.append(transactions_df.filter(~is_first_batch), "late")
    refresh_mart(warehouse)
    return warehouse.mart.read().select(
        *MART_SCHEMA.names, run_number.alias("written_by_run")
    )


MART_REPLACE_LATE_DAYS_SQL = f"""
    SELECT *, if(
        date_update IN (
            SELECT transaction_dt::DATE FROM staged_transactions WHERE loaded_at >= '{FIRST_RUN}'
        ), 2, 1
    ) AS written_by_run
    FROM ({MART_DAILY_SQL})
"""


def mart_by_rate_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mart metrics per rate timestamp, converting a day's turnover at each of its rates."""
    return mart.build_mart_by_rate_time(_read_dollar_rows(spark, folder))


MART_BY_RATE_TIMESTAMP_SQL = f"""
    SELECT d.date_update AS rate_time, day AS date_update, '420' AS currency_from, {FIGURES_SQL}
    FROM ({DOLLAR_ROWS_SQL}) d GROUP BY 1, 2
"""


def mart_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily dollar metrics per source currency, counting sender accounts."""
    return mart.build_mart_by_source_currency(_read_dollar_rows(spark, folder))


MART_BY_CURRENCY_SQL = f"""
    SELECT day AS date_update, currency_code AS currency_from, {FIGURES_SQL}
    FROM (SELECT * REPLACE (account_number_from AS account_number_to) FROM ({DOLLAR_ROWS_SQL}))
    GROUP BY day, currency_code
"""


def mart_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly and monthly mart metrics, counting distinct accounts per period."""
    return mart.build_weekly_and_monthly_mart(_read_dollar_rows(spark, folder))


MART_BY_PERIOD_SQL = f"""
    SELECT period_type, date_trunc(period_type, day)::DATE AS period_start, {FIGURES_SQL}
    FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM ({DOLLAR_ROWS_SQL}))
    GROUP BY 1, 2
"""


def mart_country_type_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly dollar turnover by country and transaction type, with subtotals and totals."""
    return mart.compute_monthly_subtotals(_read_dollar_rows(spark, folder))


MART_COUNTRY_TYPE_SUBTOTALS_SQL = f"""
    SELECT date_trunc('month', day)::DATE AS month_start, breakdown,
        if(breakdown LIKE '%country%', d.country, NULL) AS country,
        if(breakdown LIKE '%type%', d.transaction_type, NULL) AS transaction_type,
        round(sum(amount_dollars), 2) AS amount_total,
        count(*) AS cnt_transactions,
        count(DISTINCT account_number_to) AS cnt_receivers
    FROM (
        SELECT *, unnest(['country_type', 'country', 'type', 'all']) AS breakdown
        FROM ({DOLLAR_ROWS_SQL})
    ) d
    GROUP BY 1, 2, 3, 4
"""


def mart_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mart metrics over a trailing seven-day window, including weekly active receivers."""
    return mart.build_rolling_mart(_read_dollar_rows(spark, folder))


MART_ROLLING_WEEK_SQL = f"""
    WITH dollars AS ({DOLLAR_ROWS_SQL})
    SELECT last_day AS date_update, {FIGURES_SQL}
    FROM (SELECT DISTINCT day AS last_day FROM dollars)
    JOIN dollars ON day BETWEEN last_day - 6 AND last_day
    GROUP BY last_day
"""


def mart_settled_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily mart from deduplicated, non-reversed payments at their as-of rates.

    ``mart_daily`` includes redelivered and reversed payments, counts a payment once per matching
    rate, and drops payments with no same-day rate. Compare the two marts to measure the impact.
    """
    inputs = Inputs(spark, folder)
    converted_df = convert_to_dollars_asof(
        checkpoint_reliably(get_settled_payments(inputs.transactions())), inputs.rates()
    )
    return mart.build_daily_mart(with_day(converted_df, "transaction_dt"))


MART_SETTLED_PAYMENTS_SQL = f"""
    WITH newest AS (
        SELECT * FROM staged_transactions
        WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY operation_id ORDER BY transaction_dt DESC, loaded_at DESC, status, amount,
                account_number_from, account_number_to, currency_code
        ) = 1
    )
    SELECT transaction_dt::DATE AS date_update, '420' AS currency_from, {FIGURES_SQL}
    FROM (WITH staged_transactions AS (FROM newest) {DOLLARS_AS_OF_SQL}) GROUP BY 1
"""


def mart_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cheaper daily mart for high-volume days: exact totals, approximate account counts."""
    return sketches.estimate_daily_mart(_read_dollar_rows(spark, folder))
