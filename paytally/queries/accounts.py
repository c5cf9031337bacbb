"""Queries on account activity and the payment graph."""

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import accounts, network, sketches
from paytally.operators.dollars import convert_to_dollars
from paytally.plans.summaries import store_receiver_summaries, summary_table
from paytally.queries.dollars import COMPLETED_SQL, DOLLAR_ROWS_SQL
from paytally.sources.inputs import Inputs
from paytally.storage.warehouse import Warehouse


def account_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's daily dollar inflow, outflow and running net position."""
    inputs = Inputs(spark, folder)
    return accounts.daily_flows(
        convert_to_dollars(inputs.transactions(), inputs.rates())
    )


ACCOUNT_DAILY_FLOW_SQL = f"""
    WITH dollars AS ({DOLLAR_ROWS_SQL}),
    legs AS (
        SELECT account_number_to AS account_number, day, amount_dollars AS received FROM dollars
        UNION ALL BY NAME
        SELECT account_number_from AS account_number, day, amount_dollars AS sent FROM dollars
    )
    SELECT *, sum(dollars_in - dollars_out) OVER (PARTITION BY account_number ORDER BY tx_date)
        AS running_net
    FROM (
        SELECT account_number, day AS tx_date, coalesce(round(sum(received), 2), 0) AS dollars_in,
            coalesce(round(sum(sent), 2), 0) AS dollars_out
        FROM legs WHERE account_number IS NOT NULL GROUP BY 1, 2
    )
"""


def top_receivers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten accounts by dollars received for each day."""
    inputs = Inputs(spark, folder)
    return accounts.top_receivers(
        convert_to_dollars(inputs.transactions(), inputs.rates())
    )


TOP_RECEIVERS_DAILY_SQL = f"""
    SELECT tx_date,
        row_number() OVER (
            PARTITION BY tx_date ORDER BY amount_total DESC, account_number_to
        )::INTEGER AS day_rank,
        account_number_to, amount_total, cnt_transactions
    FROM (
        SELECT day AS tx_date, account_number_to, round(sum(amount_dollars), 2) AS amount_total,
            count(*) AS cnt_transactions
        FROM ({DOLLAR_ROWS_SQL})
        WHERE amount_dollars IS NOT NULL AND account_number_to IS NOT NULL GROUP BY 1, 2
    )
    QUALIFY day_rank <= 10
"""


def account_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention by week for weekly cohorts of senders."""
    return accounts.cohort_retention(Inputs(spark, folder).transactions())


ACCOUNT_COHORT_RETENTION_SQL = f"""
    WITH weeks AS (
        SELECT DISTINCT account_number_from, date_trunc('week', day)::DATE AS week
        FROM ({COMPLETED_SQL}) WHERE day IS NOT NULL
    ),
    members AS (SELECT account_number_from, min(week) AS cohort_week FROM weeks GROUP BY 1),
    cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY 1)
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since,
        count(*) AS active_accounts, cohort_size, count(*) / cohort_size AS retention
    FROM weeks JOIN members USING (account_number_from) JOIN cohorts USING (cohort_week)
    GROUP BY 1, 2, cohort_size
"""


def heavy_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that receive at least 1% of all completed payments."""
    return sketches.find_frequent_receivers(Inputs(spark, folder).transactions())


HEAVY_RECEIVERS_SQL = f"""
    SELECT account_number_to, count(*) AS est_count, sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM ({COMPLETED_SQL}) WHERE account_number_to IS NOT NULL GROUP BY 1
    QUALIFY 100 * est_count >= total_rows
"""


def account_summary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct receivers by day, week, month and overall from stored daily summaries."""
    warehouse = Warehouse.scratch(spark)
    store_receiver_summaries(Inputs(spark, folder).transactions(), warehouse)
    return sketches.estimate_receivers_by_period(summary_table(warehouse).read())


def account_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components in the payment graph to reveal isolated groups of accounts."""
    return network.find_connected_components(Inputs(spark, folder).transactions())


def account_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's PageRank in the graph of completed payments."""
    return network.compute_page_rank(Inputs(spark, folder).transactions())


def trace_test_account_money(spark: SparkSession, folder: str) -> DataFrame:
    """Find real accounts that test funds could have reached. The mart drops only the first hop."""
    return network.trace_money(Inputs(spark, folder).transactions())
