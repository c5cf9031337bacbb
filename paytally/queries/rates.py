"""Queries on the exchange rate table."""

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import rates
from paytally.plans.rates import merge_rate_lines
from paytally.queries.dollars import COMPLETED_SQL
from paytally.queries.files import FILE_RATES_SQL
from paytally.sources.inputs import Inputs
from paytally.storage.warehouse import Warehouse


def rates_merge_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the rate files into the rate table and return it with each key's merge outcome."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.currencies.append(inputs.rates(), "initial")
    return merge_rate_lines(inputs.bucket_lines(), warehouse)


RATES_MERGE_NEW_KEYS_SQL = f"""
    SELECT date_update, currency_code, currency_code_with,
        if(is_stored, s.currency_code_div, f.currency_code_div) AS currency_code_div,
        CASE WHEN is_stored IS NULL THEN 'inserted'
            WHEN is_offered AND s.currency_code_div IS DISTINCT FROM f.currency_code_div
                THEN 'conflict'
            ELSE 'kept' END AS outcome
    FROM (SELECT *, true AS is_stored FROM staged_currencies) s
    FULL JOIN (SELECT *, true AS is_offered FROM ({FILE_RATES_SQL})) f
        USING (date_update, currency_code, currency_code_with)
"""


def rate_calendar_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return forward-filled daily closing rates per currency pair, with the day-over-day change."""
    return rates.forward_fill_rates(Inputs(spark, folder).rates())


_CLOSING_RATES_SQL = """
    SELECT currency_code, currency_code_with, date_update::DATE AS day,
        arg_max(currency_code_div, date_update) AS closing_div
    FROM staged_currencies WHERE currency_code_div > 0 GROUP BY ALL
"""

RATE_CALENDAR_FILLED_SQL = f"""
    WITH closing AS ({_CLOSING_RATES_SQL}),
    calendar AS (
        SELECT currency_code AS code, currency_code_with AS against, unnest(
            generate_series(min(day), (SELECT max(day) FROM closing), INTERVAL 1 DAY)
        )::DATE AS rate_date
        FROM closing GROUP BY 1, 2
    )
    SELECT currency_code, currency_code_with, rate_date, closing_div,
        (rate_date - day)::INTEGER AS days_stale,
        closing_div - lag(closing_div) OVER (PARTITION BY code, against ORDER BY rate_date)
            AS day_change
    FROM calendar
    ASOF JOIN closing ON code = currency_code AND against = currency_code_with AND rate_date >= day
"""


def suspect_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Find null, non-positive or outlier dollar rates and the turnover they affect."""
    inputs = Inputs(spark, folder)
    return rates.find_anomalous_rates(inputs.transactions(), inputs.rates())


SUSPECT_RATES_SQL = f"""
    WITH divisors AS (
        SELECT *, date_update::DATE AS day, (
            SELECT list_sort(list(closing_div))[(count(*) + 1) // 2] FROM ({_CLOSING_RATES_SQL}) c
            WHERE c.currency_code = r.currency_code AND c.currency_code_with = '420'
                AND abs(c.day - r.date_update::DATE) <= 3
        ) AS typical_div
        FROM staged_currencies r WHERE currency_code_with = '420' AND currency_code <> '420'
    )
    SELECT date_update, currency_code, currency_code_div, typical_div,
        CASE WHEN currency_code_div IS NULL THEN 'no_value'
            WHEN currency_code_div <= 0 THEN 'not_positive'
            WHEN currency_code_div NOT BETWEEN typical_div * 0.5 AND typical_div * 2
                THEN 'outlier' END AS fault,
        coalesce(row_count, 0) AS completed_rows, amount_sum
    FROM divisors
    LEFT JOIN (
        SELECT day, currency_code, count(*) AS row_count, sum(amount) AS amount_sum
        FROM ({COMPLETED_SQL}) GROUP BY ALL
    ) USING (day, currency_code)
    WHERE fault IS NOT NULL
"""


def cross_rates_to_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Derive dollar cross rates where no direct quote exists and convert turnover at those rates."""
    inputs = Inputs(spark, folder)
    return rates.compute_cross_rate_turnover(inputs.transactions(), inputs.rates())


CROSS_RATES_TO_DOLLARS_SQL = f"""
    WITH RECURSIVE links AS ({_CLOSING_RATES_SQL}),
    chains(day, codes, cross_div) AS (
        SELECT DISTINCT day, ['420'], 1::DOUBLE FROM links
        UNION ALL
        SELECT c.day, list_prepend(currency_code, codes), closing_div::DOUBLE * cross_div
        FROM chains c JOIN links ON links.day = c.day AND currency_code_with = codes[1]
        WHERE NOT list_contains(codes, currency_code)
    ),
    shortest AS (
        SELECT day, codes[1] AS currency_code, len(codes)::INTEGER - 1 AS hops,
            codes[2] AS next_code, cross_div
        FROM chains WHERE len(codes) > 1
        QUALIFY row_number() OVER (PARTITION BY day, codes[1] ORDER BY len(codes), codes) = 1
    )
    SELECT day AS rate_date, currency_code, hops, next_code, cross_div,
        total::DOUBLE / cross_div AS amount_dollars
    FROM shortest
    LEFT JOIN (SELECT day, currency_code, sum(amount) AS total FROM ({COMPLETED_SQL}) GROUP BY ALL)
        USING (day, currency_code)
"""
