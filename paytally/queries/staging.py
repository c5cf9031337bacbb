"""Queries on the staging tables, plus simulations of their load and deduplication jobs."""

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import calendar, staging
from paytally.operators.feeds import compare_feeds
from paytally.operators.lines import validate_lines
from paytally.operators.messages import validate_messages, select_valid_transactions
from paytally.operators.rows import accepted
from paytally.plans import staging as jobs
from paytally.queries.dollars import TRANSACTION_FIELDS
from paytally.queries.files import FILE_TRANSACTIONS_SQL
from paytally.queries.topic import MESSAGE_TRANSACTIONS_SQL
from paytally.schemas import DELIVERY_SCHEMA, RATE_SCHEMA, TRANSACTIONS
from paytally.sources.inputs import Inputs
from paytally.storage.warehouse import Warehouse


def staging_tables_write(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new warehouse and return stored and rejected row counts per staging table and day."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    jobs.initialize_staging(inputs.transactions(), inputs.rates(), warehouse)
    return jobs.summarize_staging(warehouse)


STAGING_TABLES_WRITE_SQL = """
    SELECT table_name, moment::DATE AS row_date,
        count(*) FILTER (fits) AS stored_rows, count(*) FILTER (NOT fits) AS refused_rows,
        date_trunc('millisecond', min(moment) FILTER (fits)) AS first_time,
        date_trunc('millisecond', max(moment) FILTER (fits)) AS last_time
    FROM (
        SELECT 'transactions' AS table_name, transaction_dt AS moment, (
            operation_id IS NULL OR transaction_dt IS NULL OR length(operation_id) > 36
            OR length(currency_code) > 3 OR length(country) > 128 OR length(status) > 32
            OR length(transaction_type) > 32
        ) IS NOT TRUE AS fits
        FROM staged_transactions
        UNION ALL
        SELECT 'currencies', date_update,
            length(currency_code) <= 3 AND length(currency_code_with) <= 3
        FROM staged_currencies
    )
    GROUP BY 1, 2
"""


def transaction_dates(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct transaction dates in staging, numbered chronologically."""
    return calendar.list_transaction_days(Inputs(spark, folder).transactions())


_STAGED_DAYS_SQL = """
    SELECT transaction_dt::DATE AS tx_date, count(*) AS staged_rows
    FROM staged_transactions WHERE transaction_dt IS NOT NULL GROUP BY 1
"""

TRANSACTION_DATES_SQL = f"""
    SELECT tx_date, tx_date::VARCHAR AS date_text, row_number() OVER (ORDER BY tx_date) AS day_no
    FROM ({_STAGED_DAYS_SQL})
"""


def mart_request_days(spark: SparkSession, folder: str) -> DataFrame:
    """List the days that a mart update would process for each requested date range."""
    inputs = Inputs(spark, folder)
    return calendar.expand_requested_days(inputs.mart_requests(), inputs.transactions())


MART_REQUEST_DAYS_SQL = rf"""
    SELECT request_id, tx_date, staged_rows
    FROM (SELECT *, coalesce(nullif(edate, ''), sdate) AS last_day FROM mart_requests)
    JOIN ({_STAGED_DAYS_SQL})
        ON tx_date BETWEEN TRY_CAST(sdate AS DATE) AND TRY_CAST(last_day AS DATE)
    WHERE regexp_full_match(sdate, '\d\d\d\d-\d\d-\d\d') AND sdate >= '0001'
        AND regexp_full_match(last_day, '\d\d\d\d-\d\d-\d\d')
"""


def transaction_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicates and conflicting versions that violate the unenforced transaction key."""
    return staging.find_duplicate_keys(Inputs(spark, folder).transactions())


_VERSION = ", ".join(staging.VERSION_COLUMNS)

TRANSACTION_KEY_DUPLICATES_SQL = f"""
    SELECT operation_id, transaction_dt, count(*) AS row_count,
        count(DISTINCT ({_VERSION})) AS version_count,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM staged_transactions WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) > 1
"""


def staging_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate staged transactions, keeping the most recently loaded row per key."""
    warehouse = Warehouse.scratch(spark)
    jobs.deduplicate(Inputs(spark, folder).transactions(), warehouse)
    deduplicated_table = jobs.deduplicated_transactions_table(warehouse)
    return deduplicated_table.read().select(*deduplicated_table.schema.names)


STAGING_DEDUPLICATE_SQL = f"""
    SELECT {TRANSACTION_FIELDS}, loaded_at, count(*) OVER same_key AS copies
    FROM staged_transactions WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
    WINDOW same_key AS (PARTITION BY operation_id, transaction_dt)
    QUALIFY row_number() OVER (same_key ORDER BY loaded_at DESC, {_VERSION}) = 1
"""


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each staging column for null count, distinct count, skew and max string length."""
    inputs = Inputs(spark, folder)
    tables = {
        "staged_transactions": inputs.transactions().select(*DELIVERY_SCHEMA.names),
        "staged_currencies": inputs.rates().select(*RATE_SCHEMA.names),
    }
    return staging.profile_columns(tables)


STAGING_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
        coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
        max(length(v::VARCHAR)) FILTER (typeof(v) = 'VARCHAR') AS max_length
    FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY 1)
    """
    for table, columns in [
        ("staged_transactions", DELIVERY_SCHEMA.names),
        ("staged_currencies", RATE_SCHEMA.names),
    ]
    for column in columns
)


def feeds_merge_into_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the file and topic feeds into staging and return inserted rows with their source."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.transactions.append(inputs.transactions(), "initial")
    return jobs.merge_feeds(inputs.bucket_lines(), inputs.messages(), warehouse)


_LOWERED_ID = "translate(operation_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_BOTH_FEEDS_SQL = f"""
    SELECT * REPLACE ({_LOWERED_ID} AS operation_id)
    FROM (
        SELECT *, 'files' AS feed FROM ({FILE_TRANSACTIONS_SQL})
        UNION ALL
        SELECT {TRANSACTION_FIELDS}, 'topic' FROM ({MESSAGE_TRANSACTIONS_SQL})
    )
"""

FEEDS_MERGE_INTO_STAGING_SQL = f"""
    SELECT * FROM ({_BOTH_FEEDS_SQL})
    ANTI JOIN (SELECT {_LOWERED_ID} AS operation_id, transaction_dt FROM staged_transactions)
        USING (operation_id, transaction_dt)
    QUALIFY row_number() OVER (
        PARTITION BY operation_id, transaction_dt ORDER BY feed, {_VERSION}
    ) = 1
"""


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile transactions between the file and topic feeds by day."""
    inputs = Inputs(spark, folder)
    file_feed_df = accepted(validate_lines(inputs.bucket_lines(), TRANSACTIONS))
    return compare_feeds(
        file_feed_df, select_valid_transactions(validate_messages(inputs.messages()))
    )


FEED_RECONCILIATION_SQL = f"""
    SELECT transaction_dt::DATE AS tx_date,
        count(*) FILTER (on_topic IS NULL) AS files_only,
        count(*) FILTER (in_files IS NULL) AS topic_only,
        count(*) FILTER (in_files = on_topic) AS keys_equal,
        count(*) FILTER (in_files <> on_topic) AS keys_different
    FROM (
        SELECT transaction_dt,
            list_sort(list(DISTINCT version) FILTER (feed = 'files')) AS in_files,
            list_sort(list(DISTINCT version) FILTER (feed = 'topic')) AS on_topic
        FROM (
            SELECT *, (
                account_number_from, account_number_to, amount, nullif(currency_code, ''),
                nullif(country, ''), nullif(status, ''), nullif(transaction_type, '')
            ) AS version
            FROM ({_BOTH_FEEDS_SQL})
        )
        GROUP BY operation_id, transaction_dt
    )
    GROUP BY 1
"""
