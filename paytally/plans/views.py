"""SQL views over the warehouse tables."""

from paytally.operators.days import DAY, DayRange
from paytally.operators.dollars import DOLLAR_VIEW, create_dollar_view
from paytally.schemas import (
    CONVERTED_TYPE,
    CURRENCIES,
    DELIVERY_SCHEMA,
    DOLLAR,
    DOLLAR_COUNTERPART,
    DONE,
    MART_SCHEMA,
    RATE_SCHEMA,
    TEST_ACCOUNT,
    TRANSACTION,
    TRANSACTIONS,
)
from paytally.sources.database import identifier
from paytally.storage.folders import Folder
from paytally.storage.warehouse import Warehouse

MART_VIEW = "mart"
PUBLISHED_MART_VIEW = "global_metrics"


def create_views(warehouse: Warehouse, days: DayRange | None = None) -> None:
    """Create or replace ``transactions``, ``currencies``, ``transactions_dollars`` and ``mart``.

    These session views show what is stored now. Given ``days``, they read only those partitions.
    """
    transactions = warehouse.transactions.read(days).select(*DELIVERY_SCHEMA.names, DAY)
    rates = warehouse.currencies.read(days).select(*RATE_SCHEMA.names, DAY)
    transactions.createOrReplaceTempView(TRANSACTIONS)
    rates.createOrReplaceTempView(CURRENCIES)
    create_dollar_view(transactions, rates)
    warehouse.mart.read(days).select(*MART_SCHEMA.names).createOrReplaceTempView(
        MART_VIEW
    )


def publish_warehouse(
    warehouse: Warehouse, staging_schema: str = "staging", mart_schema: str = "marts"
) -> dict[str, str]:
    """Register persistent catalog views for staging, dollar-converted transactions and the mart.

    These are plain SQL views over the warehouse folders that resolve the current files at query
    time. Any session using the catalog sees later loads and refreshes, without this library and
    without republishing. Returns a mapping from view name to qualified name.
    """
    spark = warehouse.spark
    folder = Folder(warehouse.spark, warehouse.path)
    view_names = {
        name: f"{staging_schema}.{name}"
        for name in (TRANSACTIONS, CURRENCIES, DOLLAR_VIEW)
    }
    view_names[PUBLISHED_MART_VIEW] = f"{mart_schema}.{PUBLISHED_MART_VIEW}"
    for schema in map(identifier, (staging_schema, mart_schema)):
        location = (
            folder.path_of(f"schemas/{schema}")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    queries = {
        TRANSACTIONS: warehouse.transactions.live_query(),
        CURRENCIES: warehouse.currencies.live_query(),
        DOLLAR_VIEW: _build_dollar_view_sql(
            view_names[TRANSACTIONS], view_names[CURRENCIES]
        ),
        PUBLISHED_MART_VIEW: warehouse.mart.live_query(),
    }
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view_names[name]} AS {query}")
    return view_names


def _build_dollar_view_sql(transactions_view: str, rates_view: str) -> str:
    """Build the SQL equivalent of ``convert_to_dollars``, as a catalog cannot store a DataFrame."""
    converted_type = CONVERTED_TYPE.simpleString()
    return f"""
        SELECT {", ".join(f"payment.{name}" for name in TRANSACTION.names)},
            date_update, currency_code_with, currency_code_div,
            if(
                payment.currency_code = '{DOLLAR}',
                CAST(amount AS {converted_type}),
                CAST(try_divide(amount, currency_code_div) AS {converted_type})
            ) AS amount_dollars,
            {DAY}
        FROM {transactions_view} payment JOIN {rates_view} USING (currency_code, {DAY})
        WHERE status = '{DONE}' AND account_number_from <> {TEST_ACCOUNT} AND (
            currency_code_with = '{DOLLAR}'
            OR (currency_code, currency_code_with) = ('{DOLLAR}', '{DOLLAR_COUNTERPART}')
        )
    """
