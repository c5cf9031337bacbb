"""An end-to-end check of the published views, queried from a separate Spark session."""

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from paytally.functions.times import day_of, is_before
from paytally.operators.dollars import DOLLAR_VIEW
from paytally.plans.mart import refresh_mart
from paytally.plans.views import PUBLISHED_MART_VIEW, publish_warehouse
from paytally.queries.defaults import FIRST_RUN
from paytally.queries.dollars import DOLLAR_ROWS_SQL
from paytally.queries.mart import MART_DAILY_SQL
from paytally.schemas import CURRENCIES, TRANSACTIONS
from paytally.sources.inputs import Inputs
from paytally.storage.folders import escape_glob
from paytally.storage.parallel import run_in_parallel
from paytally.storage.shared import new_scratch_path
from paytally.storage.warehouse import Warehouse

# The time column to group by and the value column to sum for each view.
_TOTALLED = {
    TRANSACTIONS: ("transaction_dt", "amount"),
    CURRENCIES: ("date_update", "currency_code_div"),
    DOLLAR_VIEW: ("date_update", "amount_dollars"),
    PUBLISHED_MART_VIEW: ("date_update", "amount_total"),
}


def _compute_daily_totals(view_df: DataFrame, name: str) -> DataFrame:
    time_col, value_col = _TOTALLED[name]
    return view_df.groupBy(
        lit(name).alias("object_name"), day_of(time_col).alias("row_date")
    ).agg(
        count("*").alias("row_count"),
        F.sum(col(value_col).cast("decimal(28, 8)")).alias("value_sum"),
    )


def _load(
    warehouse: Warehouse, transactions: DataFrame, rates: DataFrame, batch_id: str
) -> None:
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.transactions.append(transactions, batch_id),
        lambda: warehouse.currencies.append(rates, batch_id),
    )
    refresh_mart(warehouse)


def warehouse_publish(
    spark: SparkSession, folder: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Run two loads and return the four views' daily totals, read by a new session after each."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run_id = uuid.uuid4().hex
    views = publish_warehouse(warehouse, f"staging_{run_id}", f"marts_{run_id}")
    output_path = new_scratch_path(spark, "published")
    for load_no, is_initial in enumerate((True, False), start=1):
        transactions = inputs.transactions().filter(
            is_before("loaded_at", first_run) == is_initial
        )
        rates = inputs.rates().filter(is_before("date_update", first_run) == is_initial)
        _load(warehouse, transactions, rates, f"load-{load_no}")

        session = spark.newSession()
        totals = [
            _compute_daily_totals(session.table(view), name)
            for name, view in views.items()
        ]
        totals_df = reduce(DataFrame.union, totals).select(
            lit(load_no).alias("load_no"), "*"
        )
        totals_df.write.parquet(output_path, "append")
    return spark.read.parquet(escape_glob(output_path))


_VIEWS_SQL = {
    TRANSACTIONS: "FROM staged_transactions",
    CURRENCIES: "FROM staged_currencies",
    DOLLAR_VIEW: DOLLAR_ROWS_SQL,
    PUBLISHED_MART_VIEW: MART_DAILY_SQL,
}

_DAILY_TOTALS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS object_name, {time_col}::DATE AS row_date, count(*) AS row_count,
        sum({value_col})::DECIMAL(38, 8) AS value_sum
    FROM ({_VIEWS_SQL[name]}) GROUP BY 2
    """ for name, (time_col, value_col) in _TOTALLED.items())

WAREHOUSE_PUBLISH_SQL = f"""
    WITH early_rows AS (FROM staged_transactions WHERE loaded_at < '{FIRST_RUN}'),
        early_rates AS (FROM staged_currencies WHERE date_update < '{FIRST_RUN}')
    SELECT 1 AS load_no, * FROM (
        WITH staged_transactions AS (FROM early_rows), staged_currencies AS (FROM early_rates)
        {_DAILY_TOTALS_SQL}
    )
    UNION ALL
    SELECT 2, * FROM ({_DAILY_TOTALS_SQL})
"""
