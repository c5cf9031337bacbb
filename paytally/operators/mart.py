"""Mart metrics in USD: total amount, transaction count, account count and transactions per account.

Every aggregation first computes totals per group and account. That shuffle is distributed across
accounts and uses map-side partial aggregation, so large days and hot accounts do not cause skew.
Counting those totals then gives the exact number of distinct accounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    grouping,
    lag,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DecimalType

from paytally.functions.money import count_ratio
from paytally.functions.times import day_of, month_start, explode_periods, week_start
from paytally.operators.days import DAY
from paytally.schemas import AMOUNT_TYPE, DOLLAR, MART_SCHEMA, TOTAL_TYPE

METRIC_COLUMNS = MART_SCHEMA.names[2:]


def aggregate_by_account(
    usd_df: DataFrame, keys: Sequence[Column | str], account: str = "account_number_to"
) -> DataFrame:
    """Aggregate ``dollars`` and ``row_count`` per group and ``account``, including the null account."""
    return usd_df.groupBy(*keys, col(account).alias("account")).agg(
        F.sum("amount_dollars").alias("dollars"), count("*").alias("row_count")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_account_totals(
    account_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    has_account = col("account").isNotNull()
    return account_totals.groupBy(*keys).agg(
        *_sum_columns("dollars", "row_count"),
        F.sum(when(has_account, col("row_count"))).alias("account_rows"),
        count("account").alias("accounts"),
    )


def _finalize_metrics(
    sums: DataFrame, keys: Sequence[str], total_type: DecimalType = AMOUNT_TYPE
) -> DataFrame:
    return sums.select(
        *keys,
        col("dollars").try_cast(total_type).alias("amount_total"),
        col("row_count").alias("cnt_transactions"),
        count_ratio(col("account_rows"), col("accounts")).alias(
            "avg_transactions_per_account"
        ),
        col("accounts").alias("cnt_accounts_make_transactions"),
    )


def _compute_metrics(
    usd_df: DataFrame, keys: Sequence[str], account: str = "account_number_to"
) -> DataFrame:
    return _finalize_metrics(
        _aggregate_account_totals(aggregate_by_account(usd_df, keys, account), keys),
        keys,
    )


def _mart_columns(day: Column, currency: Column) -> list[Column | str]:
    return [day.alias("date_update"), currency.alias("currency_from"), *METRIC_COLUMNS]


def build_daily_mart(usd_df: DataFrame) -> DataFrame:
    """Build one mart row per day, counting receiver accounts. Totals that overflow become null."""
    return _compute_metrics(usd_df, [DAY]).select(*_mart_columns(col(DAY), lit(DOLLAR)))


def build_daily_mart_from_totals(account_totals: DataFrame) -> DataFrame:
    """Build the daily mart by merging daily ``aggregate_by_account`` results across batches."""
    merged = account_totals.groupBy(DAY, "account").agg(
        *_sum_columns("dollars", "row_count")
    )
    return build_daily_mart_from_sums(_aggregate_account_totals(merged, [DAY]))


def update_running_sums(
    running_sums: DataFrame, batch_totals: DataFrame, new_accounts: DataFrame
) -> DataFrame:
    """Add a batch's ``aggregate_by_account`` results to the daily running sums.

    ``new_accounts`` holds the batch's (day, account) pairs not seen in any earlier batch.
    """
    batch_sums = _aggregate_account_totals(batch_totals, [DAY]).withColumn(
        "accounts", lit(0)
    )
    account_deltas = new_accounts.select(DAY, lit(1).alias("accounts"))
    combined = (
        running_sums.select(*batch_sums.columns)
        .union(batch_sums)
        .unionByName(account_deltas, allowMissingColumns=True)
    )
    return combined.groupBy(DAY).agg(*_sum_columns(*batch_sums.columns[1:]))


def build_daily_mart_from_sums(running_sums: DataFrame) -> DataFrame:
    """Build the daily mart from the sums maintained by ``update_running_sums``."""
    return _finalize_metrics(running_sums, [DAY]).select(
        *_mart_columns(col(DAY), lit(DOLLAR))
    )


def build_mart_by_rate_time(usd_df: DataFrame) -> DataFrame:
    """Build one mart row per ``rate_time``, so a day with two rate updates appears twice."""
    metrics = _compute_metrics(
        usd_df.withColumnRenamed("date_update", "rate_time"), ["rate_time"]
    )
    return metrics.select("rate_time", *_mart_columns(day_of("rate_time"), lit(DOLLAR)))


def build_mart_by_source_currency(usd_df: DataFrame) -> DataFrame:
    """Build one mart row per day and source currency, counting sender accounts."""
    metrics = _compute_metrics(
        usd_df, [DAY, "currency_code"], account="account_number_from"
    )
    return metrics.select(*_mart_columns(col(DAY), col("currency_code")))


def build_weekly_and_monthly_mart(usd_df: DataFrame) -> DataFrame:
    """Compute weekly and monthly metrics, counting each account once per period."""
    with_periods = usd_df.select(
        "*", explode_periods(week=week_start(DAY), month=month_start(DAY))
    )
    return _compute_metrics(with_periods, ["period_type", "period_start"])


def compute_monthly_subtotals(usd_df: DataFrame) -> DataFrame:
    """Compute monthly turnover by country and type, with subtotals for each and a monthly total."""
    month = "month_start"
    country = "country"
    txn_type = "transaction_type"
    breakdowns = {
        "country_type": [country, txn_type],
        "country": [country],
        "type": [txn_type],
        "all": [],
    }
    grouping_id = 2 * grouping(country) + grouping(txn_type)
    breakdown = get(lit(list(breakdowns)), grouping_id).alias("breakdown")

    account_totals = aggregate_by_account(
        usd_df, [month_start(DAY).alias(month), country, txn_type]
    )
    grouping_sets = [[month, "account", *columns] for columns in breakdowns.values()]
    subtotals = account_totals.groupingSets(
        grouping_sets, month, "account", country, txn_type
    ).agg(breakdown, *_sum_columns("dollars", "row_count"))

    keys = [month, "breakdown", country, txn_type]
    return _finalize_metrics(
        _aggregate_account_totals(subtotals, keys), keys, TOTAL_TYPE
    ).select(
        *keys,
        "amount_total",
        "cnt_transactions",
        col("cnt_accounts_make_transactions").alias("cnt_receivers"),
    )


def build_rolling_mart(usd_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute metrics over the trailing ``window_days`` days for each day present in the input.

    An account is counted on its first active day in each window, determined by the gap since its
    previous active day. This lets the totals be reduced to one row per day and gap before they
    are exploded across windows. Each account's window partition has at most one row per day.
    """
    previous_day = lag(DAY).over(Window.partitionBy("account").orderBy(DAY))
    gap = least(datediff(DAY, previous_day), lit(window_days))
    sums_by_gap = _aggregate_account_totals(
        aggregate_by_account(usd_df, [DAY]).withColumn("gap", gap), [DAY, "gap"]
    )

    age = col("age")
    is_first_in_window = age + col("gap") >= window_days
    window_sums = (
        sums_by_gap.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .withColumn("accounts", when(is_first_in_window, col("accounts")).otherwise(0))
        .groupBy(date_add(DAY, age).alias("date_update"))
        .agg(
            *_sum_columns("dollars", "row_count", "account_rows", "accounts"),
            F.min(age).alias("age"),
        )
    )
    return _finalize_metrics(window_sums.filter(age == 0), ["date_update"])
