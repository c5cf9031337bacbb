"""Audits for dropped rows, join fan-out and late-arriving data between staging and the mart."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    min_by,
    struct,
    when,
)

from paytally.functions.conditions import first_matching_label
from paytally.functions.money import control_total
from paytally.functions.times import interval, day_start, duration_millis
from paytally.operators.days import DAY, with_day
from paytally.operators.dollars import (
    CURRENCY_DAY,
    filter_completed,
    has_real_sender,
    filter_usable_rates,
)
from paytally.operators.mart import METRIC_COLUMNS
from paytally.schemas import DONE, MART_KEY, TOTAL_TYPE


def daily_turnover(transactions: DataFrame) -> DataFrame:
    """Aggregate completed rows into ``row_count`` and ``amount_sum`` per currency and day.

    Audits pre-aggregate transactions to this grain before joining rates.
    """
    return (
        with_day(filter_completed(transactions), "transaction_dt")
        .groupBy(*CURRENCY_DAY)
        .agg(count("*").alias("row_count"), control_total("amount").alias("amount_sum"))
    )


def _aggregate_daily_rates(rates: DataFrame) -> DataFrame:
    return (
        filter_usable_rates(rates)
        .groupBy(*CURRENCY_DAY)
        .agg(
            count("*").alias("rate_count"),
            F.min("currency_code_div").alias("min_div"),
            F.max("currency_code_div").alias("max_div"),
        )
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def reconcile_with_mart(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Count, per day, the staged rows excluded by each rule and those that reach the mart."""
    exclusion_reason = first_matching_label(
        not_done=~col("status").eqNullSafe(DONE),
        excluded_sender=~has_real_sender().eqNullSafe(True),
    )
    row_count = col("count")
    rate_count = col("rate_count")
    outcome = col("fate")
    rate_outcome = when(rate_count.isNull(), "without_rate").otherwise("converted")
    outcomes = ["not_done", "excluded_sender", "without_rate", "converted"]
    return (
        with_day(transactions, "transaction_dt")
        .groupBy(*CURRENCY_DAY, exclusion_reason.alias("fate"))
        .count()
        .join(_aggregate_daily_rates(rates), CURRENCY_DAY, "left")
        .withColumn("fate", coalesce(outcome, rate_outcome))
        .groupBy(col(DAY).alias("tx_date"))
        .agg(
            F.sum(row_count).alias("staged_rows"),
            *[_sum_where(outcome == name, row_count).alias(name) for name in outcomes],
            _sum_where(outcome == "converted", row_count * rate_count).alias(
                "dollar_rows"
            ),
        )
    )


def summarize_missing_rate_turnover(
    transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Summarize completed turnover excluded from the mart for lack of a rate, by day and currency."""
    quote_counts = (
        with_day(rates, "date_update").groupBy(DAY).agg(count("*").alias("quotes"))
    )
    reason = first_matching_label(
        no_date=col(DAY).isNull(),
        no_currency=col("currency_code").isNull(),
        no_rates_that_day=col("quotes").isNull(),
        no_usable_pair=lit(True),
    )
    return (
        daily_turnover(transactions)
        .join(_aggregate_daily_rates(rates), CURRENCY_DAY, "left_anti")
        .join(quote_counts, DAY, "left")
        .withColumns({"tx_date": col(DAY), "reason": reason})
        .select("tx_date", "currency_code", "reason", "row_count", "amount_sum")
    )


def find_rate_fanout(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Find days and currencies with multiple usable rates, and count the extra rows they cause."""
    completed_rows = coalesce("row_count", lit(0))
    return (
        _aggregate_daily_rates(rates)
        .filter(col("rate_count") > 1)
        .join(daily_turnover(transactions), CURRENCY_DAY, "left")
        .select(
            col(DAY).alias("rate_date"),
            "currency_code",
            "rate_count",
            "min_div",
            "max_div",
            completed_rows.alias("completed_rows"),
            (completed_rows * (col("rate_count") - 1)).alias("surplus_rows"),
        )
    )


def compute_late_arrival_drift(payments: DataFrame) -> DataFrame:
    """Compute each day's count and total as of its first load, end of day and latest load."""
    loads = payments.groupBy(DAY, "loaded_at").agg(
        count("*").alias("row_count"), F.sum("amount_dollars").alias("dollars")
    )
    by_midnight = col("loaded_at") <= day_start(date_add(DAY, 1))
    return loads.groupBy(col(DAY).alias("date_update")).agg(
        F.min("loaded_at").alias("frozen_at"),
        min_by("row_count", "loaded_at").alias("frozen_count"),
        min_by("dollars", "loaded_at").cast(TOTAL_TYPE).alias("frozen_total"),
        _sum_where(by_midnight, col("row_count")).alias("midnight_count"),
        F.sum(when(by_midnight, col("dollars")))
        .cast(TOTAL_TYPE)
        .alias("midnight_total"),
        F.sum("row_count").alias("final_count"),
        F.sum("dollars").cast(TOTAL_TYPE).alias("final_total"),
    )


def compare_marts(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two marts by day, returning a ``state`` and the count and total from each.

    A stored day is 'current' or 'stale', or 'unfounded' if staging no longer produces a row for it.
    A day that is not stored is 'missing'.
    """
    old, new = col("old"), col("new")
    state = first_matching_label(
        missing=old.isNull(),
        unfounded=new.isNull(),
        stale=old != new,
        current=lit(True),
    )
    return (
        stored.select(*MART_KEY, struct(*METRIC_COLUMNS).alias("old"))
        .join(
            current.select(*MART_KEY, struct(*METRIC_COLUMNS).alias("new")),
            MART_KEY,
            "full",
        )
        .select(
            *MART_KEY,
            state.alias("state"),
            old["cnt_transactions"].alias("stored_count"),
            new["cnt_transactions"].alias("current_count"),
            old["amount_total"].alias("stored_total"),
            new["amount_total"].alias("current_total"),
        )
    )


def compute_load_latency(transactions: DataFrame) -> DataFrame:
    """Bucket each day's rows by staging latency, to show how long to wait for late data.

    Rows counted as ``before_its_time`` have negative latency, which indicates clock skew.
    """
    latency = col("loaded_at") - col("transaction_dt")
    buckets = {
        "before_its_time": latency < interval(timedelta(0)),
        "within_two_hours": latency <= interval(timedelta(hours=2)),
        "within_a_day": latency <= interval(timedelta(days=1)),
        "later": lit(True),
    }
    return (
        with_day(transactions.dropna(subset=["transaction_dt"]), "transaction_dt")
        .withColumn("band", first_matching_label(**buckets))
        .groupBy(col(DAY).alias("tx_date"))
        .agg(
            *[count_if(col("band") == name).alias(name) for name in buckets],
            duration_millis(F.max(latency)).alias("longest_delay_ms"),
        )
    )
