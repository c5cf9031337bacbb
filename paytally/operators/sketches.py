"""Approximate metrics from fixed-size, mergeable sketches that avoid shuffling every account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
)

from paytally.functions.times import month_start, explode_periods, week_start
from paytally.operators.days import DAY, with_day
from paytally.operators.dollars import filter_completed
from paytally.operators.quantiles import decimal_quantiles
from paytally.schemas import AMOUNT_TYPE

# 2**14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14


def _receiver_sketch() -> Column:
    return hll_sketch_agg("account_number_to", _LOG_REGISTERS)


def estimate_daily_mart(dollars_df: DataFrame) -> DataFrame:
    """Compute exact daily totals and approximate distinct receivers in one small shuffle."""
    approx_accounts = hll_sketch_estimate(_receiver_sketch())
    return dollars_df.groupBy(col(DAY).alias("date_update")).agg(
        F.sum("amount_dollars").try_cast(AMOUNT_TYPE).alias("amount_total"),
        count("*").alias("cnt_transactions"),
        approx_accounts.alias("est_accounts"),
        try_divide(count("account_number_to"), approx_accounts).alias(
            "est_per_account"
        ),
    )


def build_receiver_summaries(transactions: DataFrame) -> DataFrame:
    """Build a daily row count and ``receivers`` sketch from completed payments with a receiver."""
    payments = filter_completed(transactions).dropna(
        subset=["transaction_dt", "account_number_to"]
    )
    return (
        with_day(payments, "transaction_dt")
        .groupBy(col(DAY).alias("tx_date"))
        .agg(count("*").alias("row_count"), _receiver_sketch().alias("receivers"))
    )


def estimate_receivers_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up daily row counts and receiver sketches by day, week, month and overall."""
    periods = explode_periods(
        day=col("tx_date"),
        week=week_start("tx_date"),
        month=month_start("tx_date"),
        all=lit(None).cast("date"),
    )
    return (
        summaries.select("*", periods)
        .groupBy("period_type", "period_start")
        .agg(
            F.min("tx_date").alias("first_day"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("receivers")).alias("est_accounts"),
        )
        .withColumn("period_start", coalesce("period_start", "first_day"))
        .drop("first_day")
    )


def estimate_payment_size_quantiles(dollars_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 dollar amounts per month and currency."""
    return decimal_quantiles(
        dollars_df.withColumn("month_start", month_start(DAY)),
        ["month_start", "currency_code"],
        "amount_dollars",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def find_frequent_receivers(
    transactions: DataFrame, inverse_support: int = 100
) -> DataFrame:
    """Find accounts that receive at least ``1 / inverse_support`` of completed payments.

    A frequent-items pass yields at most ``2 * inverse_support`` candidates with no false negatives.
    A second pass computes exact counts for them, aggregating all other accounts into one group.
    """
    receiver_col = "account_number_to"
    receivers = filter_completed(transactions).select(receiver_col).dropna()
    (candidates,) = receivers.freqItems(
        [receiver_col], support=0.5 / inverse_support
    ).first()
    group_key = when(col(receiver_col).isin(candidates), col(receiver_col)).alias(
        receiver_col
    )
    counts = receivers.groupBy(group_key).agg(count("*").alias("est_count"))
    return (
        counts.withColumn("total_rows", F.sum("est_count").over(Window.partitionBy()))
        .filter(col("est_count") * inverse_support >= col("total_rows"))
        .dropna(subset=[receiver_col])
    )
