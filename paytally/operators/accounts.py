"""Account reports: daily flows, top receivers and sender cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from paytally.functions.times import week_start
from paytally.operators.days import DAY
from paytally.operators.dollars import filter_completed
from paytally.schemas import TOTAL_TYPE


def daily_flows(payments: DataFrame) -> DataFrame:
    """Compute dollar inflow, outflow and running net position per account and day.

    The window runs over daily totals, so even the busiest account contributes one row per day.
    """
    amount = coalesce("amount_dollars", lit(0))
    incoming = col("incoming")
    account = when(incoming, col("account_number_to")).otherwise(
        col("account_number_from")
    )
    flows = (
        payments.withColumn("incoming", explode(lit([True, False])))
        .filter(account.isNotNull())
        .groupBy(account.alias("account_number"), col(DAY).alias("tx_date"))
        .agg(
            F.sum(when(incoming, amount).otherwise(0))
            .cast(TOTAL_TYPE)
            .alias("dollars_in"),
            F.sum(when(~incoming, amount).otherwise(0))
            .cast(TOTAL_TYPE)
            .alias("dollars_out"),
        )
    )
    by_account = Window.partitionBy("account_number").orderBy("tx_date")
    net = col("dollars_in") - col("dollars_out")
    return flows.withColumn("running_net", F.sum(net).over(by_account))


def top_receivers(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top accounts by dollars received; ties go to the lower account number.

    Spark keeps only each task's ``top_n`` rows per day before shuffling for the ranking.
    """
    receiver_totals = (
        payments.dropna(subset=["amount_dollars", "account_number_to"])
        .groupBy(col(DAY).alias("tx_date"), "account_number_to")
        .agg(
            F.sum("amount_dollars").cast(TOTAL_TYPE).alias("amount_total"),
            count("*").alias("cnt_transactions"),
        )
    )
    rank_window = Window.partitionBy("tx_date").orderBy(
        desc("amount_total"), "account_number_to"
    )
    return (
        receiver_totals.withColumn("day_rank", row_number().over(rank_window))
        .filter(col("day_rank") <= top_n)
        .select(
            "tx_date",
            "day_rank",
            "account_number_to",
            "amount_total",
            "cnt_transactions",
        )
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly sender retention, with cohorts based on the first completed payment's week."""
    active_weeks = (
        filter_completed(transactions)
        .dropna(subset=["transaction_dt"])
        .select("account_number_from", week_start("transaction_dt").alias("week"))
        .distinct()
    )
    cohort_week = F.min("week").over(Window.partitionBy("account_number_from"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_accounts"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_accounts") / col("cohort_size"))
    )
