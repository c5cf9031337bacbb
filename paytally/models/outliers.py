"""Detect payments whose amount is an outlier for their currency and transaction type."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, stddev_pop, try_divide

from paytally.operators.days import DAY, with_day
from paytally.operators.dollars import filter_completed
from paytally.operators.joins import join_lookup
from paytally.storage.shared import checkpoint_reliably

_GROUP_KEYS = ["currency_code", "transaction_type"]


def find_outlier_payments(
    transactions: DataFrame,
    train_before: date,
    threshold: float = 3.0,
    min_rows: int = 30,
) -> DataFrame:
    """Return completed rows from ``train_before`` on whose absolute score exceeds the threshold.

    ``score`` is the z-score of the log absolute amount, relative to earlier rows of the same
    currency and type. Groups with fewer than ``min_rows`` training rows, or with zero variance,
    produce no outliers.
    """
    payments = (
        filter_completed(transactions)
        .dropna(subset=_GROUP_KEYS)
        .filter(col("amount") != 0)
    )
    payments = with_day(payments, "transaction_dt")
    abs_amount = F.abs("amount")
    is_training = col(DAY) < train_before
    log_amount = log(abs_amount)
    group_stats = (
        payments.filter(is_training)
        .groupBy(*_GROUP_KEYS)
        .agg(
            avg(log_amount).alias("mean"),
            stddev_pop(log_amount).alias("deviation"),
            ((count("*") >= min_rows) & (F.min(abs_amount) < F.max(abs_amount))).alias(
                "sound"
            ),
        )
        .filter("sound")
    )
    return (
        join_lookup(
            payments.filter(~is_training), checkpoint_reliably(group_stats), _GROUP_KEYS
        )
        .withColumn("score", try_divide(log_amount - col("mean"), "deviation"))
        .filter(F.abs("score") > threshold)
        .select(*transactions.columns, "score")
    )
