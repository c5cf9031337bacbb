"""Payment lifecycle operators: current status, status transitions and double charge detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, when

from paytally.functions.ordering import SortKeys, latest_first, nulls_last
from paytally.functions.times import interval, duration_millis
from paytally.operators.dollars import filter_completed
from paytally.operators.joins import has_skewed_key
from paytally.operators.quantiles import exact_median
from paytally.operators.rows import first_per_key
from paytally.operators.sequences import with_previous
from paytally.schemas import PROCESSING, QUEUED, TRANSACTION_KEY
from paytally.storage.shared import checkpoint_reliably

# Payments that match on these columns are treated as the same charge.
CHARGE_KEY = ["account_number_from", "account_number_to", "currency_code", "amount"]


def _newest_first() -> SortKeys:
    return [
        *map(latest_first, ["transaction_dt", "loaded_at"]),
        *nulls_last("status", "amount"),
    ]


def select_status_entries(transactions: DataFrame) -> DataFrame:
    """Select the input entries for ``current_status``, dropping rows with a null key column."""
    first_dt = col("transaction_dt").alias("first_dt")
    return transactions.dropna(subset=TRANSACTION_KEY).select(
        "operation_id", "status", "amount", "transaction_dt", "loaded_at", first_dt
    )


def current_status(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each payment, with the earliest ``first_dt``.

    The output is also valid input, so it can be merged with later entries in any order.
    """
    return first_per_key(
        entries, ["operation_id"], _newest_first(), first_dt=F.min("first_dt")
    )


def get_settled_payments(transactions: DataFrame) -> DataFrame:
    """Return each payment's latest row if its status is 'done', excluding duplicates and reversals."""
    valid_df = transactions.dropna(subset=TRANSACTION_KEY)
    entries = valid_df.select(*TRANSACTION_KEY, "loaded_at", "status", *CHARGE_KEY)
    tiebreakers = nulls_last(
        "account_number_from", "account_number_to", "currency_code"
    )
    return filter_completed(
        first_per_key(entries, ["operation_id"], [*_newest_first(), *tiebreakers])
    )


def summarize_operation_progress(transactions: DataFrame) -> DataFrame:
    """Return each payment's ``stage``, first and last timestamps, and ``is_open`` flag.

    Any status other than queued or processing permanently closes a payment. Supports streaming.
    """
    status = col("status")
    stage = when(bool_or(status == PROCESSING), PROCESSING).otherwise(QUEUED)
    return (
        transactions.dropna(subset=[*TRANSACTION_KEY, "status"])
        .groupBy("operation_id")
        .agg(
            stage.alias("stage"),
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
            bool_and(status.isin(QUEUED, PROCESSING)).alias("is_open"),
        )
    )


def still_open(progress: DataFrame) -> DataFrame:
    """Merge ``summarize_operation_progress`` rows per payment and return the open payments."""
    stage = when(bool_or(col("stage") == PROCESSING), PROCESSING).otherwise(QUEUED)
    merged = progress.groupBy("operation_id").agg(
        stage.alias("stage"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        bool_and("is_open").alias("is_open"),
    )
    return merged.filter("is_open")


def get_status_transitions(transactions: DataFrame) -> DataFrame:
    """Return transitions between each payment's consecutive distinct entries, with ``duration_ms``.

    Timestamp ties are broken by descending status, which gives the order queued, processing, done.
    """
    entries = transactions.select(*TRANSACTION_KEY, "status").dropna()
    is_skewed = has_skewed_key(entries, ["operation_id"])
    if not is_skewed:
        entries = entries.repartition("operation_id")
    # Reversing time makes both sort keys ascending, so "previous" is the next entry chronologically.
    with_sort_key = entries.distinct().withColumn(
        "countdown", latest_first("transaction_dt")
    )
    lagged = with_previous(
        with_sort_key, ["operation_id"], ["countdown", "status"], is_skewed
    )
    return lagged.filter(col("previous").isNotNull()).select(
        col("status").alias("from_status"),
        col("previous.status").alias("to_status"),
        duration_millis(col("countdown") - col("previous.countdown")).alias(
            "duration_ms"
        ),
    )


def summarize_transition_durations(transactions: DataFrame) -> DataFrame:
    """Return the count and the mean, exact median and maximum duration per status transition."""
    keys = ["from_status", "to_status"]
    counts = checkpoint_reliably(
        get_status_transitions(transactions).groupBy(*keys, "duration_ms").count()
    )
    total_ms = F.sum(col("duration_ms").cast("decimal(18,0)") * col("count"))
    summary = counts.groupBy(*keys).agg(
        F.sum("count").alias("transition_count"),
        (total_ms.cast("double") / F.sum("count")).alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"),
    )
    return summary.join(exact_median(counts, keys, "duration_ms"), keys).select(
        *keys, "transition_count", "mean_ms", col("median").alias("median_ms"), "max_ms"
    )


def find_double_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find completed payments that repeat a charge under another operation ID within ``max_gap``.

    Each payment is compared with its immediate predecessor only. Redelivered rows are
    deduplicated first, so they never cause false positives.
    """
    completed = (
        filter_completed(transactions)
        .select("operation_id", *CHARGE_KEY, "transaction_dt")
        .dropna()
    )
    is_skewed = has_skewed_key(completed, CHARGE_KEY)
    if not is_skewed:
        completed = completed.repartition(*CHARGE_KEY)
    payments = completed.groupBy("operation_id", *CHARGE_KEY).agg(
        F.min("transaction_dt").alias("transaction_dt")
    )
    return (
        with_previous(
            payments, CHARGE_KEY, ["transaction_dt", "operation_id"], is_skewed
        )
        .filter(
            col("transaction_dt") - col("previous.transaction_dt") <= interval(max_gap)
        )
        .select(
            *payments.columns,
            col("previous.operation_id").alias("previous_operation_id"),
            col("previous.transaction_dt").alias("previous_dt"),
        )
    )
