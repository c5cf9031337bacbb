"""Convert payments to dollars, or to any other currency quoted on the payment date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    last,
    lead,
    lit,
    struct,
)

from paytally.functions.money import converted_amount, dollar_amount
from paytally.functions.times import day_of
from paytally.operators.days import DAY, with_day
from paytally.operators.joins import join_lookup
from paytally.schemas import (
    DOLLAR,
    DOLLAR_COUNTERPART,
    DONE,
    RATE_SCHEMA,
    TEST_ACCOUNT,
    TRANSACTION,
)
from paytally.storage.shared import checkpoint_reliably

# Join key between payments and rates.
CURRENCY_DAY = ["currency_code", DAY]

DOLLAR_VIEW = "transactions_dollars"


def has_real_sender() -> Column:
    """Return a predicate that checks that the sender is neither null nor the test account."""
    return col("account_number_from") != TEST_ACCOUNT


def filter_completed(transactions: DataFrame) -> DataFrame:
    """Keep rows that count as turnover: completed and sent by a real account. Duplicates remain."""
    return transactions.filter((col("status") == DONE) & has_real_sender())


def filter_usable_rates(rates: DataFrame) -> DataFrame:
    """Keep the rates that qualify a payment for the mart, regardless of value, and add ``day``.

    These are the quotes against the dollar, plus the dollar's own quote against
    ``DOLLAR_COUNTERPART``.
    """
    base = col("currency_code")
    quote = col("currency_code_with")
    is_usable = (quote == DOLLAR) | ((base == DOLLAR) & (quote == DOLLAR_COUNTERPART))
    return with_day(rates.filter(is_usable), "date_update")


def convert_to_dollars(
    transactions: DataFrame, rates: DataFrame, *extra_rate_cols: str
) -> DataFrame:
    """Inner-join completed transactions to usable rates on currency and day.

    Adds ``day``, the rate columns and ``amount_dollars``. A payment, even one in dollars, fans out
    if it matches multiple rates and is dropped if it matches none; ``audits`` measures both effects.
    """
    payments = with_day(filter_completed(transactions), "transaction_dt")
    quotes = filter_usable_rates(rates).select(
        *RATE_SCHEMA.names, DAY, *extra_rate_cols
    )
    return join_lookup(payments, quotes, CURRENCY_DAY).withColumn(
        "amount_dollars", dollar_amount()
    )


def create_dollar_view(
    transactions: DataFrame, rates: DataFrame, name: str = DOLLAR_VIEW
) -> DataFrame:
    """Create or replace a temporary view of the payments converted to dollars, and return it.

    Over stored tables the view keeps ``day``, so filtering on it prunes partitions in both tables.
    """
    day_cols = [DAY] if DAY in transactions.columns else []
    columns = dict.fromkeys(
        [*TRANSACTION.names, *RATE_SCHEMA.names, "amount_dollars", *day_cols]
    )
    convert_to_dollars(transactions, rates).select(*columns).createOrReplaceTempView(
        name
    )
    return transactions.sparkSession.table(name)


def with_day_rates(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Left-join transactions to all rates on currency and day.

    Adds the rate columns and ``amount_converted``.
    """
    quotes = with_day(rates, "date_update").select(*RATE_SCHEMA.names, DAY)
    joined = join_lookup(
        with_day(transactions, "transaction_dt"), quotes, CURRENCY_DAY, "left"
    )
    return joined.withColumn("amount_converted", converted_amount())


def convert_to_dollars_asof(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each completed transaction once, converted at the latest positive rate as of its time.

    Adds ``rate_time``, ``currency_code_div`` and ``amount_dollars``; dollar payments need no rate.

    Each rate is keyed by its own day and forward-filled to each later payment day that starts with
    it in effect. This turns the as-of join into an equi-join against a few rates per day, so the
    transactions are never sorted and date gaps add no cost.
    """
    quotes = rates.filter(
        (col("currency_code_with") == DOLLAR)
        & (col("currency_code") != DOLLAR)
        & (col("currency_code_div") > 0)
    ).select(
        "currency_code", col("date_update").alias("rate_time"), "currency_code_div"
    )
    payments = with_day(filter_completed(transactions), "transaction_dt")

    by_currency = Window.partitionBy("currency_code")
    replaced_at = (
        lead("rate_time").over(by_currency.orderBy("rate_time")).alias("replaced_at")
    )
    rate = struct("rate_time", "currency_code_div", replaced_at).alias("rate")
    rates_by_day = quotes.select("currency_code", day_of("rate_time").alias(DAY), rate)
    payment_days = payments.select(*CURRENCY_DAY).dropna().distinct()
    fill_window = by_currency.orderBy(DAY, asc_nulls_first("rate.rate_time"))
    intervals = (
        rates_by_day.unionByName(payment_days, allowMissingColumns=True)
        .withColumn("rate", last("rate", ignorenulls=True).over(fill_window))
        .select(*CURRENCY_DAY, "rate.*")
    )

    tx_time = col("transaction_dt")
    in_effect = [
        col("rate_time") <= tx_time,
        coalesce(tx_time < col("replaced_at"), lit(True)),
    ]
    joined = join_lookup(
        payments, checkpoint_reliably(intervals), CURRENCY_DAY, "left", in_effect
    )
    return joined.withColumn("amount_dollars", dollar_amount())
