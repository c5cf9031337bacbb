"""Exchange rate operators: forward-filled daily rates, anomaly detection and USD cross rates."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    get,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    shiftright,
    size,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from paytally.functions.conditions import first_matching_label
from paytally.functions.ordering import latest_first
from paytally.operators.audits import daily_turnover
from paytally.operators.days import DAY, with_day
from paytally.operators.dollars import CURRENCY_DAY, filter_usable_rates
from paytally.operators.rows import first_per_key
from paytally.schemas import DELIVERY_ORDER, DOLLAR, CURRENCY_PAIR
from paytally.storage.shared import checkpoint_reliably


def _filter_positive_rates(rates: DataFrame) -> DataFrame:
    return rates.dropna(subset=CURRENCY_PAIR).filter(col("currency_code_div") > 0)


def get_closing_rates(rates: DataFrame) -> DataFrame:
    """Return the last positive rate as ``closing_div`` for each currency pair and day that has one."""
    return (
        with_day(_filter_positive_rates(rates), "date_update")
        .groupBy(*CURRENCY_PAIR, DAY)
        .agg(max_by("currency_code_div", "date_update").alias("closing_div"))
    )


def get_latest_rates(rate_messages: DataFrame) -> DataFrame:
    """Return the latest positive rate per currency pair, breaking ties by earliest delivery."""
    order_by = [latest_first("date_update"), *DELIVERY_ORDER]
    return first_per_key(_filter_positive_rates(rate_messages), CURRENCY_PAIR, order_by)


def forward_fill_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill each pair's daily closing rate through the last day on which any pair has one."""
    closing_rates = get_closing_rates(rates)
    pair_window = Window.partitionBy(*CURRENCY_PAIR).orderBy(DAY)
    last_day = closing_rates.select(F.max(DAY)).scalar()
    rate_intervals = closing_rates.withColumns(
        {
            "holds_until": coalesce(date_sub(lead(DAY).over(pair_window), 1), last_day),
            "step": col("closing_div") - lag("closing_div").over(pair_window),
        }
    )
    days_stale = datediff("rate_date", DAY)
    day_change = when(days_stale == 0, col("step")).otherwise(0).cast("decimal(6,2)")
    return rate_intervals.withColumn(
        "rate_date", explode(sequence(DAY, "holds_until"))
    ).select(
        *CURRENCY_PAIR,
        "rate_date",
        "closing_div",
        days_stale.alias("days_stale"),
        day_change.alias("day_change"),
    )


def _compute_rolling_median_rates(rates: DataFrame, radius_days: int) -> DataFrame:
    window = (
        Window.partitionBy(*CURRENCY_PAIR)
        .orderBy(unix_date(DAY))
        .rangeBetween(-radius_days, radius_days)
    )
    sorted_rates = sort_array(collect_list("closing_div").over(window))
    lower_median = get("nearby", shiftright(size("nearby") - 1, 1))
    return (
        rates.select(*CURRENCY_PAIR, DAY)
        .distinct()
        .join(get_closing_rates(rates), [*CURRENCY_PAIR, DAY], "left")
        .withColumn("nearby", sorted_rates)
        .select(*CURRENCY_PAIR, DAY, lower_median.alias("typical_div"))
    )


def find_anomalous_rates(
    transactions: DataFrame,
    rates: DataFrame,
    outlier_factor: int = 2,
    radius_days: int = 3,
) -> DataFrame:
    """Find USD rates that would distort the mart, along with the completed turnover they affect.

    The ``fault`` is 'no_value', 'not_positive' or 'outlier'. An outlier differs by more than a
    factor of ``outlier_factor`` from ``typical_div``, the pair's median closing rate over a
    window extending ``radius_days`` days in each direction.
    """
    rate = col("currency_code_div")
    median_rate = col("typical_div")
    anomaly_type = first_matching_label(
        no_value=rate.isNull(),
        not_positive=rate <= 0,
        outlier=(rate > median_rate * outlier_factor)
        | (rate * outlier_factor < median_rate),
    )
    usd_rates = filter_usable_rates(rates).filter(col("currency_code") != DOLLAR)
    return (
        usd_rates.join(
            _compute_rolling_median_rates(usd_rates, radius_days),
            [*CURRENCY_PAIR, DAY],
            "left",
        )
        .filter(anomaly_type.isNotNull())
        .join(daily_turnover(transactions), CURRENCY_DAY, "left")
        .select(
            "date_update",
            "currency_code",
            rate,
            median_rate,
            anomaly_type.alias("fault"),
            coalesce("row_count", lit(0)).alias("completed_rows"),
            "amount_sum",
        )
    )


def _extend_chains(edges: DataFrame, chains: DataFrame) -> DataFrame:
    suffixes = chains.select(
        DAY, col("currency_code").alias("next_code"), "hops", "cross_div"
    )
    extended_chains = edges.join(suffixes, [DAY, "next_code"]).select(
        *CURRENCY_DAY,
        (col("hops") + 1).alias("hops"),
        "next_code",
        (col("link_div") * col("cross_div")).alias("cross_div"),
    )
    return first_per_key(extended_chains, CURRENCY_DAY, ["next_code"])


def find_chains_to_dollar(rates: DataFrame) -> DataFrame:
    """Find the shortest conversion chain to USD per currency and day, using that day's closing rates.

    Return ``hops``, the chain's ``next_code`` (the smallest in case of ties) and ``cross_div``,
    the product of its rates. Rates are never inverted. A breadth-first search runs from USD for
    all days at once, until no new currency is reached.
    """
    edges = checkpoint_reliably(
        get_closing_rates(rates.filter(col("currency_code") != DOLLAR)).select(
            *CURRENCY_DAY,
            col("currency_code_with").alias("next_code"),
            col("closing_div").cast("double").alias("link_div"),
        )
    )
    frontier = edges.filter(col("next_code") == DOLLAR).select(
        *CURRENCY_DAY,
        lit(1).alias("hops"),
        "next_code",
        col("link_div").alias("cross_div"),
    )
    levels = [frontier]
    while not frontier.isEmpty():
        edges = checkpoint_reliably(edges.join(frontier, CURRENCY_DAY, "left_anti"))
        frontier = checkpoint_reliably(_extend_chains(edges, frontier))
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)


def compute_cross_rate_turnover(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each conversion chain with the completed turnover for its currency and day, in USD."""
    usd_amount = try_divide(col("amount_sum").cast("double"), "cross_div")
    return (
        find_chains_to_dollar(rates)
        .join(daily_turnover(transactions), CURRENCY_DAY, "left")
        .withColumns({"rate_date": col(DAY), "amount_dollars": usd_amount})
        .select(
            "rate_date",
            "currency_code",
            "hops",
            "next_code",
            "cross_div",
            "amount_dollars",
        )
    )
