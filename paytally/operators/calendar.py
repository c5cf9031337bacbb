"""List the transaction dates in staging and expand requested date ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    row_number,
    sequence,
    year,
)

from paytally.functions.parsing import parse_day
from paytally.operators.days import DAY, with_day


def _count_rows_by_day(transactions: DataFrame) -> DataFrame:
    dated = with_day(transactions, "transaction_dt").dropna(subset=[DAY])
    return dated.groupBy(col(DAY).alias("tx_date")).agg(count("*").alias("staged_rows"))


def list_transaction_days(transactions: DataFrame) -> DataFrame:
    """Return the sorted days with a transaction of any status, as dates and as strings."""
    # The unpartitioned window is safe because there is only one row per day.
    day_no = row_number().over(Window.orderBy("tx_date")).cast("long")
    text = col("tx_date").cast("string")
    days = _count_rows_by_day(transactions)
    return days.select("tx_date", text.alias("date_text"), day_no.alias("day_no")).sort(
        "tx_date"
    )


def expand_requested_days(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Expand each request into the days from ``sdate`` to ``edate`` that have transactions.

    An empty ``edate`` selects a single day. Unparseable and reversed ranges produce no rows. The
    range join is binned by year, so each range is compared with at most 366 days per year it spans.
    """
    first_day = col("first_day")
    last_day = col("last_day")
    ranges = requests.select(
        "request_id",
        parse_day(col("sdate")).alias("first_day"),
        parse_day(coalesce(nullif("edate", lit("")), "sdate")).alias("last_day"),
    )
    return (
        ranges.filter(first_day <= last_day)
        .withColumn("year", explode(sequence(year(first_day), year(last_day))))
        .join(
            _count_rows_by_day(transactions).withColumn("year", year("tx_date")), "year"
        )
        .filter(col("tx_date").between(first_day, last_day))
        .select("request_id", "tx_date", "staged_rows")
    )
