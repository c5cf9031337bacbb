"""Derive a bucket file's target table and load order from its name."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from paytally.schemas import CURRENCIES, TRANSACTIONS

IGNORED = "ignored"
ROUTES = (CURRENCIES, TRANSACTIONS, IGNORED)


def route() -> Column:
    """Map ``file_name`` to its staging table.

    Matching is case-sensitive, and 'currencies' takes precedence over 'batch'.
    """
    file_name = col("file_name")
    return (
        when(file_name.contains("currencies"), CURRENCIES)
        .when(file_name.contains("batch"), TRANSACTIONS)
        .otherwise(IGNORED)
    )


def load_seq() -> Column:
    """Return the first number in ``file_name``, or -1 if there is none or it overflows a long."""
    digits = regexp_extract("file_name", "[0-9]+", 0)
    return coalesce(digits.try_cast("long"), lit(-1))
