"""Exact decimal arithmetic. Ties round away from zero (HALF_UP); invalid results are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when
from pyspark.sql.types import DecimalType

from paytally.schemas import AMOUNT_TYPE, CONVERTED_TYPE, DOLLAR


def converted_amount() -> Column:
    """Convert ``amount`` to the quote currency at 8 decimals; null for a missing or zero rate."""
    return try_divide("amount", "currency_code_div").cast(CONVERTED_TYPE)


def dollar_amount() -> Column:
    """Convert ``amount`` to dollars, ignoring the joined rate for amounts already in dollars."""
    is_dollar = col("currency_code") == DOLLAR
    return when(is_dollar, col("amount").cast(CONVERTED_TYPE)).otherwise(
        converted_amount()
    )


def control_total(column: str) -> Column:
    """Sum of two-decimal values as decimal(38,2), widened first so that it cannot overflow."""
    return F.sum(col(column).cast(DecimalType(28, 2)))


def count_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts to 2 decimals, or null if the denominator is zero."""
    dtype = DecimalType(19, 0)
    return try_divide(numerator.cast(dtype), denominator.cast(dtype)).try_cast(
        AMOUNT_TYPE
    )
